"""The numbers behind charts: counts, shares, bins, densities, boxes, series, hexbins.

Each chart is an aggregation over the column, not a picture. Bounds that the
chart needs (min, max, quartiles) are fitted first in one aggregation and used
as literals; the per-row work then stays inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import present
from tablewright.operators.moments import kernel_density
from tablewright.operators.quantiles import exact_quantiles
from tablewright.operators.rows import with_position
from tablewright.schema import NUMERICAL, col, field, fields_with_role

HISTOGRAM_BINS = 10
DENSITY_POINTS = 1000
HEXBIN_GRIDSIZE = 100
THIN_POINTS = 1000


def _x(df: DataFrame, column: str):
    return present(column, field(df, column).dataType).cast("double")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per present value, with ``rank`` 1.. by count descending, ties by value."""
    counts = df.where(col(column).isNotNull()).groupBy(col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count"))
    ranked = with_position(counts, [F.desc("count"), F.asc("value")], "rank")
    return ranked.select("value", "count", (F.col("rank") + 1).cast("int").alias("rank"))


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Each present value's percentage of the present rows, rounded half-even to 1 dp."""
    counts = df.where(col(column).isNotNull()).groupBy(col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count"))
    total = df.where(col(column).isNotNull()).count()
    return counts.select("value", "count",
                         F.bround(F.try_divide(F.col("count") * 100.0, F.lit(float(total))), 1).alias("pct"))


def histogram_edges(lo: float, hi: float, bins: int) -> list[float]:
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return [lo + i * (hi - lo) / bins for i in range(bins + 1)]


def histogram(df: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in equal-width bins over [min, max]; left-closed, the last includes max."""
    x = _x(df, column)
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    edges = histogram_edges(lo, hi, bins)
    b = sum(((x >= F.lit(e)).cast("int") for e in edges[1:-1]), F.lit(0))
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(bins)],
                                  "bin int, lower double, upper double")
    return frame.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def density(df: DataFrame, column: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density at evenly spaced points over [min - range/2, max + range/2].

    Bandwidth by Scott's rule, ``s * n ** (-1/5)``. The values are first reduced to
    value counts; each task then adds the weighted kernels of its distinct values
    at every grid point with numpy, and a sum per point combines the tasks.
    """
    x = _x(df, column)
    n, s, lo, hi = df.agg(F.count(x), F.stddev_samp(x), F.min(x), F.max(x)).first()
    spark = df.sparkSession
    schema = "point int, x double, density double"
    if not n or not s:
        return spark.createDataFrame([], schema)
    span = hi - lo
    start = lo - span / 2
    step = 2 * span / (points - 1)
    h = s * n ** (-1 / 5)
    counts = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("w"))
    norm = n * h * math.sqrt(2 * math.pi)
    sums = kernel_density(counts, start, step, points, h)
    return sums.select(
        F.col("point").cast("int"), (F.lit(start) + F.col("point") * F.lit(step)).alias("x"),
        (F.col("total") / F.lit(norm)).alias("density"))


def box_stats(df: DataFrame, column: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outliers beyond."""
    x = _x(df, column)
    n = df.agg(F.count(x)).first()[0]
    q = exact_quantiles(df, {column: x}, [0.25, 0.5, 0.75])[column]
    spark = df.sparkSession
    schema = ("n bigint, q1 double, median double, q3 double, iqr double, lower_whisker double, "
              "upper_whisker double, n_outliers bigint, outliers array<double>")
    if not n:
        return spark.createDataFrame([(0, None, None, None, None, None, None, 0, [])], schema)
    q1, med, q3 = q
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    whiskers = df.agg(
        F.min(F.when(x >= F.lit(lo_fence), x)).alias("lw"),
        F.max(F.when(x <= F.lit(hi_fence), x)).alias("uw"),
    ).first()
    lw, uw = whiskers["lw"], whiskers["uw"]
    outside = (x < F.lit(lw)) | (x > F.lit(uw))
    # The outlier list is part of the result row itself; it holds only values outside the whiskers.
    outliers = df.where(outside).agg(
        F.count(F.lit(1)).alias("n_outliers"),
        F.sort_array(F.collect_list(x)).alias("outliers"),
    )
    return outliers.select(
        F.lit(n).cast("long").alias("n"), F.lit(q1).alias("q1"), F.lit(med).alias("median"),
        F.lit(q3).alias("q3"), F.lit(iqr).alias("iqr"), F.lit(lw).alias("lower_whisker"),
        F.lit(uw).alias("upper_whisker"), F.col("n_outliers").cast("long"),
        F.coalesce("outliers", F.array().cast("array<double>")).alias("outliers"),
    )


def outlier_rows(df: DataFrame, key: str) -> DataFrame:
    """Values beyond the box-plot bounds of their numerical column, as rows.

    Returns ``key``, ``column_name``, ``value`` and ``side`` (``low`` or ``high``).
    The bounds lie 1.5 interquartile ranges outside the quartiles; a value on one, up
    to rounding error, is no outlier. One scan finds the bounds, one more the rows.
    """
    columns = {f.name: _x(df, f.name) for f in fields_with_role(df, NUMERICAL, key)}
    beyond = []
    for name, found in (exact_quantiles(df, columns, [0.25, 0.75]) if columns else {}).items():
        if not found or found[0] is None:
            continue
        q1, q3 = found
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        x, slack = columns[name], 1e-9 * max(1.0, abs(low), abs(high))
        side = F.when(x < F.lit(low - slack), F.lit("low")).when(x > F.lit(high + slack), F.lit("high"))
        beyond.append(F.when(side.isNotNull(), F.struct(F.lit(name).alias("column_name"), x.alias("value"), side.alias("side"))))
    if not beyond:
        return df.select(col(key), F.lit("").alias("column_name"), F.lit(0.0).alias("value"), F.lit("").alias("side")).limit(0)
    return df.select(col(key), F.inline(F.filter(F.array(*beyond), lambda v: v.isNotNull())))


def index_series(df: DataFrame, column: str, key: str) -> DataFrame:
    """One column against row position (line, area and bar charts)."""
    numbered = with_position(df.select(col(key), _x(df, column).alias("value")), [col(key)])
    return numbered.select("position", "value")


def index_series_thinned(df: DataFrame, column: str, key: str, points: int = THIN_POINTS) -> DataFrame:
    """Min, mean and max per run of ``ceil(n / points)`` consecutive positions."""
    n = df.count()
    step = max(1, math.ceil(n / points))
    numbered = with_position(df.select(col(key), _x(df, column).alias("v")), [col(key)])
    bucket = F.floor(F.col("position") / F.lit(step)).cast("long")
    return numbered.groupBy(bucket.alias("bucket")).agg(
        F.min("v").alias("min_value"), F.avg("v").alias("mean_value"),
        F.max("v").alias("max_value"), F.count("v").alias("n_present"),
    ).select("bucket", (F.col("bucket") * step).cast("long").alias("first_position"),
             "min_value", "mean_value", "max_value", "n_present")


def xy_series(df: DataFrame, x: str, y: str, key: str) -> DataFrame:
    """Raw pairs of two columns for scatter charts; gaps stay NULL."""
    return df.select(col(key), _x(df, x).alias("x"), _x(df, y).alias("y"))


def xy_series_sample(df: DataFrame, x: str, y: str, key: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of the pairs.

    A row is kept when a 64-bit hash of its key and the seed falls below
    ``fraction`` of the hash range, so the same rows are kept on every run and
    on any partitioning.
    """
    h = F.xxhash64(F.lit(seed), col(key))
    u = (F.abs(h % F.lit(1 << 52)).cast("double")) / float(1 << 52)
    return xy_series(df.where(u < F.lit(fraction)), x, y, key)


def hexbin(df: DataFrame, x: str, y: str, gridsize: int = HEXBIN_GRIDSIZE) -> DataFrame:
    """Point counts on two offset rectangular lattices that together form a hexagonal grid."""
    xs, ys = _x(df, x), _x(df, y)
    pts = df.select(xs.alias("x"), ys.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    xmin, xmax, ymin, ymax = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if xmin is None:
        return df.sparkSession.createDataFrame([], "lattice int, cx bigint, cy bigint, count bigint")
    nx = gridsize
    ny = int(gridsize / math.sqrt(3))

    def widen(lo, hi):
        if lo == hi:
            pad = 0.1 * abs(lo) if lo != 0 else 0.1
            return lo - pad, hi + pad
        return lo, hi

    xmin, xmax = widen(xmin, xmax)
    ymin, ymax = widen(ymin, ymax)
    pad = 1e-9 * (xmax - xmin)
    xmin, xmax = xmin - pad, xmax + pad
    sx, sy = (xmax - xmin) / nx, (ymax - ymin) / ny
    u = (F.col("x") - F.lit(xmin)) / F.lit(sx)
    w = (F.col("y") - F.lit(ymin)) / F.lit(sy)
    ru, rw = F.bround(u, 0), F.bround(w, 0)
    fu, fw = F.floor(u), F.floor(w)
    d1 = (u - ru) * (u - ru) + 3 * (w - rw) * (w - rw)
    d2 = (u - fu - 0.5) * (u - fu - 0.5) + 3 * (w - fw - 0.5) * (w - fw - 0.5)
    first = d1 < d2
    cells = pts.select(
        F.when(first, F.lit(1)).otherwise(F.lit(2)).alias("lattice"),
        F.when(first, ru).otherwise(fu).cast("long").alias("cx"),
        F.when(first, rw).otherwise(fw).cast("long").alias("cy"),
    )
    return cells.groupBy("lattice", "cx", "cy").agg(F.count(F.lit(1)).alias("count"))
