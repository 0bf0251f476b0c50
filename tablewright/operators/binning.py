"""Discretization: equal-width, equal-frequency, k-means and user-range bins.

Edges are fitted by one aggregation (min and max, or exact quantiles) and
applied as literal comparisons, so a bin number is ``sum(edge <= x)`` inside
whole-stage codegen. k-means works on sums over ranges of values, which are cut
finer only where clusters meet.

Binning refuses a column with missing values, and moves the binned column to
the end of the table, as the portal does.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import is_missing, present
from tablewright.operators.fit import APPROX_ACCURACY
from tablewright.operators.quantiles import exact_quantiles
from tablewright.schema import NUMERICAL, col, field, role_of

# Bin numbers compare an edge with x + ABS_TOL + REL_TOL * |x|, so values a rounding
# error below an edge still land in the upper bin.
ABS_TOL = 1e-8
REL_TOL = 1e-5
# Quantile edges no more than this above the previous edge are merged.
MIN_WIDTH = 1e-8
KMEANS_MAX_ROUNDS = 300
KMEANS_TOL = 1e-4
# A range of values is cut into so many cells of equal width.
CELLS = 1024


def _check(df: DataFrame, column: str, n_bins: int | None = None, need_rows: bool = True) -> dict:
    f = field(df, column)
    if role_of(f.dataType) != NUMERICAL:
        raise ValueError(f"column {column!r} is not numerical")
    x = present(column, f.dataType).cast("double")
    row = df.agg(
        F.count_if(is_missing(column, f.dataType)).alias("missing"),
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("min"), F.max(x).alias("max"),
        F.var_pop(x).alias("var"),
    ).first()
    if row["missing"]:
        raise ValueError(f"column {column!r} has {row['missing']} missing values; fill or drop them first")
    if n_bins is not None and need_rows and not (2 <= n_bins <= row["n"]):
        raise ValueError(f"n_bins must be between 2 and the row count {row['n']}, got {n_bins}")
    return row.asDict()


def _bin_of(x, inner_edges) -> "F.Column":
    shifted = x + F.lit(ABS_TOL) + F.lit(REL_TOL) * F.abs(x)
    terms = [(F.lit(float(e)) <= shifted).cast("long") for e in inner_edges]
    total = terms[0] if terms else F.lit(0).cast("long")
    for t in terms[1:]:
        total = total + t
    return total


def _move_to_end(df: DataFrame, column: str, expr) -> DataFrame:
    return df.select(*[col(c) for c in df.columns if c != column], expr.alias(column))


def uniform_edges(lo: float, hi: float, n_bins: int) -> list[float]:
    if lo == hi:
        return [lo] * (n_bins + 1)
    width = (hi - lo) / n_bins
    return [lo + i * width for i in range(n_bins)] + [hi]


def bin_uniform(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Equal-width bins between min and max; the maximum lands in the last bin, a constant column in the first."""
    s = _check(df, column, n_bins)
    if s["min"] == s["max"]:
        return _move_to_end(df, column, _bin_of(col(column).cast("double"), [float("inf")]))
    edges = uniform_edges(s["min"], s["max"], n_bins)
    return _move_to_end(df, column, _bin_of(col(column).cast("double"), edges[1:-1]))


def quantile_edges(df: DataFrame, column: str, n_bins: int, approx: bool = False) -> list[float]:
    """Quantiles at 0, 1/n, ..., 1 with close edges merged."""
    qs = [i / n_bins for i in range(n_bins + 1)]
    x = col(column).cast("double")
    if approx:
        raw = df.agg(F.percentile_approx(x, qs, APPROX_ACCURACY)).first()[0]
    else:
        raw = exact_quantiles(df, {column: x}, qs)[column]
    kept = [raw[0]]
    for prev, e in zip(raw, raw[1:]):
        if e - prev > MIN_WIDTH:
            kept.append(e)
    return kept


def bin_quantile(df: DataFrame, column: str, n_bins: int, approx: bool = False) -> DataFrame:
    """Equal-frequency bins with exact, linearly interpolated edges (or approximate ones)."""
    _check(df, column, n_bins, need_rows=not approx)
    edges = quantile_edges(df, column, n_bins, approx)
    inner = edges[1:-1]
    if approx:
        x = col(column).cast("double")
        expr = sum(((F.lit(float(e)) <= x).cast("long") for e in sorted(set(inner))), F.lit(0).cast("long"))
        return _move_to_end(df, column, expr)
    return _move_to_end(df, column, _bin_of(col(column).cast("double"), inner))


def _cells(counts: DataFrame, ranges: list[tuple[float, float]]) -> np.ndarray:
    """Cut value ranges into cells: a row per cell that holds values, with its least and greatest value, their number and sum."""
    place = F.lit(None).cast("long")
    for i, (lo, hi) in enumerate(ranges):
        cell = F.least(F.floor((F.col("x") - lo) / (hi - lo) * CELLS), F.lit(CELLS - 1)) + i * CELLS
        place = F.when(F.col("x").between(lo, hi), cell).otherwise(place)
    rows = counts.withColumn("cell", place).where("cell is not null").groupBy("cell").agg(
        F.min("x"), F.max("x"), F.sum("w").cast("double"), F.sum(F.col("x") * F.col("w"))).drop("cell").collect()
    return np.array([tuple(r) for r in rows]).reshape(-1, 4)


def kmeans_centres(df: DataFrame, column: str, n_bins: int, stats: dict) -> list[float]:
    """One-dimensional Lloyd k-means seeded at the midpoints of the equal-width bins.

    Rounds work on cells of neighbouring values with their sums. Only a cell whose least
    and greatest value are nearest to different centres is looked at again and cut into
    smaller ones, so most rounds run without a Spark job, and every value counts exactly.
    """
    lo, hi, var = stats["min"], stats["max"], stats["var"] or 0.0
    if math.isinf(hi - lo):
        raise ValueError(f"column {column!r} has infinite values, which have no mean")
    edges = uniform_edges(lo, hi, n_bins)
    centres = np.array([(a + b) / 2 for a, b in zip(edges, edges[1:])])
    counts = (
        df.groupBy(col(column).cast("double").alias("x")).agg(F.count(F.lit(1)).alias("w"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def nearest(x: np.ndarray) -> np.ndarray:
        return np.abs(x[:, None] - centres[None, :]).argmin(axis=1)

    try:
        cells = _cells(counts, [(lo, hi)])
        for _ in range(KMEANS_MAX_ROUNDS):
            while (split := nearest(cells[:, 0]) != nearest(cells[:, 1])).any():
                cells = np.concatenate([cells[~split], _cells(counts, [(r[0], r[1]) for r in cells[split].tolist()])])
            own = nearest(cells[:, 0])
            weight = np.bincount(own, cells[:, 2], n_bins)
            moved = np.where(weight > 0, np.bincount(own, cells[:, 3], n_bins) / np.maximum(weight, 1), centres)
            shift = float(((moved - centres) ** 2).sum())
            centres = moved
            if shift <= KMEANS_TOL * var:
                break
    finally:
        counts.unpersist()
    return sorted(centres.tolist())


def bin_kmeans(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Bins whose edges lie halfway between sorted one-dimensional k-means centres."""
    s = _check(df, column, n_bins)
    if s["min"] == s["max"]:
        return _move_to_end(df, column, _bin_of(col(column).cast("double"), [float("inf")]))
    centres = kmeans_centres(df, column, n_bins, s)
    inner = [(a + b) / 2 for a, b in zip(centres, centres[1:])]
    return _move_to_end(df, column, _bin_of(col(column).cast("double"), inner))


@dataclass(frozen=True)
class Range:
    """A labelled interval; ``lo_closed``/``hi_closed`` say whether each end is included."""

    lo: float
    hi: float
    label: str
    lo_closed: bool = True
    hi_closed: bool = False

    @classmethod
    def parse(cls, text: str, label: str) -> "Range":
        """Read ``[0, 2)``-style text: a bracket includes its end, a parenthesis excludes it."""
        t = text.strip()
        lo, hi = t[1:-1].split(",")
        return cls(float(lo), float(hi), label, t[0] == "[", t[-1] == "]")

    def contains(self, x):
        low = x >= self.lo if self.lo_closed else x > self.lo
        high = x <= self.hi if self.hi_closed else x < self.hi
        return low & high


def validate_ranges(ranges, columns) -> list[Range]:
    """Refuse empty or overlapping ranges and labels equal to a column name."""
    ranges = sorted(ranges, key=lambda r: (r.lo, r.hi))
    for r in ranges:
        if r.lo > r.hi or (r.lo == r.hi and not (r.lo_closed and r.hi_closed)):
            raise ValueError(f"range {r} is empty")
        if r.label in columns:
            raise ValueError(f"label {r.label!r} equals a column name")
    for a, b in zip(ranges, ranges[1:]):
        if b.lo < a.hi or (b.lo == a.hi and a.hi_closed and b.lo_closed):
            raise ValueError(f"ranges {a} and {b} overlap")
    return ranges


def custom_labels(df: DataFrame, column: str, ranges, default: str):
    _check(df, column)
    ranges = validate_ranges(ranges, set(df.columns))
    x = col(column).cast("double")
    expr = None
    for r in ranges:
        expr = F.when(r.contains(x), F.lit(r.label)) if expr is None else expr.when(r.contains(x), F.lit(r.label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def bin_custom(df: DataFrame, column: str, ranges, default: str) -> DataFrame:
    """Label values by user ranges; values in no range get ``default``."""
    return _move_to_end(df, column, custom_labels(df, column, ranges, default))


def bin_one_hot(df: DataFrame, column: str, key: str, strategy: str, n_bins: int, prefix: str) -> DataFrame:
    """Bins as 0/1 indicators ``<prefix><i>`` for every surviving bin, in long form.

    Returns ``key``, ``indicator`` and ``value``; the source column is dropped.
    """
    binner = {"uniform": bin_uniform, "quantile": bin_quantile, "kmeans": bin_kmeans}[strategy]
    binned = binner(df.select(col(key), col(column)), column, n_bins)
    count = n_bins
    if strategy == "quantile":
        count = max(1, len(quantile_edges(df, column, n_bins)) - 1)
    return binned.select(col(key), col(column).alias("__tw_bin"), F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
                         .alias("__tw_i")).select(
        col(key),
        F.concat(F.lit(prefix), F.col("__tw_i").cast("string")).alias("indicator"),
        (F.col("__tw_bin") == F.col("__tw_i")).cast("int").alias("value"),
    )


def bin_custom_one_hot(df: DataFrame, column: str, key: str, ranges, default: str, prefix: str) -> DataFrame:
    """User-range labels as 0/1 indicators ``<prefix>_<label>`` for labels that occur, in long form."""
    labelled = df.select(col(key), custom_labels(df, column, ranges, default).alias("__tw_label"))
    occurring = sorted(r[0] for r in labelled.select("__tw_label").distinct().collect())
    names = F.array(*[F.lit(label) for label in occurring])
    return labelled.select(col(key), "__tw_label", F.explode(names).alias("__tw_l")).select(
        col(key),
        F.concat(F.lit(prefix + "_"), F.col("__tw_l")).alias("indicator"),
        (F.col("__tw_label") == F.col("__tw_l")).cast("int").alias("value"),
    )
