"""Profiles of a table: shape, types, summaries, missing values, correlations.

Each profile is one or two aggregations whose partial stage Spark runs map-side,
so the shuffle carries one small buffer per task, not the rows. Results come
back as tidy DataFrames with one row per column (long form), built with
``inline`` over an array of per-column structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import is_missing, present, value_text
from tablewright.operators.fit import APPROX_ACCURACY
from tablewright.operators.moments import pairwise_moments
from tablewright.operators.quantiles import exact_quantiles
from tablewright.schema import CATEGORICAL, NUMERICAL, col, data_fields, role_of, type_name
from tablewright.session import spread

QUARTILES = [0.25, 0.5, 0.75]
# How many distinct values per column the column information lists.
DISTINCT_LIMIT = 100


def _columns_frame(df: DataFrame, key: str | None) -> DataFrame:
    """One row per data column: name, 0-based position, Spark type name and role."""
    rows = [(f.name, i, type_name(f.dataType), role_of(f.dataType)) for i, f in enumerate(data_fields(df, key))]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, position int, data_type string, role string"
    )


def table_profile(df: DataFrame, key: str | None = None) -> DataFrame:
    """Shape and each data column's type and role, one row per column."""
    n_columns = len(data_fields(df, key))
    n_rows = df.count()
    return _columns_frame(df, key).select(
        "column_name", "position", "data_type", "role",
        F.lit(n_rows).cast("long").alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        F.lit(n_rows * n_columns).cast("long").alias("n_values"),
    )


def describe_numerical(df: DataFrame, key: str | None = None, column: str | None = None,
                       approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of numerical columns.

    Quartiles are exact and linearly interpolated (``quantiles.exact_quantiles``,
    which scales to continuous columns), or within 1/10000 of the count in rank
    with ``approx`` (``percentile_approx``).
    """
    fields = [f for f in data_fields(df, key) if role_of(f.dataType) == NUMERICAL]
    if column is not None:
        fields = [f for f in fields if f.name == column]
        if not fields:
            raise ValueError(f"column {column!r} is not a numerical column")
    schema = ("column_name string, count bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double, data_type string")
    if not fields:
        return df.sparkSession.createDataFrame([], schema)
    # Long form (column, value): a few aggregates over one group per column keep the
    # aggregation inside generated code, where one wide aggregate of every column would not.
    values = spread(df.select(*[col(f.name) for f in fields])).select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), present(f.name, f.dataType).cast("double").alias("x"))
        for f in fields
    ])))
    x = F.col("x")
    aggs = [F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max")]
    if approx:
        aggs.append(F.percentile_approx(x, QUARTILES, APPROX_ACCURACY).alias("q"))
    stats = values.groupBy("column_name").agg(*aggs)
    quartiles = {} if approx else exact_quantiles(
        df, {f.name: present(f.name, f.dataType) for f in fields}, QUARTILES)
    types = df.sparkSession.createDataFrame(
        [(f.name, i, type_name(f.dataType), quartiles.get(f.name)) for i, f in enumerate(fields)],
        "column_name string, position int, data_type string, exact array<double>")
    if not approx:
        stats = stats.join(types.select("column_name", F.col("exact").alias("q")), "column_name")
    return types.join(stats, "column_name", "left").orderBy("position").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        "max", "data_type",
    )


def _unpivot_text(df: DataFrame, fields, extra=()) -> DataFrame:
    """Long form (column_name, value) of the given columns, values as display text."""
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), value_text(f.name, f.dataType).alias("value"))
        for f in fields
    ])
    return df.select(*extra, F.inline(pairs))


def describe_categorical(df: DataFrame, key: str | None = None) -> DataFrame:
    """Present count, distinct count, mode and mode count of categorical columns.

    Ties of the mode go to the smallest value (code point order; false before
    true). Value counts are combined map-side, then reduced per column.
    """
    fields = [f for f in data_fields(df, key) if role_of(f.dataType) == CATEGORICAL]
    columns = _columns_frame(df, key).where(F.col("role") == CATEGORICAL)
    if not fields:
        return columns.select("column_name", F.lit(0).cast("long").alias("count"),
                              F.lit(0).cast("long").alias("unique_count"),
                              F.lit(None).cast("string").alias("mode"),
                              F.lit(0).cast("long").alias("mode_count"), "data_type")
    counts = (
        _unpivot_text(df, fields)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .count()
    )
    summary = counts.groupBy("column_name").agg(
        F.sum("count").alias("count"),
        F.count(F.lit(1)).alias("unique_count"),
        F.min_by(F.struct("value", "count"), F.struct((-F.col("count")).alias("c"), F.col("value").alias("v")))
        .alias("m"),
    )
    return columns.join(summary, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique_count", F.lit(0)).cast("long").alias("unique_count"),
        F.col("m.value").alias("mode"),
        F.coalesce(F.col("m.count"), F.lit(0)).cast("long").alias("mode_count"),
        "data_type",
        "position",
    ).orderBy("position").drop("position")


def _missing_row(df: DataFrame, key: str | None):
    fields = data_fields(df, key)
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
    ).first()
    return fields, row["n"], [row[f"m{i}"] for i in range(len(fields))]


def table_composition(df: DataFrame, key: str | None = None) -> DataFrame:
    """Numerical versus categorical columns and missing versus present cells, with percentages."""
    fields, n, missing = _missing_row(df, key)
    n_num = sum(1 for f in fields if role_of(f.dataType) == NUMERICAL)
    n_cat = sum(1 for f in fields if role_of(f.dataType) == CATEGORICAL)
    n_missing = sum(missing)
    n_cells = n * len(fields)
    stats = df.sparkSession.createDataFrame(
        [(n_num, n_cat, len(fields), n_missing, n_cells - n_missing, n_cells)],
        "n_numerical int, n_categorical int, n_columns int, n_missing bigint, n_present bigint, n_cells bigint",
    )

    def pct(part, whole):
        return F.bround(F.try_divide(100.0 * F.col(part), F.col(whole)), 2)

    return stats.select(
        "n_numerical", "n_categorical",
        pct("n_numerical", "n_columns").alias("pct_numerical"),
        pct("n_categorical", "n_columns").alias("pct_categorical"),
        "n_missing", "n_present",
        pct("n_missing", "n_cells").alias("pct_missing"),
        pct("n_present", "n_cells").alias("pct_present"),
    )


def missing_frame(df: DataFrame, key: str | None = None, deleted: bool = False) -> DataFrame:
    """Per data column: position, missing count, row count, and the deleted flag."""
    fields, n, missing = _missing_row(df, key)
    return df.sparkSession.createDataFrame(
        [(f.name, i, int(m), int(n), deleted) for i, (f, m) in enumerate(zip(fields, missing))],
        "column_name string, position int, n_missing bigint, n_rows bigint, is_column_deleted boolean",
    )


def _percentages(frame: DataFrame) -> DataFrame:
    missing_pct = F.bround(F.try_divide(100.0 * F.col("n_missing"), F.col("n_rows")), 2)
    return frame.withColumn("missing_pct", missing_pct).withColumn(
        "present_pct", F.bround(F.lit(100.0) - F.col("missing_pct"), 1)
    )


def missing_by_column(df: DataFrame, key: str | None = None, original: DataFrame | None = None) -> DataFrame:
    """Missing and present percentage per column, highest first.

    With ``original``, the columns it has and ``df`` lacks are the deleted ones:
    they are listed after the others, flagged, and measured on ``original``.
    ``rank`` numbers the rows from 1 by missing percentage, ties by position.
    """
    frame = missing_frame(df, key)
    if original is not None:
        gone = [c for c in original.columns if c not in df.columns and c != key]
        if gone:
            deleted = missing_frame(original.select(*([key] if key else []), *gone), key, deleted=True)
            offset = len(data_fields(df, key))
            frame = frame.unionByName(deleted.withColumn("position", F.col("position") + offset))
    frame = _percentages(frame)
    # One row per column: the window runs over the schema's width, not the data.
    rank = F.row_number().over(Window.orderBy(F.desc("missing_pct"), "position"))
    return frame.select("column_name", "missing_pct", "present_pct", "is_column_deleted",
                        rank.cast("int").alias("rank"))


def missing_overall(df: DataFrame, key: str | None = None, original: DataFrame | None = None) -> DataFrame:
    """Share of missing cells over all cells, labelled ``All Columns``.

    If every column was dropped, the original table is measured instead.
    """
    target = df if (original is None or data_fields(df, key)) else original
    fields, n, missing = _missing_row(target, key)
    stats = target.sparkSession.createDataFrame([(sum(missing), n * len(fields))], "m bigint, cells bigint")
    missing_pct = F.bround(F.try_divide(100.0 * F.col("m"), F.col("cells")), 1)
    return stats.select(
        F.lit("All Columns").alias("column_name"),
        missing_pct.alias("missing_pct"),
        F.bround(F.lit(100.0) - missing_pct, 1).alias("present_pct"),
    )


def compare_versions(saved: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """What saving ``copy`` over ``saved`` would change, per data column of ``saved``.

    Rows belong together by ``key``. ``n_changed`` counts differing values over the rows of
    both versions, ``n_filled`` those of them that were missing; both are NULL for a column
    that the copy lacks. ``n_rows_deleted`` counts the rows that the copy lacks.
    """
    kept = {f.name: f.dataType for f in data_fields(copy, key)}
    mine = saved.select(col(key), *[present(f.name, f.dataType).alias(f"s{i}") for i, f in enumerate(data_fields(saved, key))])
    theirs = copy.select(col(key), F.lit(True).alias("kept"), *[
        present(f.name, kept[f.name]).alias(f"c{i}") for i, f in enumerate(data_fields(saved, key)) if f.name in kept])
    counts, rows = [], []
    for i, f in enumerate(data_fields(saved, key)):
        if f.name in kept:
            changed = F.col("kept") & ~F.col(f"s{i}").eqNullSafe(F.col(f"c{i}"))
            counts += [F.count_if(changed).alias(f"n{i}"), F.count_if(changed & F.col(f"s{i}").isNull()).alias(f"f{i}")]
        n_changed, n_filled = (F.col(f"{p}{i}") if f.name in kept else F.lit(None).cast("long") for p in "nf")
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(f.name not in kept).alias("is_column_deleted"),
                             F.col("n_rows_deleted"), n_changed.alias("n_changed"), n_filled.alias("n_filled")))
    both = mine.join(theirs, key, "left")
    return both.agg(F.count_if(F.col("kept").isNull()).alias("n_rows_deleted"), *counts).select(F.inline(F.array(*rows)))


def distinct_values(df: DataFrame, key: str, limit: int = DISTINCT_LIMIT) -> DataFrame:
    """The first ``limit`` distinct values of each categorical column by first appearance.

    Missing counts once, as NULL. ``first_row_index`` is the least key holding
    the value. The top-``limit`` filter on ``row_number`` lets Spark keep only
    ``limit`` candidates per column in each task before the shuffle, so a column
    of unique text never gathers in one task.
    """
    fields = [f for f in data_fields(df, key) if role_of(f.dataType) == CATEGORICAL]
    schema = "column_name string, ordinal int, value string, first_row_index bigint"
    if not fields:
        return df.sparkSession.createDataFrame([], schema)
    firsts = (
        _unpivot_text(df, fields, extra=[F.col(key).alias("__tw_key")])
        .groupBy("column_name", "value")
        .agg(F.min("__tw_key").alias("first_row_index"))
    )
    w = Window.partitionBy("column_name").orderBy("first_row_index")
    return (
        firsts.withColumn("__tw_rank", F.row_number().over(w))
        .where(F.col("__tw_rank") <= limit)
        .select("column_name", (F.col("__tw_rank") - 1).cast("int").alias("ordinal"), "value", "first_row_index")
    )


def correlation_matrix(df: DataFrame, columns=None, key: str | None = None) -> DataFrame:
    """Pearson r of every ordered pair of numerical columns, pairwise-complete, 2 dp.

    ``r = sxy / sqrt(sxx * syy)`` over the rows where both are present; NULL if
    fewer than two such rows or a column is constant on them. The co-moments of
    all pairs come from per-task matrix products (see ``moments``). Unselected
    numerical columns are listed with ``included`` false and no pairs.
    """
    nums = [f for f in data_fields(df, key) if role_of(f.dataType) == NUMERICAL]
    chosen = [f for f in nums if columns is None or f.name in columns]
    schema = "column_a string, column_b string, r double, included boolean"
    if not chosen:
        return df.sparkSession.createDataFrame([], schema)
    values = spread(df.select(*[present(f.name, f.dataType).cast("double").alias(f.name) for f in chosen]))
    moments = pairwise_moments(values)
    names = F.array(*[F.lit(f.name) for f in chosen])
    sxx, syy = F.col("sxx"), F.col("syy")
    ok = (F.col("n") >= 2) & ~F.col("x_constant") & ~F.col("y_constant") & (sxx > 0) & (syy > 0)
    r = F.when(ok, F.bround(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.col("sxy"), F.sqrt(sxx * syy)))), 2))
    result = moments.select(
        F.element_at(names, F.col("a") + 1).alias("column_a"), F.element_at(names, F.col("b") + 1).alias("column_b"),
        r.alias("r"), F.lit(True).alias("included"))
    left_out = [f.name for f in nums if f not in chosen]
    if left_out:
        result = result.unionByName(df.sparkSession.createDataFrame(
            [(c, None, None, False) for c in left_out], schema))
    return result


def distinct_count_approx(df: DataFrame, key: str | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of each categorical column, with the exact present count."""
    fields = [f for f in data_fields(df, key) if role_of(f.dataType) == CATEGORICAL]
    schema = "column_name string, approx_distinct bigint, count bigint"
    if not fields:
        return df.sparkSession.createDataFrame([], schema)
    values = _unpivot_text(df, fields)
    return values.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("approx_distinct"), F.count("value").alias("count"))
