"""Row filters by value lists, closed ranges and missing values.

Each keeps the deliberate missing-value rule of its portal action: value lists
match no missing value, so ``filter_in`` drops and ``drop_rows_by_value`` keeps
rows with gaps; ranges fail on a missing value, so both range filters drop them.
All are plain predicates that Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import is_float, is_missing
from tablewright.schema import col, data_fields, require_columns


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _not_nan(df: DataFrame, name: str) -> Column:
    return ~F.isnan(col(name)) if is_float(df.schema[name].dataType) else F.lit(True)


def _in_list(df: DataFrame, name: str, values) -> Column:
    """True where the value is listed; NULL (so not kept by a filter) where it is missing.

    Written on the bare column so that Parquet can skip row groups by it.
    """
    values = list(values)
    listed = [v for v in values if v is not None]
    c = col(name)
    cond = c.isin(listed) if listed else F.lit(False)
    if None in values:
        cond = cond | is_missing(name, df.schema[name].dataType)
    return cond


def filter_in(df: DataFrame, values: dict) -> DataFrame:
    """Keep rows whose value is listed, for every column given (AND across columns).

    An empty list keeps nothing; a missing value matches only a listed None.
    """
    require_columns(df, values)
    for c, v in values.items():
        df = df.where(_in_list(df, c, v))
    return df


def filter_between(df: DataFrame, ranges: dict) -> DataFrame:
    """Keep rows with ``lo <= x <= hi`` in every column given; missing values fail."""
    require_columns(df, ranges)
    for c, (lo, hi) in ranges.items():
        df = df.where((col(c) >= float(lo)) & (col(c) <= float(hi)) & _not_nan(df, c))
    return df


def drop_rows_by_value(df: DataFrame, values: dict) -> DataFrame:
    """Drop a row if any column given holds one of its listed values; gaps are kept."""
    require_columns(df, values)
    for c, v in values.items():
        v = list(v)
        listed = [x for x in v if x is not None]
        keep = col(c).isNull() | ~col(c).isin(listed) if listed else F.lit(True)
        if None in v:
            keep = keep & ~is_missing(c, df.schema[c].dataType)
        df = df.where(keep)
    return df


def drop_rows_by_range(df: DataFrame, ranges: dict) -> DataFrame:
    """Keep only rows with ``x < lo or x > hi`` in every column given; gaps are dropped."""
    require_columns(df, ranges)
    for c, (lo, hi) in ranges.items():
        df = df.where(((col(c) < float(lo)) | (col(c) > float(hi))) & _not_nan(df, c))
    return df


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows missing (NULL or NaN) in one column."""
    require_columns(df, [column])
    return df.where(~is_missing(column, df.schema[column].dataType))


def drop_incomplete_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Drop rows missing a value in any data column; an empty string is a value."""
    return df.where(~_any([is_missing(f.name, f.dataType) for f in data_fields(df, key)]))


def missing_counts(df: DataFrame, key: str | None = None) -> dict:
    """Missing cells per data column, all counted in one aggregation."""
    fields = data_fields(df, key)
    row = df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]).first()
    return {f.name: row[i] for i, f in enumerate(fields)}


def drop_incomplete_columns(df: DataFrame, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Drop every data column with a missing value.

    Returns the narrowed table and a report with one row per data column:
    ``column_name``, ``position``, ``n_missing`` and ``kept``. The decision needs
    one aggregation whose result (one count per column) sets the output schema.
    """
    counts = missing_counts(df, key)
    fields = data_fields(df, key)
    report = df.sparkSession.createDataFrame(
        [(f.name, i, int(counts[f.name]), counts[f.name] == 0) for i, f in enumerate(fields)],
        "column_name string, position int, n_missing bigint, kept boolean",
    )
    kept = [c for c in df.columns if c == key or counts.get(c, 0) == 0]
    return df.select(*[col(c) for c in kept]), report


def search_values(df: DataFrame, column: str, key: str, prefix: str | None = None,
                  pattern: str | None = None) -> DataFrame:
    """Distinct values of a text column that start with ``prefix`` or match ``pattern``.

    Matching ignores case; a prefix is literal text, a pattern a regular
    expression anchored at the start of the value. Values come back as stored,
    numbered by ``ordinal`` in order of first appearance (``first_row_index``).
    """
    from tablewright.operators.rows import with_position

    require_columns(df, [column, key])
    c = col(column)
    if pattern is not None:
        cond = c.rlike("(?iu)^(?:" + pattern + ")")
    else:
        cond = F.lower(c).startswith(F.lower(F.lit(prefix or "")))
    found = (
        df.where(c.isNotNull() & cond)
        .groupBy(c.alias("value"))
        .agg(F.min(col(key)).alias("first_row_index"))
    )
    numbered = with_position(found, [F.col("first_row_index")], "ordinal")
    return numbered.select(F.col("ordinal").cast("int"), "value", "first_row_index")
