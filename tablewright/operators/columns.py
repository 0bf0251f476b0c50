"""Projections: choose, drop and rename columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.schema import col, data_fields, require_columns, role_of


def select_columns(df: DataFrame, columns, keep=()) -> DataFrame:
    """Project onto ``columns`` in the given order; an empty list means all columns.

    ``keep`` names identifying columns, such as the order key, put first.
    """
    columns = list(columns)
    if not columns:
        return df
    require_columns(df, list(keep) + columns)
    return df.select(*[col(c) for c in list(keep) + columns])


def select_by_role(df: DataFrame, role: str, key: str | None = None) -> DataFrame:
    """The key (if given) and the columns whose type gives them ``role``, in table order."""
    chosen = [f.name for f in data_fields(df, key) if role_of(f.dataType) == role]
    return df.select(*[col(c) for c in ([key] if key else []) + chosen])


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Drop columns, failing on a name that is not exactly a column."""
    columns = list(columns)
    require_columns(df, columns)
    gone = set(columns)
    return df.select(*[col(c) for c in df.columns if c not in gone])


def rename_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename all at once, so that swaps work; unknown names are ignored."""
    return df.select(*[col(c).alias(mapping.get(c, c)) for c in df.columns])
