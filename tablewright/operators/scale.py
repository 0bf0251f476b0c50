"""Scaling of numerical columns by fitted statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import present
from tablewright.operators.fit import numeric_stats
from tablewright.schema import NUMERICAL, col, field, role_of


def _scale(df: DataFrame, columns, stats, make) -> DataFrame:
    columns = list(columns)
    fields = [field(df, c) for c in columns]
    for f in fields:
        if role_of(f.dataType) != NUMERICAL:
            raise ValueError(f"column {f.name!r} is not numerical")
    fitted = numeric_stats(df, fields, stats)
    exprs = []
    for c in df.columns:
        if c in columns:
            x = present(c, df.schema[c].dataType).cast("double")
            exprs.append(make(x, fitted[c]).alias(c))
        else:
            exprs.append(col(c))
    return df.select(*exprs)


def standardize(df: DataFrame, columns) -> DataFrame:
    """``(x - mean) / sd`` with the population sd; a constant column gives 0, gaps stay NULL."""
    def make(x, s):
        if s["mean"] is None:
            return x
        if not s["std_pop"]:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(s["mean"])) / F.lit(s["std_pop"])
    return _scale(df, columns, ("mean", "std_pop"), make)


def normalize(df: DataFrame, columns) -> DataFrame:
    """``(x - min) / (max - min)``; a constant column gives 0, gaps stay NULL."""
    def make(x, s):
        if s["min"] is None:
            return x
        if s["max"] == s["min"]:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(s["min"])) / F.lit(s["max"] - s["min"])
    return _scale(df, columns, ("min", "max"), make)
