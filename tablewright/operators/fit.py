"""Fitted statistics: one aggregation, one small result.

A fit reads the table once and returns a handful of values per column (a mean,
quantiles, a mode). These are collected as literals and applied in a projection,
so that a chain of fitted edits never rescans its inputs twice per step.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.expressions import present
from tablewright.operators.quantiles import exact_quantiles

# Relative-rank accuracy of the approximate quantiles: 1 / 10000 of the count.
APPROX_ACCURACY = 10_000


def numeric_stats(df: DataFrame, fields, stats=("mean",), approx: bool = False) -> dict:
    """Statistics of numerical columns in one aggregation: ``{column: {stat: value}}``.

    Stats: mean, median, std_samp, std_pop, min, max, count. Medians are exact
    (``quantiles.exact_quantiles``) unless ``approx`` asks for ``percentile_approx``.
    """
    fields = list(fields)
    if not fields:
        return {}
    exprs = []
    for i, f in enumerate(fields):
        x = present(f.name, f.dataType).cast("double")
        for s in stats:
            if s == "mean":
                e = F.avg(x)
            elif s == "median":
                if not approx:
                    continue
                e = F.percentile_approx(x, 0.5, APPROX_ACCURACY)
            elif s == "std_samp":
                e = F.stddev_samp(x)
            elif s == "std_pop":
                e = F.stddev_pop(x)
            elif s == "min":
                e = F.min(x)
            elif s == "max":
                e = F.max(x)
            elif s == "count":
                e = F.count(x)
            else:
                raise ValueError(f"unknown statistic {s!r}")
            exprs.append(e.alias(f"{s}_{i}"))
    row = df.agg(*exprs).first() if exprs else None
    out = {f.name: {s: row[f"{s}_{i}"] for s in stats if f"{s}_{i}" in row.asDict()} if row else {}
           for i, f in enumerate(fields)}
    if "median" in stats and not approx:
        medians = exact_quantiles(df, {f.name: present(f.name, f.dataType) for f in fields}, [0.5])
        for f in fields:
            out[f.name]["median"] = medians[f.name][0]
    return out


def column_modes(df: DataFrame, fields) -> dict:
    """The most frequent present value of each column; ties go to the smallest value.

    Columns are unpivoted by type, so numbers tie-break numerically, strings by
    code point and booleans false before true. Value counts are a map-side
    combined aggregation; the per-column choice is a second, tiny one.
    A column with no present value is absent from the result.
    """
    by_type = defaultdict(list)
    for f in fields:
        by_type[f.dataType.simpleString()].append(f)
    modes = {}
    for group in by_type.values():
        pairs = F.inline(F.array(*[
            F.struct(F.lit(f.name).alias("name"), present(f.name, f.dataType).alias("value")) for f in group
        ]))
        counted = (
            df.select(pairs)
            .where(F.col("value").isNotNull())
            .groupBy("name", "value")
            .count()
        )
        best = counted.groupBy("name").agg(
            F.min_by("value", F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))).alias("mode")
        )
        for row in best.collect():
            modes[row["name"]] = row["mode"]
    return modes


def is_numerical(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)
