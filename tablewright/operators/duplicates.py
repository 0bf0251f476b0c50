"""Repeated rows: drop them, or keep them together when a table is split.

Rows are repeats if all data columns agree. NULL and NaN are both missing and equal,
numbers compare by value and text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import present
from tablewright.schema import col, data_fields

#: Draws are counted in two to this power of bins per class; only the bin at the cut is ranked.
BIN_BITS = 14


def drop_repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """The row with the least ``key`` of each set of repeats, with ``n_rows``, the size of the set."""
    fields = data_fields(df, key)
    values = df.select(col(key), *[present(f.name, f.dataType).alias(f"__tw_{i}") for i, f in enumerate(fields)])
    first = values.groupBy(*values.columns[1:]).agg(F.min(col(key)).alias(key), F.count(F.lit(1)).alias("n_rows"))
    return df.join(first.select(col(key), "n_rows"), key)


def content_hash(df: DataFrame, key: str, seed: int = 0) -> Column:
    """A 64-bit hash of a row's data columns; repeats agree. Gaps are marked, as hashes skip nulls."""
    parts = []
    for f in data_fields(df, key):
        value = present(f.name, f.dataType)
        parts += [value, value.isNull()]
    return F.xxhash64(F.lit(seed), *parts)


def split_rows(df: DataFrame, key: str, balance: str, test_share: float = 0.2, seed: int = 17) -> DataFrame:
    """Add ``split``, ``train`` or ``test``, so that repeats stay on one side.

    Of each value of ``balance``, missing being one more, ``test_share`` of the distinct
    rows go to ``test``, rounded to the nearest whole number. A hash of the row's content
    draws them, so runs agree however the table is stored. One value may hold most rows:
    its draws are counted in bins, and only those at the cut are ranked.
    """
    draw = F.shiftrightunsigned(content_hash(df, key, seed), 1)
    drawn = df.withColumns({"__tw_class": present(balance, df.schema[balance].dataType), "__tw_draw": draw})
    distinct = drawn.select("__tw_class", "__tw_draw").distinct().withColumn("bin", F.shiftright("__tw_draw", 63 - BIN_BITS))
    whole, earlier = Window.partitionBy("__tw_class"), Window.partitionBy("__tw_class").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (distinct.groupBy("__tw_class", "bin").agg(F.count(F.lit(1)).alias("n"))
            .withColumns({"wanted": F.round(F.sum("n").over(whole) * test_share).cast("long"), "before": F.coalesce(F.sum("n").over(earlier), F.lit(0))})
            .where("before < wanted and before + n >= wanted").select(F.col("__tw_class").alias("class"), F.col("bin").alias("cut_bin"), (F.col("wanted") - F.col("before")).alias("open")))
    near = distinct.join(bins, F.col("__tw_class").eqNullSafe(F.col("class")) & (F.col("bin") == F.col("cut_bin")))
    place = F.row_number().over(Window.partitionBy("class").orderBy("__tw_draw"))
    cuts = near.withColumn("place", place).where("place = open").select("class", F.col("__tw_draw").alias("cut"))
    side = F.when(F.col("__tw_draw") <= F.col("cut"), "test").otherwise("train")
    return drawn.join(cuts, F.col("__tw_class").eqNullSafe(F.col("class")), "left").select(*[col(c) for c in df.columns], side.alias("split"))
