"""Pages of a large stored table, read from the files that hold them.

For every data file its row count and its least and greatest key are kept. They tell
between which places of the sorted table the rows of a file lie, so that a page however
deep reads one file or a few. That works best for tables written in key order; files whose
keys overlap are read together, and of a table in no order at all every file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.file_profiles import FILE, refresh_facts
from tablewright.operators.rows import PAGE_SIZE, page_count
from tablewright.operators.selection import rows_at
from tablewright.schema import col


def refresh_positions(spark: SparkSession, path: str, store: str, key: str) -> DataFrame:
    """The places that the rows of each file of the Parquet table at ``path`` may have, in the order of ``key``.

    A row per file that has rows: ``file``, ``n_rows``, and the 0-based places ``lowest``
    and ``highest``. Only files that came since the last call are read; what is known of
    the others is kept in ``store``. The key must be unique and never null.
    """
    def key_range(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*FILE).agg(F.count(F.lit(1)).alias("n_rows"), F.min(col(key)).alias("least"), F.max(col(key)).alias("greatest"))

    files = refresh_facts(spark, path, store, key_range)
    # Two rows per file, so one task can sort them. Of equal keys, beginnings sort first.
    ends = files.select("file", "n_rows", F.inline(F.array(
        F.struct(F.col("least").alias("at"), F.lit(0).alias("is_end")), F.struct(F.col("greatest").alias("at"), F.lit(1).alias("is_end")))))
    so_far = Window.orderBy("at", "is_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ends.withColumns({
        "ended": F.sum(F.col("n_rows") * F.col("is_end")).over(so_far),
        "begun": F.sum(F.col("n_rows") * (1 - F.col("is_end"))).over(so_far)})
    return placed.groupBy("file").agg(
        F.first("n_rows").alias("n_rows"), F.min(F.when(F.col("is_end") == 0, F.col("ended"))).alias("lowest"),
        (F.max(F.when(F.col("is_end") == 1, F.col("begun"))) - 1).alias("highest"))


def stored_page(spark: SparkSession, path: str, positions: DataFrame, key: str, page: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of the table at ``path`` in the order of ``key``; negative pages count from the last one, -1.

    ``positions`` comes from ``refresh_positions``. The rows carry ``index``, their place,
    and the totals ``n_rows`` and ``n_pages``. A page beyond the table has no rows.
    """
    n_rows = positions.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    n_pages = page_count(n_rows, page_size)
    page = page + n_pages if page < 0 else page
    if page < 0:
        raise ValueError(f"the table has only {n_pages} pages")
    start, end = page * page_size, min((page + 1) * page_size, n_rows)
    before = positions.agg(F.coalesce(F.sum(F.when(F.col("highest") < start, F.col("n_rows"))), F.lit(0))).first()[0]
    files = [r.file for r in positions.where((F.col("lowest") < end) & (F.col("highest") >= start)).select("file").collect()] if start < end else []
    table = spark.read.parquet(path)
    held = spark.read.schema(table.schema).parquet(*files) if files else table.limit(0)
    start, end = (start - before, end - before) if files else (0, 0)
    return rows_at(held, [(col(key), True)], start, end, "index").withColumns({
        "index": F.col("index") + F.lit(before).cast("long"), "n_rows": F.lit(n_rows).cast("long"), "n_pages": F.lit(n_pages).cast("long")})
