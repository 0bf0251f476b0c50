"""A profile of a growing table that reads each data file once.

Counts, means, squared deviations and extremes are kept per file and column. A new run
reads only files that came since the last one, forgets those that are gone or were
rewritten, and merges what is kept. The merged result equals that of a full pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import is_missing, present
from tablewright.schema import NUMERICAL, data_fields, role_of
from tablewright.sources.sinks import latest_version, load_table, save_table

#: What tells a data file from others and from earlier content under its name.
FILE = ["file", "file_size", "modified"]


def _with_file(df: DataFrame) -> DataFrame:
    return df.withColumns({"file": F.col("_metadata.file_path"), "file_size": F.col("_metadata.file_size"),
                           "modified": F.col("_metadata.file_modification_time")})


def _facts(rows: DataFrame, fields) -> DataFrame:
    """What is kept per file and column of ``rows``."""
    cells = F.inline(F.array(*[F.struct(
        F.lit(number).alias("column_no"), F.lit(f.name).alias("column_name"), is_missing(f.name, f.dataType).alias("missing"),
        (present(f.name, f.dataType) if role_of(f.dataType) == NUMERICAL else F.lit(None)).cast("double").alias("x"),
    ) for number, f in enumerate(fields)]))
    return rows.select(*FILE, cells).groupBy(*FILE, "column_no", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("missing").alias("n_missing"), F.count("x").alias("n"), F.avg("x").alias("mean"),
        (F.var_pop("x") * F.count("x")).alias("squares"), F.min("x").alias("least"), F.max("x").alias("greatest"))


def refresh_facts(spark: SparkSession, path: str, store: str, facts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``facts`` finds in each data file of the Parquet table at ``path``, kept in ``store``.

    ``facts`` is given the rows of files that came since the last call, with the columns
    of ``FILE``, and must group by these. Files that are gone or were rewritten are forgotten.
    """
    table = spark.read.parquet(path)
    files = _with_file(table).select(*FILE).distinct()
    known = load_table(spark, store).join(files, FILE, "left_semi") if latest_version(spark, store) else None
    new = files if known is None else files.join(known.select(*FILE).distinct(), FILE, "left_anti")
    paths = [r.file for r in new.select("file").collect()]
    if paths:
        found = facts(_with_file(spark.read.schema(table.schema).parquet(*paths)))
        save_table(found if known is None else known.unionByName(found), store)
        return load_table(spark, store)
    return facts(_with_file(table)) if known is None else known


def refresh_profile(spark: SparkSession, path: str, store: str, key: str | None = None) -> DataFrame:
    """Profile the Parquet table at ``path``, keeping in ``store`` what later runs need.

    A row per column but ``key``: ``n_rows``, ``n_missing`` and ``missing_pct`` (two
    decimals), and for numerical ones the present values' ``mean``, sample ``std``,
    ``least`` and ``greatest``. NULL and NaN are missing. Columns added later count as
    missing in older files only once these are rewritten.
    """
    fields = data_fields(spark.read.parquet(path), key)
    return _merged(refresh_facts(spark, path, store, lambda rows: _facts(rows, fields)))


def _merged(facts: DataFrame) -> DataFrame:
    """One row per column from the rows of all files."""
    column = ["column_no", "column_name"]
    total = facts.groupBy(*column).agg(
        F.sum("n_rows").alias("all_rows"), F.sum("n_missing").alias("all_missing"), F.sum("n").alias("all_n"),
        (F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n"))).alias("all_mean"), F.min("least").alias("all_least"), F.max("greatest").alias("all_greatest"))
    # Deviations of the files' means from the common one complete the squares within files.
    squares = facts.join(total.select("column_no", "all_mean"), "column_no").groupBy("column_no").agg(
        F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("all_mean"), F.lit(2))).alias("all_squares"))
    return total.join(squares, "column_no").select(
        F.col("column_no").cast("int").alias("column_no"), "column_name", F.col("all_rows").alias("n_rows"), F.col("all_missing").alias("n_missing"),
        F.bround(F.try_divide(100.0 * F.col("all_missing"), F.col("all_rows")), 2).alias("missing_pct"), F.col("all_mean").alias("mean"),
        F.sqrt(F.try_divide(F.col("all_squares"), F.when(F.col("all_n") > 1, F.col("all_n") - 1))).alias("std"),
        F.col("all_least").alias("least"), F.col("all_greatest").alias("greatest"))
