"""Streaming profiles that stay current while a dataset's rows arrive.

Both are Structured Streaming aggregations whose state lives in the query's
checkpoint, so a restart resumes from the last committed batch: no row is
counted twice and none is missed. Each committed batch publishes the complete
result as a new version of a saved table, which readers pick up atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import is_missing
from tablewright.schema import data_fields
from tablewright.session import output_path
from tablewright.sources.sinks import load_table, save_table
from tablewright.sources.tables import table_path
from tablewright.sources.versions import retire_versions


def missing_counts_stream(rows: DataFrame, key: str | None = None) -> DataFrame:
    """A running one-row aggregate: all rows seen and the missing cells of each column."""
    fields = data_fields(rows, key)
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
    )


def missing_profile(counts: DataFrame, fields) -> DataFrame:
    """Long form of the running counts: one row per column with its missing percentage."""
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("n_missing")) for i, f in enumerate(fields)
    ])
    return counts.select("n_rows", F.inline(pairs)).select(
        "column_name", F.col("n_rows").cast("long"), F.col("n_missing").cast("long"),
        F.bround(F.try_divide(100.0 * F.col("n_missing"), F.col("n_rows")), 2).alias("missing_pct"),
    )


def value_counts_stream(rows: DataFrame, column: str) -> DataFrame:
    """Running row count per present value of ``column``."""
    return rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()


def run_to_table(aggregated: DataFrame, checkpoint: str, target: str, available_now: bool = True):
    """Run a complete-mode aggregation, publishing each batch's result to ``target``.

    With ``available_now`` the query processes everything there is and stops;
    otherwise it keeps running and the caller owns the returned query. Results that were
    replaced a day ago are removed, so that a long run does not fill the storage.
    """
    def publish(batch: DataFrame, epoch: int) -> None:
        save_table(batch, target, mode="replace")
        retire_versions(batch.sparkSession, target)

    writer = (aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def table_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream a Parquet table stored as one file or as a folder of part files."""
    # A stream reads a plain path as a folder, but a pattern as whatever it matches.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(pattern))


# Jobs ---------------------------------------------------------------------


def stream_missing_profile(spark, data_dir, key: str = "row_index"):
    """Missing-value profile of specimens kept current as its files arrive."""
    rows = table_stream(spark, table_path(data_dir, "specimens"))
    fields = data_fields(rows, key)
    out = output_path(spark, "stream_missing_profile", data_dir)
    run_to_table(missing_counts_stream(rows, key), f"{out}/checkpoint", f"{out}/counts")
    return missing_profile(load_table(spark, f"{out}/counts"), fields)


def stream_value_counts(spark, data_dir, column: str = "species"):
    """Species counts of specimens kept current as its files arrive."""
    rows = table_stream(spark, table_path(data_dir, "specimens"))
    out = output_path(spark, "stream_value_counts", data_dir)
    run_to_table(value_counts_stream(rows, column), f"{out}/checkpoint", f"{out}/counts")
    return load_table(spark, f"{out}/counts").select("value", F.col("count").cast("long"))
