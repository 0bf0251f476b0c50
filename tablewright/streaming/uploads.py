"""The upload job over upload requests read as a stream.

Batches only land their requests. Admission depends on the order of ``received_at``, and
a late request can change which uploads are admitted, so it runs once, over all landed
requests, when the stream has been consumed; only then are tables and catalog documents
written. A batch replayed after a restart lands its requests again, which count as
repeated deliveries and are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.uploads import ingest
from tablewright.session import output_path
from tablewright.sources.sinks import load_table, save_table
from tablewright.sources.tables import read_table, table_path
from tablewright.streaming.profiles import table_stream


def land_requests(requests: DataFrame, out_root: str) -> None:
    """Land all requests that a streaming DataFrame holds now; a later call resumes after them."""
    def land(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(f"{out_root}/landing")

    (requests.writeStream.option("checkpointLocation", f"{out_root}/checkpoint").foreachBatch(land)
     .trigger(availableNow=True).start().awaitTermination())


def ingest_landed(spark: SparkSession, accounts: DataFrame, catalog: DataFrame, out_root: str) -> DataFrame:
    """Run the upload job over all landed requests, once the stream has ended."""
    result = ingest(spark, spark.read.parquet(f"{out_root}/landing"), accounts, catalog, out_root)
    save_table(result, f"{out_root}/result")
    return load_table(spark, f"{out_root}/result")


def stream_ingest_uploads(spark, data_dir):
    """Land upload_files as a stream, then run the upload job over what it held."""
    out_root = output_path(spark, "stream_ingest", data_dir)
    land_requests(table_stream(spark, table_path(data_dir, "upload_files")), out_root)
    return ingest_landed(spark, read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "dataset_catalog"), out_root)
