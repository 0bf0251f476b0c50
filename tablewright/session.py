"""Session-level helpers: where checkpoints and job outputs go.

Lineage is cut with reliable ``checkpoint()`` into the folder the session names
in ``spark.checkpoint.dir``, which on a cluster is shared storage. Only where it
is unset (a local test session) is a folder under the warehouse directory used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

#: Inputs below this size for each core are dealt to all cores.
SPREAD_BYTES = 32 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it from the config if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def output_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder of one job's written tables for the inputs in ``data_dir``.

    ``tablewright.output.dir`` chooses the parent, else ``spark.checkpoint.dir``. A rerun
    gets the same folder, so it resumes streams, skips tables already stored and
    replaces saved versions. With neither setting the folder lasts for the session.
    """
    root = spark.conf.get("tablewright.output.dir", None)
    if not root:
        root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/") + "/outputs"
    inputs = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{name}-{inputs}"


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy stage of a small input one partition per core.

    A small input (one Parquet row group, say) arrives as a single partition,
    which would leave all but one core idle. The optimizer's size estimate tells
    small inputs without running them; larger ones pass through, with no shuffle added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(cores) if estimate < cores * SPREAD_BYTES else df
