"""Stored tables of many accounts: keep new versions of them, and delete datasets in bulk.

All datasets of one call are written by one Spark job, each into a folder of its own,
and a list of these folders is kept. Deleting looks the asked names up in that list, so
only folders that the same ``DatasetStore`` wrote are ever removed.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.rows import with_position
from tablewright.plans.uploads import arrow_fs
from tablewright.session import reliable_checkpoint
from tablewright.sources.sinks import load_table, save_table

# Executors need no copy of this package: its functions are shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAME = "dataset_file_name"
#: Rows of a dataset in one file, about, and files that one task writes.
ROWS_PER_PART, FILES_PER_TASK = 1_000_000, 500


class DatasetStore:
    """Stored datasets, with the catalog documents and the accounts that go with them.

    Everything is kept under a new folder within ``root``. A dataset exists if a document
    that is no working copy has its name; its working copy is named the same with
    ``_copy`` appended.
    """

    def __init__(self, spark: SparkSession, root: str, accounts: DataFrame, catalog: DataFrame):
        self.spark, self.folder = spark, f"{root.rstrip('/')}/{uuid.uuid4().hex}"
        #: One row per stored version: the dataset's name, the version's number and its folder.
        self.tables = spark.createDataFrame([], f"{NAME} string, version int, folder string")
        self._stores = 0
        save_table(accounts, f"{self.folder}/accounts")
        save_table(catalog, f"{self.folder}/dataset_catalog")

    def accounts(self) -> DataFrame:
        return load_table(self.spark, f"{self.folder}/accounts")

    def catalog(self) -> DataFrame:
        return load_table(self.spark, f"{self.folder}/dataset_catalog")

    def store(self, rows: DataFrame) -> None:
        """Store a new version of every dataset that ``dataset_file_name`` names in ``rows``."""
        self._stores += 1
        target = f"{self.folder}/tables/{self._stores}"
        named = rows.where(F.col(NAME).isNotNull())
        counts = named.groupBy(NAME).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_PART).cast("int").alias("tw_parts"))
        numbers = reliable_checkpoint(with_position(counts, [F.col(NAME)], "tw_table"))
        reliable_checkpoint(dealt_parts(named, numbers).mapInArrow(_write_parts(target), "tw_table long, tw_part int"))
        written = numbers.select(NAME, F.lit(self._stores).alias("version"), F.concat(F.lit(f"{target}/tw_table="), F.col("tw_table")).alias("folder"))
        self.tables = reliable_checkpoint(self.tables.unionByName(written))

    def read(self, name: str) -> DataFrame:
        """The newest version of one dataset."""
        newest = self.tables.where(F.col(NAME) == name).orderBy(F.desc("version")).first()
        if newest is None:
            raise ValueError(f"no stored dataset {name!r}")
        return self.spark.read.parquet(newest["folder"])

    def delete(self, requests: DataFrame) -> DataFrame:
        """Delete the datasets that accounts ask for, with all versions, working copies and documents.

        ``requests`` holds ``user_id`` and ``dataset_file_name``; repeated ones count once.
        One for a dataset that does not exist removes nothing, not even a copy that was
        left behind. The accounts' ``db_count``, null as 0, falls by their deleted datasets.

        Returns a row per deleted dataset: ``dataset_file_name``, ``user_id``,
        ``n_documents`` removed, ``had_copy`` and ``db_count_after``.
        """
        catalog, accounts = self.catalog(), self.accounts()
        documents = catalog.where(F.col(NAME).isNotNull()).groupBy(NAME).agg(
            F.count(F.lit(1)).alias("n"), F.max(~F.coalesce("is_copy", F.lit(False))).alias("exists"))
        copies = documents.select(F.col(NAME).alias("copy_name"), F.col("n").alias("n_copy"))
        deleted = reliable_checkpoint(
            requests.select("user_id", NAME).distinct().join(documents.where("exists"), NAME)
            .withColumn("copy_name", F.concat(NAME, F.lit("_copy"))).join(copies, "copy_name", "left"))
        names = deleted.select(F.explode(F.array(NAME, "copy_name")).alias(NAME)).distinct()

        # Documents and counts go first: a job that dies here leaves tables that nothing names.
        save_table(catalog.join(names, NAME, "left_anti").select(*catalog.columns), f"{self.folder}/dataset_catalog")
        fewer = deleted.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n_deleted"))
        left = F.when(F.col("n_deleted").isNull(), F.col("db_count")).otherwise(F.coalesce("db_count", F.lit(0)) - F.col("n_deleted")).cast("int")
        save_table(accounts.join(fewer, "id", "left").withColumn("db_count", left).select(*accounts.columns), f"{self.folder}/accounts")

        gone = self.tables.join(names, NAME, "left_semi").select("folder").repartition("folder")
        reliable_checkpoint(gone.mapInArrow(_remove_folders, "folder string"))
        self.tables = reliable_checkpoint(self.tables.join(names, NAME, "left_anti"))
        return deleted.join(self.accounts().select(F.col("id").alias("user_id"), F.col("db_count").alias("db_count_after")), "user_id").select(
            NAME, "user_id", (F.col("n") + F.coalesce("n_copy", F.lit(0))).alias("n_documents"),
            F.col("n_copy").isNotNull().alias("had_copy"), "db_count_after")


def dealt_parts(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """Deal the rows of many datasets out to tasks by the files they go to, each file's rows in one run.

    ``numbers`` gives each name its table's number and count of files. Small files cost
    time rather than bytes, so their number counts, too.
    """
    files = numbers.agg(F.coalesce(F.sum("tw_parts"), F.lit(0))).first()[0]
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-files // FILES_PER_TASK))
    # Maps have no hash; the other columns say which file a row goes to, so a task that runs again writes the same.
    hashed = F.xxhash64(*[F.col(f"`{c}`") for c, kind in rows.dtypes if "map<" not in kind])
    parts = rows.join(numbers, NAME).withColumn("tw_part", F.pmod(hashed, F.col("tw_parts")).cast("int"))
    return parts.drop(NAME, "tw_parts").repartition(tasks, "tw_table", "tw_part").sortWithinPartitions("tw_table", "tw_part")


def _write_parts(target: str):
    """Write each run of rows of one table and part as a Parquet file of that table's folder.

    A file gets its name when it is complete, and one that an earlier attempt of the task completed stays.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = arrow_fs(target)
        done, current, writer, temp = [], None, None, None

        def finish() -> None:
            writer.close()
            final = f"{base}/tw_table={current[0]}/part-{current[1]:05d}.parquet"
            if fs.get_file_info(final).type == pafs.FileType.NotFound:
                fs.move(temp, final)
            else:
                fs.delete_file(temp)
            done.append(current)

        for batch in batches:
            table, part = (batch.column(c).to_numpy() for c in ("tw_table", "tw_part"))
            data = batch.select([c for c in batch.schema.names if c not in ("tw_table", "tw_part")])
            cuts = [0, *(np.flatnonzero((np.diff(table) != 0) | (np.diff(part) != 0)) + 1).tolist(), len(batch)]
            for start, end in pairwise(cuts):
                if start == end:
                    continue
                key = int(table[start]), int(part[start])
                if key != current:
                    if writer:
                        finish()
                    current, folder = key, f"{base}/tw_table={key[0]}"
                    fs.create_dir(folder, recursive=True)
                    temp = f"{folder}/.part-{key[1]:05d}.{uuid.uuid4().hex}.tmp"
                    writer = pq.ParquetWriter(temp, data.schema, filesystem=fs, compression="snappy", store_schema=False)
                writer.write_batch(data.slice(start, end - start))
        if writer:
            finish()
        yield pa.record_batch({"tw_table": pa.array([t for t, _ in done], pa.int64()), "tw_part": pa.array([p for _, p in done], pa.int32())})

    return write


def _remove_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each folder; one that an earlier attempt of the task removed is passed over."""
    for batch in batches:
        for folder in batch.column("folder").to_pylist():
            fs, path = arrow_fs(folder)
            if fs.get_file_info(path).type != pafs.FileType.NotFound:
                fs.delete_dir(path)
        yield batch
