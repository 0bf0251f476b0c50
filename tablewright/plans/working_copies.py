"""Working copies: edits of a saved dataset, kept in storage until they are saved or dropped.

One stored value names the table of the saved version and that of the working copy.
Saving makes the copy's table the saved version, reverting forgets it; both are one
atomic change that writes no rows, and readers of older tables are not disturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans import datasets
from tablewright.plans.catalog import upsert_documents
from tablewright.session import output_path
from tablewright.sources.pointers import move_pointer, read_pointer
from tablewright.sources.sinks import _fs, latest_version, load_table, save_table
from tablewright.sources.tables import read_table

#: Tables that this process wrote. Only these are ever deleted.
_written: set[str] = set()


class EditedDataset:
    """A dataset with at most one working copy; every process that opens it finds the same one.

    ``folder`` keeps the tables, the catalog and what is current. As long as nothing was
    saved there, the dataset and its catalog are those of ``data_dir``. An object acts on
    what it last read: if another session has changed the dataset since, it fails with
    ``ChangedMeanwhile`` and changes nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None, name: str = datasets.DATASET, key: str = datasets.KEY):
        self.spark, self.data_dir, self.name, self.key = spark, data_dir, name, key
        self.folder = (folder or output_path(spark, "working_copies", data_dir)).rstrip("/")
        self.seen, self.current = read_pointer(spark, self._pointer)

    @property
    def _pointer(self) -> str:
        return f"{self.folder}/{self.name}_current"

    def read(self) -> DataFrame:
        """The working copy while there is one, else the saved version."""
        self.seen, self.current = read_pointer(self.spark, self._pointer)
        return self.spark.read.parquet(self.current["copy"]) if self.current.get("copy") else self.read_saved()

    def read_saved(self) -> DataFrame:
        """The saved version, which exports give."""
        saved = self.current.get("saved")
        return self.spark.read.parquet(saved) if saved else read_table(self.spark, self.data_dir, self.name)

    def catalog(self) -> DataFrame:
        """The metadata documents of the dataset, its copy and all others."""
        path = f"{self.folder}/dataset_catalog"
        return load_table(self.spark, path) if latest_version(self.spark, path) else read_table(self.spark, self.data_dir, "dataset_catalog")

    def store_copy(self, edited: DataFrame) -> None:
        """Keep ``edited`` as the working copy; it replaces an earlier one."""
        table = f"{self.folder}/{self.name}_{uuid.uuid4().hex}"
        edited.write.option("compression", "snappy").parquet(table)
        _written.add(table)
        earlier = self.current.get("copy")
        try:
            self._change({"saved": self.current.get("saved"), "copy": table})
        except ValueError:
            self._delete(table)
            raise
        self._document(f"{self.name}_copy", is_copy=True)
        self._delete(earlier)

    def save(self) -> None:
        """Make the working copy the saved version; fail if there is none."""
        copy = self._copy()
        self._change({"saved": copy, "copy": None})
        self._document(self.name, is_copy=False)
        self._forget_document()

    def revert(self) -> None:
        """Drop the working copy with all its edits, and its document; fail if there is none."""
        copy = self._copy()
        self._change({"saved": self.current.get("saved"), "copy": None})
        self._forget_document()
        self._delete(copy)

    def unused_tables(self) -> list[str]:
        """Tables of this dataset that are neither saved nor being edited: what earlier processes left behind.

        They may still be read by running jobs, and are left for the caller to remove.
        """
        fs, path = _fs(self.spark, self.folder)
        names = [str(s.getPath().getName()) for s in fs.listStatus(path)] if fs.exists(path) else []
        used = {str(t).rsplit("/", 1)[-1] for t in read_pointer(self.spark, self._pointer)[1].values()} | {f"{self.name}_current"}
        return sorted(f"{self.folder}/{n}" for n in names if n.startswith(f"{self.name}_") and n not in used)

    def _copy(self) -> str:
        if not self.current.get("copy"):
            raise ValueError(f"{self.name} has no working copy")
        return self.current["copy"]

    def _change(self, value: dict) -> None:
        self.seen, self.current = move_pointer(self.spark, self._pointer, self.seen, value), value

    def _document(self, file_name: str, is_copy: bool) -> None:
        document = datasets.refresh_metadata_document(self.spark.read.parquet(self.current["copy" if is_copy else "saved"]), self.key).withColumns({
            "dataset_file_name": F.lit(file_name), "is_copy": F.lit(is_copy), "is_copy_modified": F.lit(is_copy),
            "deleted_column_list": F.array().cast("array<string>")})
        save_table(upsert_documents(self.catalog(), document), f"{self.folder}/dataset_catalog")

    def _forget_document(self) -> None:
        others = self.catalog().where(~F.col("dataset_file_name").eqNullSafe(f"{self.name}_copy"))
        save_table(others, f"{self.folder}/dataset_catalog")

    def _delete(self, table: str | None) -> None:
        """Delete a table that this process wrote; others stay."""
        if table in _written:
            fs, path = _fs(self.spark, table)
            fs.delete(path, True)
            _written.discard(table)
