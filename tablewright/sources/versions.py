"""Removal of old versions of saved tables, without disturbing those who read them.

Every save adds a version, so a stream that publishes a result per batch would fill the
storage. A long job holds a lease on the version that it reads; versions without one are
removed once they have been replaced for some time. A reader first writes its lease and
then looks whether the version is still published; a removal first withdraws the version
and then looks for leases. So one of the two always sees the other.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.sinks import MARKERS, _fs, latest_version, path_exists, written_versions

LEASES = "_leases"


@contextmanager
def leased_table(spark: SparkSession, path: str, hours: float = 24) -> Iterator[DataFrame]:
    """The newest version of a saved table, kept in storage until the block ends.

    A reader that dies leaves its lease behind, which counts for ``hours``; a job that may
    run longer must ask for more.
    """
    path = path.rstrip("/")
    while True:
        version = latest_version(spark, path)
        if version is None:
            raise ValueError(f"no saved dataset at {path!r}")
        until = int((time.time() + 3600 * hours) * 1000)
        fs, lease = _fs(spark, f"{path}/{LEASES}/{version}/{until}-{uuid.uuid4().hex}")
        fs.create(lease, False).close()
        if path_exists(spark, f"{path}/{MARKERS}/{version}"):
            break
        fs.delete(lease, False)
    try:
        yield spark.read.parquet(f"{path}/{version}")
    finally:
        fs.delete(lease, False)


def _is_leased(spark: SparkSession, path: str, version: str) -> bool:
    fs, leases = _fs(spark, f"{path}/{LEASES}/{version}")
    names = [str(s.getPath().getName()) for s in fs.listStatus(leases)] if fs.exists(leases) else []
    return any(int(name.split("-")[0]) > time.time() * 1000 for name in names)


def retire_versions(spark: SparkSession, path: str, replaced_for: float = 24 * 3600) -> list[str]:
    """Remove the versions of a saved table that were replaced ``replaced_for`` seconds ago or earlier.

    The newest version, leased ones and those that another process saved stay. Readers
    without a lease have ``replaced_for`` seconds to finish. Returns the removed folders.
    """
    path = path.rstrip("/")
    fs, markers = _fs(spark, f"{path}/{MARKERS}")
    published = sorted((str(s.getPath().getName()), s.getModificationTime()) for s in fs.listStatus(markers)) if fs.exists(markers) else []
    removed = []
    for (version, _), (_, replaced_at) in zip(published, published[1:]):
        folder = f"{path}/{version}"
        if folder not in written_versions or replaced_at > (time.time() - replaced_for) * 1000:
            continue
        marker = _fs(spark, f"{path}/{MARKERS}/{version}")[1]
        fs.delete(marker, False)
        if _is_leased(spark, path, version):
            fs.create(marker, False).close()
            continue
        fs.delete(_fs(spark, folder)[1], True)
        written_versions.discard(folder)
        removed.append(folder)
    return removed
