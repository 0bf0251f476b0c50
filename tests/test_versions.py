"""Old versions go after their time, but not while someone holds a lease on them."""

import time

import pytest

from tablewright.sources import sinks
from tablewright.sources.sinks import load_table, save_table
from tablewright.sources.versions import leased_table, retire_versions


def test_versions_without_a_lease_are_removed(spark, tmp_path):
    path = f"file://{tmp_path}/table"
    versions = [save_table(spark.range(n), path) for n in (1, 2)]
    with leased_table(spark, path) as rows:
        versions += [save_table(spark.range(n), path) for n in (3, 4)]
        assert retire_versions(spark, path) == []
        assert retire_versions(spark, path, 0) == [versions[0], versions[2]]
        assert rows.count() == 2 and load_table(spark, path).count() == 4
    assert retire_versions(spark, path, 0) == [versions[1]]
    assert load_table(spark, path).count() == 4 and retire_versions(spark, path, 0) == []


def test_versions_of_other_processes_stay_and_leases_run_out(spark, tmp_path):
    path = f"file://{tmp_path}/table"
    other, own = save_table(spark.range(1), path), save_table(spark.range(2), path)
    sinks.written_versions.discard(other)
    with leased_table(spark, path, hours=1e-6):
        save_table(spark.range(3), path)
        time.sleep(0.1)
        assert retire_versions(spark, path, 0) == [own]
    assert spark.read.parquet(other).count() == 1
    with pytest.raises(ValueError), leased_table(spark, f"{path}_none"):
        pass
