"""Bulk deletion removes what was asked for and nothing else; accounts and documents are made up for the test."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewright.plans import stored_datasets
from tablewright.plans.stored_datasets import DatasetStore

CATALOG = [(1, "a_1", False), (2, "a_1", None), (3, "a_1_copy", True), (4, "b_1", False), (5, "a_2_copy", True),
           (6, "a_3", True), (7, "a b=%/_4", False), (8, None, None), (9, "b_1_copy", True)]
ACCOUNTS = [(1, 2, "x"), (2, 1, "y"), (3, 5, None), (4, None, "z")]


@pytest.fixture
def store(spark, tmp_path):
    store = DatasetStore(spark, f"file://{tmp_path}", spark.createDataFrame(ACCOUNTS, "id long, db_count int, name string"),
                         spark.createDataFrame(CATALOG, "id long, dataset_file_name string, is_copy boolean"))
    names = [n for _, n, _ in CATALOG if n]
    for version in (1, 2):
        store.store(spark.createDataFrame([(n, version, i) for n in names for i in range(3)], "dataset_file_name string, version int, row int"))
    return store


def folders(tmp_path):
    return {str(p) for p in Path(tmp_path).rglob("tw_table=*")}


def test_deleting_removes_all_versions_copies_and_documents(spark, store, tmp_path):
    listed = {r.folder.removeprefix("file://"): r.dataset_file_name for r in store.tables.collect()}
    assert set(listed) == folders(tmp_path) and len(listed) == 2 * 7
    asked = [(1, "a_1"), (1, "a_1"), (2, "a_2"), (3, "a_3"), (4, "a b=%/_4"), (4, "none_4"), (4, None)]
    got = store.delete(spark.createDataFrame(asked, "user_id long, dataset_file_name string")).collect()
    assert sorted(map(tuple, got)) == [("a b=%/_4", 4, 1, False, -1), ("a_1", 1, 3, True, 1)]
    assert {listed[f] for f in folders(tmp_path)} == {"b_1", "b_1_copy", "a_2_copy", "a_3"}
    assert {r.id for r in store.catalog().collect()} == {4, 5, 6, 8, 9}
    assert sorted(map(tuple, store.accounts().collect())) == [(1, 1, "x"), (2, 1, "y"), (3, 5, None), (4, -1, "z")]
    assert {(r.version, r.row) for r in store.read("b_1").collect()} == {(2, 0), (2, 1), (2, 2)}
    with pytest.raises(ValueError):
        store.read("a_1")


def test_a_second_request_finds_nothing(spark, store, tmp_path):
    asked = spark.createDataFrame([(1, "b_1")], "user_id long, dataset_file_name string")
    assert store.delete(asked).count() == 1
    left, accounts = folders(tmp_path), store.accounts().collect()
    assert store.delete(asked).count() == 0
    assert folders(tmp_path) == left and sorted(store.accounts().collect()) == sorted(accounts)


def test_many_small_datasets_are_written_by_many_tasks_and_large_ones_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_datasets, "ROWS_PER_PART", 100)
    store = DatasetStore(spark, f"file://{tmp_path}", *(spark.createDataFrame(r, s) for r, s in (
        (ACCOUNTS, "id long, db_count int, name string"), (CATALOG, "id long, dataset_file_name string, is_copy boolean"))))
    tasks, dealt = [], stored_datasets.dealt_parts
    monkeypatch.setattr(stored_datasets, "dealt_parts", lambda *args: tasks.append(dealt(*args)) or tasks[-1])
    rows = [(f"small_{i}", i, None) for i in range(200)] + [("large_1", i, {"a": i}) for i in range(1000)]
    store.store(spark.createDataFrame(rows, "dataset_file_name string, n int, m map<string, int>"))
    assert tasks[0].select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(r.n for r in store.read("large_1").collect()) == list(range(1000))
    assert store.read("small_7").collect() == [(7, None)]
    files = [len(list(Path(f).glob("part-*"))) for f in folders(tmp_path)]
    assert len(files) == 201 and max(files) > 5
