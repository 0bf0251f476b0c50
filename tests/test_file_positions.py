"""Deep pages come from the files that hold them, on rows made up for the test."""

import pytest

from tablewright.operators import file_positions
from tablewright.operators.file_positions import refresh_positions, stored_page


@pytest.fixture
def table(spark, tmp_path):
    """Keys 0, 2, ..., 1998 in ten files; every file but the first also has one row that belongs 50 rows earlier."""
    path = f"file://{tmp_path}/table"
    for n in range(10):
        keys = [2 * i for i in range(100 * n, 100 * n + 100)]
        late = [keys[0] - 101] if n else []
        spark.createDataFrame([(k, f"r{k}") for k in [*keys[::-1], *late]], "k long, name string").coalesce(1).write.mode("append").parquet(path)
    keys = sorted([2 * i for i in range(1000)] + [200 * n - 101 for n in range(1, 10)])
    return path, f"file://{tmp_path}/store", keys


def test_pages_are_those_of_the_sorted_table_and_few_files_are_read(spark, table, monkeypatch):
    path, store, keys = table
    positions = refresh_positions(spark, path, store, "k").cache()
    read, rows_at = [], file_positions.rows_at
    monkeypatch.setattr(file_positions, "rows_at", lambda rows, *rest: read.append(len(rows.inputFiles())) or rows_at(rows, *rest))
    for page in (0, 7, 10, 14, 55, 99, 100, -1, -2):
        got = stored_page(spark, path, positions, "k", page).orderBy("index").collect()
        start = 10 * (page if page >= 0 else page + 101)
        assert [(r["index"], r.k, r.name) for r in got] == [(i, k, f"r{k}") for i, k in enumerate(keys)][start : start + 10]
        assert {(r.n_rows, r.n_pages) for r in got} == {(1009, 101)}
    assert max(read) <= 3
    assert stored_page(spark, path, positions, "k", 101).count() == 0
    with pytest.raises(ValueError):
        stored_page(spark, path, positions, "k", -102)


def test_new_files_are_placed_and_an_empty_table_has_one_empty_page(spark, table, tmp_path):
    path, store, keys = table
    refresh_positions(spark, path, store, "k")
    spark.createDataFrame([(-5, "new")], "k long, name string").write.mode("append").parquet(path)
    first = stored_page(spark, path, refresh_positions(spark, path, store, "k"), "k", 0, 3).orderBy("index").collect()
    assert [r.k for r in first] == [-5, 0, 2]
    empty = f"file://{tmp_path}/empty"
    spark.createDataFrame([], "k long, name string").write.parquet(empty)
    assert stored_page(spark, empty, refresh_positions(spark, empty, f"{empty}_store", "k"), "k", 0).count() == 0
