"""Places in a sorted table are found by counting, on rows made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators import rows, selection


@pytest.fixture
def table(spark):
    rng = random.Random(5)
    values = [(i, rng.choice([None, "", "a", "B", "é", "zz"]), rng.choice([None, 1.5, -2.0, float("nan"), float("inf"), 0.0])) for i in range(3000)]
    return values, spark.createDataFrame(values, "id long, name string, x double").repartition(5)


def in_order(values):
    """Name descending, x ascending, missing last, then id."""
    def key(row):
        i, name, x = row
        return name is None, [-b for b in (name or "").encode()] + [1], x is None or x != x, x if x is not None and x == x else 0, i
    return sorted(values, key=key)


def test_any_place_is_found_without_a_sort_of_the_table(table, monkeypatch):
    monkeypatch.setattr(selection, "SORTED_AT_ONCE", 60)
    monkeypatch.setattr(selection, "SHALLOW", 10)
    values, df = table
    expected = [r[0] for r in in_order(values)]
    keys = [(F.col("name"), False), (F.when(~F.isnan("x"), F.col("x")), True), (F.col("id"), True)]
    for start, end in ((0, 5), (700, 720), (2990, 3000), (2995, 3005), (3000, 3010), (1500, 1500)):
        got = selection.rows_at(df, keys, start, end).orderBy("position").collect()
        assert [r.id for r in got] == expected[start:end]
        assert [r.position for r in got] == list(range(start, min(end, 3000)))


def test_open_ended_slices_show_both_ends(table, monkeypatch):
    monkeypatch.setattr(selection, "SORTED_AT_ONCE", 60)
    monkeypatch.setattr(selection, "SHALLOW", 10)
    values, df = table
    expected = [r[0] for r in in_order(values)]
    got = rows.query_table(df, "id", sort={"name": False, "x": True}, columns=["x"], start=100).orderBy("position").collect()
    assert [r.id for r in got] == expected[100:105] + expected[-5:]
    assert {r.n_rows for r in got} == {2900} and got[0].asDict().keys() == {"id", "x", "position", "n_rows"}
    assert rows.query_table(df, "id", start=5000).count() == 0
    page = rows.paginate(df, "id", df.where("id % 2 = 1"), 120).orderBy("id").collect()
    assert [r.id for r in page] == list(range(2401, 2421, 2)) and [r["index"] for r in page] == [r.id for r in page]
