"""Every job with a DuckDB twin returns the same rows as the twin."""

import pytest

from tablewright.plans import accounts, catalog, datasets
from tablewright.streaming import profiles
from tests.compare import SQL_DIRS, assert_same, duckdb_result

JOBS = {n: getattr(m, n) for m in (datasets, catalog, accounts, profiles) for n in dir(m)}
TWINS = {p.stem: p for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}
NAMES = sorted(TWINS)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, data_root, name, tables):
    data_dir = f"{data_root}/{tables}"
    result = JOBS[name](spark, data_dir)
    expected = duckdb_result(TWINS[name].read_text(), data_dir)
    assert list(result.columns) == list(expected.columns)
    assert_same(result.collect(), expected, list(expected.columns))
