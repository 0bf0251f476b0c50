"""Compare a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

PACKAGE = Path(__file__).resolve().parent.parent / "tablewright"
SQL_DIRS = [PACKAGE / "plans" / "sql", PACKAGE / "streaming" / "sql"]
TABLES = ["specimens", "upload_files", "accounts", "dataset_catalog"]


class DuckResult:
    """DuckDB rows as plain Python values, with their column names."""

    def __init__(self, columns, records):
        self.columns = columns
        self.records = records


def duckdb_result(sql: str, data_dir: str) -> DuckResult:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return DuckResult(names, [dict(zip(names, row)) for row in cur.fetchall()])


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((x is None, "" if isinstance(x, float) else str(x)) for x in row)


def assert_same(spark_rows, duck: DuckResult, columns, rel=1e-9):
    left = sorted(rows_of([r.asDict() for r in spark_rows], columns), key=_sort_key)
    right = sorted(rows_of(duck.records, columns), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b, rel), f"rows differ:\n spark  {a}\n duckdb {b}"
