"""Readers and writers: CSV typing, versioned saves and file-order keys."""

import pytest

from tablewright.sources.sinks import load_table, save_table
from tablewright.sources.tables import read_csv, read_parquet, table_cells


def test_read_csv_types_like_the_portal(spark, tmp_path):
    # A messy CSV made up for the test: doubled quotes, a quoted newline, NA among numbers, 1d, a date.
    path = tmp_path / "messy.csv"
    path.write_text(
        'id,score,flag,note,when,code\n'
        '1,2.5,True,"say ""hi""",2024-01-02,1d\n'
        '2,NA,false,"two\nlines",2024-01-03,7\n'
        '3,-1e2,TRUE,plain,03/01/2024,8\n'
    )
    df = read_csv(spark, str(path))
    types = dict(df.dtypes)
    assert types == {"row_index": "bigint", "id": "bigint", "score": "double", "flag": "boolean", "note": "string",
                     "when": "string", "code": "string"}
    rows = df.orderBy("id").collect()
    assert [r["score"] for r in rows] == [2.5, None, -100.0]
    assert rows[0]["note"] == 'say "hi"' and rows[1]["note"] == "two\nlines"
    assert [r["flag"] for r in rows] == [True, False, True]


def test_save_versions_and_refuse_existing(spark, tmp_path):
    path = f"file://{tmp_path}/saved"
    first = spark.range(3)
    save_table(first, path, mode="create")
    old = load_table(spark, path)
    with pytest.raises(ValueError):
        save_table(first, path, mode="create")
    save_table(spark.range(5), path, mode="replace")
    assert load_table(spark, path).count() == 5
    assert old.count() == 3


def test_read_parquet_order_key(spark, tmp_path):
    path = f"file://{tmp_path}/ordered"
    spark.range(10).coalesce(1).write.parquet(path)
    df = read_parquet(spark, path, order_key="__order")
    keys = [r["__order"]["row"] for r in df.orderBy("__order").collect()]
    assert keys == list(range(10))


def test_csv_headers_and_cells(spark, tmp_path):
    # A made-up file with an empty and two repeated headers, and a short row.
    path = tmp_path / "headers.csv"
    path.write_text("a,,a,A\n1,x,2.5,true\n2,n/a\n")
    cells = table_cells(read_csv(spark, str(path))).orderBy("row_no", "column_no").collect()
    assert [tuple(c) for c in cells] == [
        (0, 0, "a", "integer", 1, None, None, None), (0, 1, "Unnamed: 1", "text", None, None, None, "x"),
        (0, 2, "a.1", "float", None, 2.5, None, None), (0, 3, "A", "text", None, None, None, "true"),
        (1, 0, "a", "integer", 2, None, None, None), (1, 1, "Unnamed: 1", "text", None, None, None, None),
        (1, 2, "a.1", "float", None, None, None, None), (1, 3, "A", "text", None, None, None, None)]
