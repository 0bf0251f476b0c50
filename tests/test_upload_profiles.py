"""Upload typing and profiles against a plain-Python replay of the same rules."""

import csv
import io
import math
import re

from tablewright.plans import datasets

MISSING = {"", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None"}
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
BOOLEAN = {"True", "true", "TRUE", "False", "false", "FALSE"}


def _column_type(values):
    if not values:
        return "text"
    missing = [v is None or v in MISSING for v in values]
    present = [v for v, m in zip(values, missing) if not m]
    if not any(missing) and all(INTEGER.fullmatch(v.strip()) and -2**63 <= int(v.strip()) < 2**63 for v in values):
        return "integer"
    if all(NUMBER.fullmatch(v.strip()) for v in present):
        return "float"
    if not any(missing) and all(v in BOOLEAN for v in values):
        return "boolean"
    return "text"


def _typed(v, kind):
    if v is None or v in MISSING:
        return None
    return {"integer": lambda s: int(s.strip()), "float": lambda s: float(s.strip()),
            "boolean": lambda s: s in ("True", "true", "TRUE"), "text": lambda s: s}[kind](v)


def _expected_field(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return ""
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, float):
        return "inf" if v == math.inf else "-inf" if v == -math.inf else repr(v)
    return str(v)


def test_export_csv_round_trip(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    df = datasets.load(spark, data_dir)
    lines = {r["line_no"]: r["line"] for r in datasets.export_dataset_csv(spark, data_dir).collect()}
    assert lines[0].split(",") == df.columns[1:]
    text = "\n".join(lines[i] for i in range(len(lines))) + "\n"
    parsed = list(csv.reader(io.StringIO(text, newline="")))
    rows = df.orderBy("row_index").collect()
    assert len(parsed) == len(rows) + 1
    for row, fields in zip(rows, parsed[1:]):
        assert fields == [_expected_field(row[c]) for c in df.columns[1:]]
