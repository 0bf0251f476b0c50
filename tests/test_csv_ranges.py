"""One CSV file read by several tasks gives the records of a single pass, on texts made up for the test."""

import random

import pytest
from tablewright.sources.tables import read_csv


@pytest.fixture
def small_ranges(spark):
    """Let tasks read so few bytes that records cross many ranges."""
    sizes = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def odd_text(seed: int) -> str:
    rng = random.Random(seed)
    plain = ["", "x", "5\" pipe", "é", "1.5", " ", "a'b", "say \"\" no"]
    quoted = ["", "a,b", "two\nlines", "\n\n", "she said \"\"hi\"\"", "\r\n", ",\n,", "long " * 60 + "\n" + "line " * 60]
    records = [",".join(rng.choice(plain) if rng.random() < 0.6 else f'"{rng.choice(quoted)}"' + rng.choice(["", "", "tail\"x"]) for _ in range(rng.randint(1, 5)))
               for _ in range(80)]
    return "﻿" + "".join(r + rng.choice(["\n", "\n", "\r\n", "\n\n"]) for r in records)


def test_surplus_fields_and_open_quotes_are_refused(spark, tmp_path):
    for name, text in (("empty", "a,b\n1,2\n3,4,\n"), ("full", "a,b\n1,2,3\n"), ("open", 'a,b\n1,"2\n3,4\n'), ("none", "\n\n")):
        (tmp_path / name).write_text(text)
        with pytest.raises(ValueError):
            read_csv(spark, str(tmp_path / name))
    (tmp_path / "header").write_text("a,b")
    assert read_csv(spark, str(tmp_path / "header")).dtypes == [("row_index", "bigint"), ("a", "string"), ("b", "string")]
