"""Edge cases of values, headers and constant columns. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tablewright.functions.expressions import double_text
from tablewright.operators import binning, charts, transform
from tablewright.plans.catalog import upsert_documents
from tablewright.sources.tables import read_csv


@pytest.mark.parametrize("value, text", [
    (1e-20, "0.00000000000000000001"), (1.2345678901234567e-4, "0.00012345678901234567"), (-2.5e-7, "-0.00000025"),
    (12345678.9, "12345678.9"), (1e7, "10000000.0"), (0.1, "0.1"), (3.0, "3.0"), (1e21, "1000000000000000000000.0")])
def test_double_text_reads_back(spark, value, text):
    got = spark.createDataFrame([(value,)], "x double").select(double_text(F.col("x"))).first()[0]
    assert got == text and float(got) == value


def test_number_with_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",)], "x string")
    assert [r.x for r in transform.to_numerical(df, ["x"]).collect()] == [12.0, None]


@pytest.mark.parametrize("binner", [binning.bin_uniform, binning.bin_kmeans])
def test_constant_column_is_in_the_first_bin(spark, binner):
    assert {r.x for r in binner(spark.createDataFrame([(4.0,)] * 3, "x double"), "x", 3).collect()} == {0}


def test_constant_column_has_one_quantile_indicator(spark):
    df = spark.createDataFrame([(1, 4.0), (2, 4.0), (3, 4.0)], "k long, x double")
    assert {r.indicator for r in binning.bin_one_hot(df, "x", "k", "quantile", 3, "b").collect()} == {"b0"}


def test_csv_with_surplus_fields_is_refused(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\n1,2\n3,4,5\n")
    with pytest.raises(ValueError):
        read_csv(spark, str(tmp_path / "x.csv"))


def test_refreshed_document_keeps_its_owner(spark):
    catalog = spark.createDataFrame([(1, "d_1", "o@example.com", 5)], "id long, dataset_file_name string, user_email string, n_rows long")
    new = spark.createDataFrame([("d_1", 7)], "dataset_file_name string, n_rows long")
    assert [tuple(r) for r in upsert_documents(catalog, new).collect()] == [(2, "d_1", "o@example.com", 7)]


def test_outliers_as_rows(spark):
    df = spark.createDataFrame([(i, float(i % 5), 1) for i in range(20)] + [(20, 99.0, 1), (21, None, 1), (22, -50.0, 1)], "k long, x double, c long")
    assert {tuple(r) for r in charts.outlier_rows(df, "k").collect()} == {(20, "x", 99.0, "high"), (22, "x", -50.0, "low")}


def test_replacements_in_several_columns_do_not_cascade(spark):
    df = spark.createDataFrame([("p", 450.0), ("q", 1.0)], "s string, x double")
    got = transform.find_replace_columns(df, {"s": [("p", "q"), ("q", "p")], "x": [(450.0, 4.5)]}).collect()
    assert [tuple(r) for r in got] == [("q", 4.5), ("p", 1.0)]
