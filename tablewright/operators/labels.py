"""Spellings of one label: values that differ in case, white space or Unicode form only."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.schema import col


def suggest_label_fixes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per value that is not its label's usual spelling, that spelling: ``(column_name, value, replacement, n_rows)``.

    The usual spelling is the value with the most rows, ties to the smallest by code
    point. Only distinct values leave Spark's own expressions, to be put in Unicode
    form NFC. The result serves ``find_replace`` as pairs.
    """

    @F.pandas_udf("string")
    def label(values: pd.Series) -> pd.Series:
        return values.map(lambda v: " ".join(unicodedata.normalize("NFC", v).lower().split()))

    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns]))
    counted = df.select(cells).where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    spellings = Window.partitionBy("column_name", "label")
    usual = F.min(F.struct((-F.col("n_rows")).alias("fewer"), F.col("value").alias("replacement"))).over(spellings)
    return (counted.withColumn("label", label("value")).withColumn("usual", usual).where("value != usual.replacement")
            .select("column_name", "value", "usual.replacement", "n_rows"))
