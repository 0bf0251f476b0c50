"""Readers: stored Parquet tables and CSV files with the portal's type inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.csv_types import SPARK_TYPE, cell_missing, kind_of, type_flags, typed_value
from tablewright.sources.csv_ranges import csv_records
from tablewright.sources.upload_csv import header_names


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, order_key: str | None = None) -> DataFrame:
    """Read Parquet; with ``order_key``, add a row-order key from the file and row position.

    The key is ``(file_path, row_index)`` of each row within its file, taken from
    the scan's metadata, so file order survives any later shuffle.
    """
    df = spark.read.parquet(path)
    if order_key:
        df = df.withColumn(order_key, F.struct(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))
    return df


def read_csv(spark: SparkSession, path: str, order_key: str | None = "row_index") -> DataFrame:
    """CSV with a header, typed the way the portal types uploads.

    Several tasks read one file, though quoted fields may span lines. A folder of part
    files is one file, whose header stands in the first. Missing tokens become NULL.
    Each column is then integer, float, boolean or text by one aggregation over the
    whole column, and one projection casts them. Headers are named as in uploads: an
    empty one by its place, repeats with a suffix. ``order_key`` is the row's 0-based
    place in the file. A row with more fields than the header fails the call. Spark's
    own ``inferSchema`` differs: it infers dates and turns a column with one ``NA`` into text.
    """
    records = csv_records(spark, path)
    first = records.where("record_no = 0").first()
    if first is None:
        raise ValueError(f"{path} has no header")
    names = header_names(first.fields)
    cells = [F.get("fields", F.lit(i)).alias(f"c{i}") for i in range(len(names))]
    raw = records.where("record_no > 0").select((F.col("record_no") - 1).alias("position"), F.size("fields").alias("width"), *cells)
    flags = [F.max("width").alias("widest")]
    for i in range(len(names)):
        c = F.col(f"c{i}")
        flags.append(F.count(F.lit(1)).alias(f"n_{i}"))
        flags += type_flags(c, cell_missing(c), f"_{i}")
    row = raw.agg(*flags).first()
    if (row["widest"] or 0) > len(names):
        raise ValueError(f"{path} has rows with more fields than its header")
    out = [F.col("position").alias(order_key)] if order_key else []
    for i, name in enumerate(names):
        c = F.col(f"c{i}")
        kind = kind_of(row[f"n_{i}"], row[f"all_integer_{i}"], row[f"all_number_{i}"], row[f"all_boolean_{i}"])
        out.append(typed_value(c, cell_missing(c), kind, SPARK_TYPE[kind]).alias(name))
    return raw.select(*out)


def table_cells(df: DataFrame, key: str = "row_index") -> DataFrame:
    """A typed table in long form: one row for each cell, its value in the column of its type.

    ``row_no`` is the row's ``key``, ``column_no`` the column's place among the others.
    A missing cell is null in all four value columns.
    """
    kinds = {spark_type: kind for kind, spark_type in SPARK_TYPE.items()}
    places = {"value_long": "bigint", "value_double": "double", "value_bool": "boolean", "value_text": "string"}
    # By place, as file headers may differ in case only.
    at = df.columns.index(key)
    row = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    cells = [
        F.struct(F.lit(number).alias("column_no"), F.lit(name).alias("column_name"), F.lit(kinds[dtype]).alias("column_type"),
                 *[(F.col(f"c{i}") if dtype == t else F.lit(None)).cast(t).alias(place) for place, t in places.items()])
        for number, (i, (name, dtype)) in enumerate((i, c) for i, c in enumerate(df.dtypes) if i != at)
    ]
    return row.select(F.col(f"c{at}").alias("row_no"), F.inline(F.array(*cells)))
