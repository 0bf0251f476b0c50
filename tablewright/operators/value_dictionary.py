"""A sorted dictionary of a table's text values, for searches as a user types.

The dictionary has each distinct value once, with the first row that holds it, in the
order of its lower-case form. A prefix then covers one range of it: Spark skips the
files and row groups outside that range and never reads the column itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.rows import with_position
from tablewright.schema import col
from tablewright.sources.sinks import load_table, save_table


def store_value_dictionary(df: DataFrame, columns: list[str], key: str, folder: str) -> None:
    """Write the dictionary of ``columns`` to ``folder``, as a new version if there is one."""
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns]))
    values = df.select(col(key).alias("row"), cells).where("value is not null").groupBy("column_name", "value").agg(F.min("row").alias("first_row_index"))
    save_table(values.withColumn("folded", F.lower("value")).orderBy("column_name", "folded"), folder)


def search_dictionary(spark: SparkSession, folder: str, column: str, prefix: str) -> DataFrame:
    """Values of ``column`` that start with ``prefix``, ignoring case, numbered by first appearance."""
    found = load_table(spark, folder).where((F.col("column_name") == column) & F.col("folded").startswith(F.lower(F.lit(prefix))))
    return with_position(found, ["first_row_index"], "ordinal").select(F.col("ordinal").cast("int"), "value", "first_row_index")
