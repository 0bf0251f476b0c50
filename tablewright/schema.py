"""Column roles and type names derived from a DataFrame's schema.

A column is *numerical* if its type is numeric and *categorical* if it is text or
boolean; anything else (dates, timestamps, nested types) has the role *other*
and is passed through untouched. Roles always come from the live schema, so a
cast changes the role at once and nothing needs to be stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERICAL = "numerical"
CATEGORICAL = "categorical"
OTHER = "other"

# Stored type names of the portal's metadata documents, by Spark type.
STORED_TYPE_NAMES = {
    T.LongType: "int64",
    T.IntegerType: "int64",
    T.ShortType: "int64",
    T.ByteType: "int64",
    T.DoubleType: "float64",
    T.FloatType: "float64",
    T.BooleanType: "bool",
    T.StringType: "object",
}


def quote(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that is safe for any name."""
    return F.col(quote(name))


def role_of(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return CATEGORICAL
    if isinstance(dtype, T.NumericType):
        return NUMERICAL
    return OTHER


def type_name(dtype: T.DataType) -> str:
    """Spark's SQL type name, such as ``bigint``, ``double`` or ``string``."""
    return dtype.simpleString()


def stored_type_name(dtype: T.DataType) -> str:
    """The portal's dtype name: ``int64``, ``float64``, ``bool`` or ``object``."""
    for spark_type, name in STORED_TYPE_NAMES.items():
        if isinstance(dtype, spark_type):
            return name
    if isinstance(dtype, T.DecimalType):
        return "float64"
    return "object"


def data_fields(df: DataFrame, key: str | None = None) -> list[T.StructField]:
    """All fields but the order key, in table order."""
    return [f for f in df.schema.fields if f.name != key]


def fields_with_role(df: DataFrame, role: str, key: str | None = None) -> list[T.StructField]:
    return [f for f in data_fields(df, key) if role_of(f.dataType) == role]


def field(df: DataFrame, name: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name == name:
            return f
    raise ValueError(f"column {name!r} does not exist")


def require_columns(df: DataFrame, names) -> None:
    """Fail on any name that is not exactly a column of ``df``."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"columns do not exist: {missing}")
