"""Scalar expressions: missing values, numeric text and value formatting.

NaN and NULL both mean *missing*. Spark orders NaN above every number and counts
it as present, so every statistic first turns NaN into NULL with ``present``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.schema import col

# A number as typed text: optional sign, digits and/or a fraction, optional exponent.
number_pattern = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number: optional sign and digits only.
integer_pattern = r"^[+-]?[0-9]+\z"


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def present(name: str, dtype: T.DataType) -> Column:
    """The column's value with NaN turned into NULL."""
    c = col(name)
    if is_float(dtype):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True where the value is NULL or NaN."""
    c = col(name)
    if is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def double_text(c: Column) -> Column:
    """Shortest decimal text that reads back to the same double.

    Whole values keep a trailing ``.0``; values that Spark would print in
    scientific notation are written out in plain decimals; infinities are
    ``inf`` and ``-inf``; NaN and NULL give NULL.
    """
    text = c.cast("string")
    # -d.ddE-n in parts: the digits, and how many of them stand before the point.
    part = lambda i: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+?)0*E(-?[0-9]+)\z", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), r"^0\z", ""))
    before = F.coalesce(part(4).try_cast("int"), F.lit(0)) + 1
    digits = F.concat(F.repeat(F.lit("0"), F.greatest(1 - before, F.lit(0))), digits)
    before = F.greatest(before, F.lit(1))
    fraction = F.substr(digits, before + 1)
    plain = F.concat(part(1), F.rpad(F.substr(digits, F.lit(1), before), before, F.lit("0")), F.lit("."),
                     F.when(fraction == "", F.lit("0")).otherwise(fraction))
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .when(text.contains("E"), plain)
        .otherwise(text)
    )


def value_text(name: str, dtype: T.DataType, true_text: str = "true", false_text: str = "false") -> Column:
    """Any value as display text: digits, shortest doubles, boolean words, verbatim strings."""
    c = col(name)
    if is_float(dtype):
        return double_text(c.cast("double"))
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit(true_text)).when(~c, F.lit(false_text))
    return c.cast("string")
