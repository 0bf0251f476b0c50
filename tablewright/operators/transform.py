"""Value-level edits: find and replace, casts and numeric transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.expressions import double_text, is_float, number_pattern, present
from tablewright.schema import col, require_columns

# Type names accepted by cast_columns, as the portal spells them, and their Spark types.
CAST_TYPES = {
    "int8": "tinyint", "int16": "smallint", "int32": "int", "int64": "bigint", "int": "int",
    "float32": "float", "float64": "double", "float": "double", "double": "double",
    "bool": "boolean", "boolean": "boolean", "object": "string", "str": "string", "string": "string",
    "category": "string", "bigint": "bigint", "smallint": "smallint", "tinyint": "tinyint",
    "datetime64": "timestamp_ntz", "timedelta64": "interval day to second",
}


def _replace(df: DataFrame, column: str, expr) -> DataFrame:
    return df.select(*[expr.alias(c) if c == column else col(c) for c in df.columns])


def find_replace_columns(df: DataFrame, pairs: dict) -> DataFrame:
    """Replace whole cell values in several columns; ``pairs`` maps a column to its pairs."""
    require_columns(df, list(pairs))
    for column, own in pairs.items():
        df = find_replace(df, column, own)
    return df


def find_replace(df: DataFrame, column: str, pairs) -> DataFrame:
    """Replace whole cell values; all pairs apply at once and never cascade."""
    require_columns(df, [column])
    c = col(column)
    pairs = list(pairs)
    if not pairs:
        return df
    expr = None
    for find, repl in pairs:
        test = c.isNull() if find is None else c == F.lit(find)
        expr = F.when(test, F.lit(repl)) if expr is None else expr.when(test, F.lit(repl))
    return _replace(df, column, expr.otherwise(c).cast(df.schema[column].dataType))


def cast_columns(df: DataFrame, types: dict) -> DataFrame:
    """Strict casts: one value that cannot be cast fails the job.

    Floats to integers truncate toward zero; NaN, infinities and out-of-range
    values raise instead of becoming NULL.
    """
    require_columns(df, types)
    exprs = []
    for c in df.columns:
        if c not in types:
            exprs.append(col(c))
            continue
        target = CAST_TYPES.get(types[c], types[c])
        x = col(c)
        source = df.schema[c].dataType
        if is_float(source) and target in ("tinyint", "smallint", "int", "bigint"):
            x = F.when(
                F.isnan(x) | (F.abs(x) == float("inf")),
                F.raise_error(F.concat(F.lit(f"cannot cast a non-finite value of {c} to {target}"))),
            ).otherwise(x)
        exprs.append(x.cast(target).alias(c))
    return df.select(*exprs)


def to_numerical(df: DataFrame, columns) -> DataFrame:
    """Parse text as numbers leniently: anything that is not a number becomes NULL.

    Spaces and tabs around the text are ignored. Spark's own cast accepts forms
    such as ``1d`` or ``Infinity``, so the text must match a number first.
    """
    columns = list(columns)
    require_columns(df, columns)
    exprs = []
    for c in df.columns:
        if c not in columns:
            exprs.append(col(c))
            continue
        if isinstance(df.schema[c].dataType, T.NumericType):
            exprs.append(col(c).cast("double").alias(c))
            continue
        text = F.regexp_replace(col(c).cast("string"), r"^[ \t]+|[ \t]+$", "")
        exprs.append(F.when(text.rlike(number_pattern), text.cast("double")).alias(c))
    return df.select(*exprs)


def to_categorical(df: DataFrame, columns) -> DataFrame:
    """Turn values into text; doubles as their shortest decimal, gaps stay NULL."""
    columns = list(columns)
    require_columns(df, columns)
    exprs = []
    for c in df.columns:
        dtype = df.schema[c].dataType
        if c not in columns:
            exprs.append(col(c))
        elif is_float(dtype):
            exprs.append(double_text(col(c).cast("double")).alias(c))
        else:
            exprs.append(col(c).cast("string").alias(c))
    return df.select(*exprs)


def log_transform(df: DataFrame, columns) -> DataFrame:
    """Natural log in place: 0 gives -inf; negatives, NaN and gaps give NULL."""
    columns = list(columns)
    require_columns(df, columns)
    exprs = []
    for c in df.columns:
        if c not in columns:
            exprs.append(col(c))
            continue
        x = present(c, df.schema[c].dataType).cast("double")
        exprs.append(F.when(x > 0, F.ln(x)).when(x == 0, F.lit(float("-inf"))).alias(c))
    return df.select(*exprs)


def exp_transform(df: DataFrame, columns) -> DataFrame:
    """``e**x`` in place; overflow gives +inf, NaN and gaps give NULL."""
    columns = list(columns)
    require_columns(df, columns)
    return df.select(*[
        F.exp(present(c, df.schema[c].dataType).cast("double")).alias(c) if c in columns else col(c)
        for c in df.columns
    ])
