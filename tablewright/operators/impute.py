"""Missing-value imputation.

NULL and NaN are both gaps. Statistics are fitted in one aggregation over the
present values and applied with ``coalesce`` in a single projection. Numerical
fills widen the column to double, so a mean of 2.5 is never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.expressions import present
from tablewright.operators.fit import column_modes, is_numerical, numeric_stats
from tablewright.schema import CATEGORICAL, NUMERICAL, col, data_fields, field, role_of


def _numerical_field(df: DataFrame, column: str) -> T.StructField:
    f = field(df, column)
    if role_of(f.dataType) != NUMERICAL:
        raise ValueError(f"column {column!r} is not numerical")
    return f


def fill(df: DataFrame, fills: dict, widen: bool) -> DataFrame:
    """Fill gaps of the named columns with given values; ``widen`` turns numbers to double."""
    exprs = []
    for c in df.columns:
        dtype = df.schema[c].dataType
        if c not in fills:
            exprs.append(col(c))
            continue
        x = present(c, dtype)
        if widen and is_numerical(dtype):
            x = x.cast("double")
            value = None if fills[c] is None else float(fills[c])
            exprs.append(F.coalesce(x, F.lit(value).cast("double")).alias(c))
        else:
            exprs.append(F.coalesce(x, F.lit(fills[c]).cast(dtype)).alias(c))
    return df.select(*exprs)


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill gaps of a numerical column with the mean of its present values."""
    f = _numerical_field(df, column)
    return fill(df, {column: numeric_stats(df, [f], ("mean",))[column]["mean"]}, widen=True)


def impute_median(df: DataFrame, column: str, approx: bool = False) -> DataFrame:
    """Fill gaps with the exact median (or an approximate one for very large columns)."""
    f = _numerical_field(df, column)
    return fill(df, {column: numeric_stats(df, [f], ("median",), approx)[column]["median"]}, widen=True)


def impute_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill gaps with the most frequent value, ties to the smallest; type kept."""
    f = field(df, column)
    modes = column_modes(df, [f])
    if column not in modes:
        return df
    return fill(df, {column: modes[column]}, widen=False)


def impute_constant(df: DataFrame, column: str, value) -> DataFrame:
    """Fill gaps with a constant that is a number exactly when the column is numerical."""
    f = field(df, column)
    is_number = isinstance(value, (int, float)) and not isinstance(value, bool)
    role = role_of(f.dataType)
    if role == NUMERICAL and not is_number:
        raise ValueError(f"column {column!r} is numerical; the fill value must be a number")
    if role == CATEGORICAL and is_number:
        raise ValueError(f"column {column!r} is categorical; the fill value must not be a number")
    widen = isinstance(value, float) and not isinstance(f.dataType, (T.DoubleType, T.FloatType))
    return fill(df, {column: value}, widen=widen)


def impute_all(df: DataFrame, numerical: str = "mean", key: str | None = None) -> DataFrame:
    """Fill every data column at once.

    ``numerical`` is ``mean``, ``median`` or ``mode``. With mean or median the
    numerical columns become double and categorical ones take their mode; with
    mode every column keeps its type. Columns with no present value stay as
    they are.
    """
    fields = data_fields(df, key)
    nums = [f for f in fields if role_of(f.dataType) == NUMERICAL]
    cats = [f for f in fields if role_of(f.dataType) == CATEGORICAL]
    if numerical == "mode":
        modes = column_modes(df, nums + cats)
        return fill(df, modes, widen=False)
    if numerical not in ("mean", "median"):
        raise ValueError("numerical must be 'mean', 'median' or 'mode'")
    stats = numeric_stats(df, nums, (numerical,))
    modes = column_modes(df, cats)
    filled = fill(df, {f.name: stats[f.name][numerical] for f in nums}, widen=True)
    return fill(filled, modes, widen=False)
