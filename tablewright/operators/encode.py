"""Categorical encodings.

A fitted encoder is a category table (one row per distinct value) built by an
aggregation and attached to the rows with a null-safe join; missing is a
category of its own. The join strategy is left to adaptive execution: a small
vocabulary is broadcast at run time, a vocabulary as large as the table is
joined by shuffle.

Indicator and bit encodings are returned in long form, one row per input row
and output column, so the output schema does not depend on the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.rows import with_position
from tablewright.schema import col, require_columns
from tablewright.session import reliable_checkpoint

# Smoothing of target encoding: weight 1 / (1 + exp(-(n - MIN_SAMPLES_LEAF) / SMOOTHING)).
MIN_SAMPLES_LEAF = 20
SMOOTHING = 10.0
# Largest vocabulary that a wide (one column per category) encoding accepts.
WIDE_LIMIT = 1000


def _attach(df: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """Left-join a category table whose category column is ``__tw_value``, null-safe."""
    return df.join(table, col(column).eqNullSafe(F.col("__tw_value")), "left").drop("__tw_value")


def first_appearance_codes(df: DataFrame, column: str, key: str) -> tuple[DataFrame, int]:
    """Number the categories 1..k by least key of occurrence; missing, if any, is k + 1.

    Returns the category table (``__tw_value``, ``code``) and the number of categories.
    """
    firsts = df.groupBy(col(column).alias("__tw_value")).agg(F.min(col(key)).alias("__tw_first"))
    present = with_position(firsts.where(F.col("__tw_value").isNotNull()), ["__tw_first"], "__tw_pos")
    present = present.select("__tw_value", (F.col("__tw_pos") + 1).alias("code"))
    present_count, has_missing = firsts.agg(
        F.count("__tw_value"), F.max(F.col("__tw_value").isNull().cast("int"))
    ).first()
    missing = firsts.where(F.col("__tw_value").isNull()).select(
        "__tw_value", F.lit(present_count + 1).cast("long").alias("code"))
    return present.unionByName(missing), int(present_count) + int(has_missing or 0)


def encode_one_hot(df: DataFrame, column: str, key: str, name: str | None = None) -> DataFrame:
    """One 0/1 indicator per category numbered by first appearance, in long form.

    Returns ``key``, ``indicator`` (``<name>_<code>``) and ``value``.
    """
    require_columns(df, [column, key])
    name = name or column
    codes, k = first_appearance_codes(df, column, key)
    coded = _attach(df.select(col(key), col(column)), column, codes)
    return coded.select(
        col(key), F.explode(F.sequence(F.lit(1).cast("long"), F.lit(k).cast("long"))).alias("__tw_i"), "code"
    ).select(
        col(key),
        F.concat(F.lit(name + "_"), F.col("__tw_i").cast("string")).alias("indicator"),
        (F.col("__tw_i") == F.col("code")).cast("int").alias("value"),
    )


def encode_one_hot_wide(df: DataFrame, column: str, key: str, use_cat_name: bool = False) -> DataFrame:
    """One-hot columns in place of the source: ``<col>_1..k`` or ``<col>_<value>``."""
    codes, k = first_appearance_codes(df, column, key)
    if k > WIDE_LIMIT:
        raise ValueError(f"column {column!r} has {k} categories, more than {WIDE_LIMIT} columns")
    labels = {r["code"]: r["__tw_value"] for r in codes.collect()} if use_cat_name else {}
    coded = _attach(df, column, codes)
    def label(i):
        if not use_cat_name:
            return str(i)
        value = labels.get(i)
        return "nan" if value is None else str(value)

    names = [f"{column}_{label(i)}" for i in range(1, k + 1)]
    clash = set(names) & (set(df.columns) - {column})
    if clash or len(set(n.lower() for n in names)) < len(names):
        raise ValueError(f"one-hot names collide: {sorted(clash) or names}")
    out = []
    for c in df.columns:
        if c == column:
            out += [(F.col("code") == i).cast("int").alias(n) for i, n in zip(range(1, k + 1), names)]
        else:
            out.append(col(c))
    return coded.select(*out)


def encode_target(df: DataFrame, column: str, target: str, name: str | None = None,
                  min_samples_leaf: int = MIN_SAMPLES_LEAF, smoothing: float = SMOOTHING) -> DataFrame:
    """Replace a category by ``w * category_mean + (1 - w) * global_mean`` of the target."""
    require_columns(df, [column, target])
    name = name or column
    g = df.agg(F.avg(col(target).cast("double"))).first()[0]
    stats = df.groupBy(col(column).alias("__tw_value")).agg(
        F.count(F.lit(1)).alias("__tw_n"), F.avg(col(target).cast("double")).alias("__tw_m"))
    w = 1.0 / (1.0 + F.exp(-(F.col("__tw_n") - min_samples_leaf) / F.lit(smoothing)))
    table = stats.select("__tw_value", (w * F.col("__tw_m") + (1.0 - w) * F.lit(g)).alias("__tw_code"))
    return _replace_with(_attach(df, column, table), column, name, F.col("__tw_code"))


def encode_leave_one_out(df: DataFrame, column: str, target: str, name: str | None = None,
                         exclude_self: bool = False) -> DataFrame:
    """Replace a category by its target mean.

    By default nothing is left out, which is what applying a fitted encoder
    without the target does; ``exclude_self`` gives each row the mean over the
    other rows of its category. One-row categories take the global mean.
    """
    require_columns(df, [column, target])
    name = name or column
    g = df.agg(F.avg(col(target).cast("double"))).first()[0]
    stats = df.groupBy(col(column).alias("__tw_value")).agg(
        F.count(F.lit(1)).alias("__tw_n"), F.sum(col(target).cast("double")).alias("__tw_s"))
    joined = _attach(df, column, stats)
    n, s = F.col("__tw_n"), F.col("__tw_s")
    if exclude_self:
        code = F.when(n > 1, (s - col(target).cast("double")) / (n - 1)).otherwise(F.lit(g))
    else:
        code = F.when(n > 1, s / n).otherwise(F.lit(g))
    return _replace_with(joined, column, name, code)


def encode_binary(df: DataFrame, column: str, key: str, name: str | None = None) -> DataFrame:
    """Category numbers by first appearance written in binary, in long form.

    With c categories there are ``ceil(log2(c + 1))`` bits, ``<name>_0`` the
    highest. Returns ``key``, ``bit`` and ``value``.
    """
    require_columns(df, [column, key])
    name = name or column
    codes, c = first_appearance_codes(df, column, key)
    bits = max(1, math.ceil(math.log2(c + 1)))
    coded = _attach(df.select(col(key), col(column)), column, codes)
    return coded.select(col(key), "code", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("__tw_j")).select(
        col(key),
        F.concat(F.lit(name + "_"), F.col("__tw_j").cast("string")).alias("bit"),
        F.expr(f"shiftright(code, {bits - 1} - __tw_j) & 1").cast("int").alias("value"),
    )


def count_categories(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the number of rows in the row's category, missing being one category.

    The counts are a map-side combined aggregation joined back null-safe; a hot
    category is counted before the shuffle, and a small count table is broadcast
    by adaptive execution, so the rows themselves are not shuffled.
    """
    counts = df.groupBy(col(column).alias("__tw_value")).agg(F.count(F.lit(1)).alias(name))
    return _attach(df, column, counts)


def encode_frequency(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Add ``<name>_count``, the rows in the row's category, and ``<name>_share`` of all rows."""
    require_columns(df, [column])
    name = name or column
    total = df.count()
    joined = count_categories(df, column, f"{name}_count")
    return joined.withColumn(f"{name}_share", F.col(f"{name}_count") / F.lit(float(total)) if total else F.lit(None))


def encode_ordinal(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Replace a value by its 0-based rank among the sorted distinct values, as a double."""
    require_columns(df, [column])
    name = name or column
    distinct = df.select(col(column).alias("__tw_value")).where(F.col("__tw_value").isNotNull()).distinct()
    ranked = with_position(distinct, ["__tw_value"], "__tw_code")
    joined = df.join(ranked, col(column) == F.col("__tw_value"), "left").drop("__tw_value")
    return _replace_with(joined, column, name, F.col("__tw_code").cast("double"))


def encode_ordinal_mapped(df: DataFrame, column: str, mapping: dict, name: str | None = None) -> DataFrame:
    """Apply a user mapping; unmapped and missing values become -1."""
    require_columns(df, [column])
    name = name or column
    if not mapping:
        code = F.lit(-1).cast("long")
    else:
        lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(int(v)))])
        code = F.coalesce(F.try_element_at(lookup, col(column)).cast("long"), F.lit(-1).cast("long"))
    return _replace_with(df, column, name, code)


def encode_columns(df: DataFrame, columns, target: str, key: str, min_samples_leaf: int = MIN_SAMPLES_LEAF,
                   smoothing: float = SMOOTHING) -> DataFrame:
    """Encode several columns at once, all fitted by one aggregation, in long form.

    Returns one row per input row and column: ``key``, ``column_name``, ``category_no``
    (from 1 by least key, missing last), its ``bits``, the category's ``frequency`` and
    ``share`` of all rows, ``target_code`` as in ``encode_target`` and
    ``leave_one_out_code`` as in ``encode_leave_one_out``.
    """
    require_columns(df, [*columns, target, key])
    long = df.select(col(key), col(target).cast("double").alias("__tw_y"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("__tw_text")) for c in columns])))
    categories = reliable_checkpoint(long.groupBy("column_name", F.col("__tw_text").alias("__tw_value")).agg(
        F.min(col(key)).alias("__tw_first"), F.count(F.lit(1)).alias("frequency"),
        F.count("__tw_y").alias("__tw_n"), F.sum("__tw_y").alias("__tw_s")))
    placed = with_position(categories, ["column_name", F.col("__tw_value").isNull(), "__tw_first"], "__tw_pos")
    # One row per column.
    totals = placed.groupBy("column_name").agg(
        F.min("__tw_pos").alias("__tw_start"), F.length(F.bin(F.count(F.lit(1)))).alias("__tw_width"),
        F.sum("frequency").alias("__tw_rows"), (F.sum("__tw_s") / F.sum("__tw_n")).alias("__tw_g"))
    n, g = F.col("__tw_n"), F.col("__tw_g")
    mean = F.try_divide("__tw_s", n)
    w = 1.0 / (1.0 + F.exp(-(n - min_samples_leaf) / F.lit(smoothing)))
    codes = placed.join(totals, "column_name").withColumn("category_no", F.col("__tw_pos") - F.col("__tw_start") + 1).select(
        F.col("column_name").alias("__tw_column"), "__tw_value", "category_no",
        F.expr("transform(sequence(__tw_width - 1, 0, -1), i -> cast(shiftright(category_no, i) & 1 as int))").alias("bits"),
        "frequency", (F.col("frequency") / F.col("__tw_rows")).alias("share"),
        F.coalesce(w * mean + (1.0 - w) * g, g).alias("target_code"),
        F.when(n > 1, mean).otherwise(g).alias("leave_one_out_code"))
    same = (F.col("column_name") == F.col("__tw_column")) & F.col("__tw_text").eqNullSafe(F.col("__tw_value"))
    return long.join(codes, same, "left").select(
        col(key), "column_name", "category_no", "bits", "frequency", "share", "target_code", "leave_one_out_code")


def _replace_with(df: DataFrame, column: str, name: str, expr) -> DataFrame:
    out = []
    for c in df.columns:
        if c.startswith("__tw_"):
            continue
        out.append(expr.alias(name) if c == column else col(c))
    return df.select(*out)
