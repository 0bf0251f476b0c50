"""Row position, sorting, slicing and paging.

Spark tables have no row order, so every operator here takes an explicit order:
a list of sort expressions whose last member is a unique key, which makes the
order total and the results repeatable.

``with_position`` numbers rows 0..n-1 without a single-task window over a large
input: a global range-partitioned sort, a per-partition sequence number, a
reliable checkpoint so that the partitioning is fixed, and one offset per
partition (a table with one row per sort partition, small by construction).
Inputs counted at no more than ``SMALL_LIMIT`` rows take one window instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import present
from tablewright.operators.selection import rows_at
from tablewright.schema import col
from tablewright.session import reliable_checkpoint

PAGE_SIZE = 10
PREVIEW_LIMIT = 50
PREVIEW_EDGE = 5
# Slices that end within this many rows use a top-k plan; deeper ones number all rows.
TOP_K_LIMIT = 100_000
# Inputs up to this many rows are numbered in a single task.
SMALL_LIMIT = 100_000


def _order(order_by) -> list[Column]:
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return [col(o) if isinstance(o, str) else o for o in order_by]


def with_position(df: DataFrame, order_by, name: str = "position", small_limit: int = SMALL_LIMIT) -> DataFrame:
    """Add the dense 0-based position of each row in the given total order.

    Inputs of at most ``small_limit`` rows (vocabularies, value counts) are
    numbered by one window in one task, a size checked by counting first; larger
    inputs use the distributed sort with per-partition offsets.
    """
    if small_limit and df.count() <= small_limit:
        window = Window.orderBy(*_order(order_by))
        return df.withColumn(name, (F.row_number().over(window) - 1).cast("long"))
    part, seq, offset, size = "__tw_part", "__tw_seq", "__tw_offset", "__tw_size"
    tagged = (
        df.orderBy(*_order(order_by))
        .withColumn(part, F.spark_partition_id())
        .withColumn(seq, F.monotonically_increasing_id())
    )
    tagged = reliable_checkpoint(tagged)
    sizes = tagged.groupBy(part).agg(F.count(F.lit(1)).alias(size))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part, F.coalesce(F.sum(size).over(before), F.lit(0)).alias(offset))
    # One row per sort partition: bounded by the shuffle partition count.
    numbered = tagged.join(F.broadcast(offsets), part)
    local = F.col(seq) - F.shiftleft(F.col(part).cast("long"), 33)
    return numbered.withColumn(name, (F.col(offset) + local).cast("long")).drop(part, seq, offset)


def sort_rows(df: DataFrame, keys: dict, key: str, name: str = "sort_position") -> DataFrame:
    """Sort on several keys, each ascending or not, missing values (NULL, NaN) last.

    Ties are broken by the unique ``key``. The result carries the 0-based place
    of each row in that order.
    """
    order = []
    for column, ascending in keys.items():
        value = present(column, df.schema[column].dataType)
        order.append(value.asc_nulls_last() if ascending else value.desc_nulls_last())
    order.append(col(key).asc())
    return with_position(df, order, name)


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (a top-k plan, no full sort)."""
    return df.orderBy(col(key)).limit(n)


def slice_rows(df: DataFrame, order_by, start: int, end: int | None = None, name: str = "position") -> DataFrame:
    """The half-open slice ``[start, end)`` of the order; ``end=None`` means no upper bound.

    Shallow slices are a top-k plan; deep or open-ended ones number every row and
    filter, which stays distributed at any depth.
    """
    if start < 0 or (end is not None and end < start):
        raise ValueError(f"bad slice bounds {start}..{end}")
    order = _order(order_by)
    if end is not None and end <= TOP_K_LIMIT:
        top = df.orderBy(*order).limit(end)
        w = Window.orderBy(*order)
        numbered = top.withColumn(name, (F.row_number().over(w) - 1).cast("long"))
        return numbered.where(F.col(name) >= start)
    numbered = with_position(df, order, name)
    cond = F.col(name) >= start
    if end is not None:
        cond = cond & (F.col(name) < end)
    return numbered.where(cond)


def preview_rows(df: DataFrame, keys, name: str = "position") -> DataFrame:
    """All rows if there are at most 50, otherwise the first five and the last five.

    ``keys`` are column names sorted ascending, the last one unique. Each kept
    row carries ``n_rows``, the table's row count. Only 55 rows are ever sorted,
    whatever the table size.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ascending = [col(k).asc() for k in keys]
    descending = [col(k).desc() for k in keys]
    n = df.count()
    first = df.orderBy(*ascending).limit(PREVIEW_LIMIT if n <= PREVIEW_LIMIT else PREVIEW_EDGE)
    first = first.withColumn(name, (F.row_number().over(Window.orderBy(*ascending)) - 1).cast("long"))
    if n > PREVIEW_LIMIT:
        last = df.orderBy(*descending).limit(PREVIEW_EDGE)
        last = last.withColumn(name, (F.lit(n) - F.row_number().over(Window.orderBy(*descending))).cast("long"))
        first = first.unionByName(last)
    return first.withColumn("n_rows", F.lit(n).cast("long"))


def drop_rows_by_position(df: DataFrame, key: str, start: int, end: int, name: str = "new_position") -> DataFrame:
    """Drop the closed position range ``[start, end]`` and renumber the rest.

    Fails unless ``0 <= start <= end <= n``, n the row count.
    """
    n = df.count()
    if not (0 <= start <= end <= n):
        raise ValueError(f"positions must satisfy 0 <= start <= end <= {n}, got {start}..{end}")
    numbered = with_position(df, [col(key)], "__tw_pos")
    kept = numbered.where(~F.col("__tw_pos").between(start, end))
    shift = end - start + 1
    new = F.when(F.col("__tw_pos") < start, F.col("__tw_pos")).otherwise(F.col("__tw_pos") - shift)
    return kept.withColumn(name, new.cast("long")).drop("__tw_pos")


def page_count(n_rows: int, page_size: int = PAGE_SIZE) -> int:
    return max(1, math.ceil(n_rows / page_size))


def paginate(df: DataFrame, key: str, kept: DataFrame, page: int, page_size: int = PAGE_SIZE,
             index_name: str = "index") -> DataFrame:
    """One page of ``kept`` (a filtered ``df``) in key order, with positions in ``df``.

    ``index`` is each page row's 0-based position in the unfiltered table. An early
    page is a top-k plan, a deep one is closed in on by counts, and the positions of its
    at most ``page_size`` rows are counted in one aggregation over the key column; the
    table is never sorted.
    ``n_rows`` and ``n_pages`` total the filtered rows.
    """
    if page < 0:
        raise ValueError("page must be >= 0")
    n_rows = kept.count()
    rows = rows_at(kept, [(col(key), True)], page * page_size, (page + 1) * page_size, "__tw_pos", n_rows).drop("__tw_pos")
    keys = [r[0] for r in rows.select(col(key)).collect()]
    if keys:
        counts = df.agg(*[F.count_if(col(key) < F.lit(k)).alias(f"c{i}") for i, k in enumerate(keys)]).first()
        index_of = F.element_at(
            F.create_map(*[x for i, k in enumerate(keys) for x in (F.lit(k), F.lit(counts[i]))]), col(key)
        )
    else:
        index_of = F.lit(None)
    return (
        rows.withColumn(index_name, index_of.cast("long"))
        .withColumn("n_rows", F.lit(n_rows).cast("long"))
        .withColumn("n_pages", F.lit(page_count(n_rows, page_size)).cast("long"))
    )


def query_table(df: DataFrame, key: str, values: dict | None = None, ranges: dict | None = None,
                sort: dict | None = None, columns=None, start: int = 0, end: int | None = None) -> DataFrame:
    """The table browser's composite query, in its fixed order.

    Keep rows whose values are listed (``values``) and whose numbers lie in closed
    ranges (``ranges``); sort on several keys, missing values last, ties by
    ``key``; project onto ``columns`` (all if empty); take positions
    ``[start, end)`` of that order; then the display preview of the slice: all of
    it if at most 50 rows, else its first and last five. Each row carries
    ``position``, its place in the sorted filtered order, and ``n_rows``, the
    slice's row count.
    """
    from tablewright.operators import columns as projection
    from tablewright.operators import filters

    if start < 0 or (end is not None and end < start):
        raise ValueError(f"bad slice bounds {start}..{end}")
    kept = filters.filter_between(filters.filter_in(df, values or {}), ranges or {})
    keys = [(present(c, df.schema[c].dataType), ascending) for c, ascending in (sort or {}).items()] + [(col(key), True)]
    n = kept.count()
    first, last = min(start, n), n if end is None else min(end, n)
    shown = [(first, last)] if last - first <= PREVIEW_LIMIT else [(first, first + PREVIEW_EDGE), (last - PREVIEW_EDGE, last)]
    parts = [rows_at(kept, keys, a, b, "position", n) for a, b in shown]
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    chosen = [c for c in (columns or []) if c != key]
    projected = projection.select_columns(rows, chosen, keep=[key, "position"]) if chosen else rows
    return projected.withColumn("n_rows", F.lit(last - first).cast("long"))
