"""Rows at given places of a sorted table, without sorting the table.

The wanted places are closed in on by counting. A few rows, drawn evenly by hash, serve
as pivots; one aggregation counts how many rows sort before each, which is the pivot's
place. The nearest pivots on both sides bound the next round, and only the few thousand
rows left between them are sorted. Each round reads the sort columns once and shuffles
nothing but counts, so a page in the middle of a huge table costs about as much as three
counts, and a table stored in key order skips the files outside the bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

#: A range of at most so many rows is sorted.
SORTED_AT_ONCE = 10_000
#: Places up to this one are a top-k plan from the start.
SHALLOW = 1_000
PIVOTS = 40


def _sorts_before(keys: list[tuple[Column, bool]], row: Row) -> Column:
    """Whether a row sorts before ``row``; nulls are last in both directions."""
    before = F.lit(False)
    for (value, ascending), at in reversed(list(zip(keys, row))):
        if at is None:
            before = value.isNotNull() | before
        else:
            sooner = value < F.lit(at) if ascending else value > F.lit(at)
            before = F.coalesce(sooner, F.lit(False)) | (value.eqNullSafe(F.lit(at)) & before)
    return before


def sort_order(keys: list[tuple[Column, bool]]) -> list[Column]:
    """Sort expressions for ``keys``, nulls last."""
    return [value.asc_nulls_last() if ascending else value.desc_nulls_last() for value, ascending in keys]


def rows_at(df: DataFrame, keys: list[tuple[Column, bool]], start: int, end: int, name: str = "position", n_rows: int | None = None) -> DataFrame:
    """The rows at places ``[start, end)`` of the order that ``keys`` give, with their 0-based place.

    ``keys`` are values, each with whether it ascends; together they must be unique, and
    none may be NaN. The slice is sorted in one task, so it should be a page or a preview.
    ``n_rows`` is the table's row count, counted if not given. Places beyond it give no rows.
    """
    if not 0 <= start <= end:
        raise ValueError(f"bad places {start}..{end}")
    near, low, high = df, 0, df.count() if n_rows is None and end > SHALLOW else n_rows or 0
    values = [value for value, _ in keys]
    first = last = None
    while high - low > max(SORTED_AT_ONCE, 2 * (end - start)) and end - low > SHALLOW and start < high:
        drawn = near.select(*[v.alias(f"k{i}") for i, v in enumerate(values)])
        pivots = drawn.orderBy(F.xxhash64(*drawn.columns)).limit(PIVOTS).collect()
        places = df.agg(*[F.count_if(_sorts_before(keys, p)).alias(f"p{i}") for i, p in enumerate(pivots)]).first()
        below = [(at, p) for at, p in zip(places, pivots) if low < at <= start]
        above = [(at, p) for at, p in zip(places, pivots) if end <= at < high]
        if below:
            low, first = max(below, key=lambda x: x[0])
        if above:
            high, last = min(above, key=lambda x: x[0])
        near = df
        if first is not None:
            near = near.where(~_sorts_before(keys, first))
        if last is not None:
            near = near.where(_sorts_before(keys, last))
    order = sort_order(keys)
    sorted_rows = near.orderBy(*order).limit(end - low)
    place = F.row_number().over(Window.orderBy(*order)) + (low - 1)
    return sorted_rows.withColumn(name, place.cast("long")).where(F.col(name) >= start)
