"""Exact quantiles at any scale, by narrowing brackets of ranks.

Spark's exact ``percentile`` keeps one count per distinct value of a column in a
single buffer, which cannot hold a continuous column of a very large table. Here
``percentile_approx`` proposes values just below and above each wanted rank, and one
aggregation counts the rows at and between these values. A wanted rank is then
either one of the proposed values or lies in a gap between two of them, which holds
a few ten-thousandths of the rows; larger gaps are narrowed again. Gaps shrink by
rank, so heavy tails, infinities and values that fill half a column do no harm. All
ranks of all columns are narrowed together.

Quantile q of n values is linearly interpolated between the values of rank
floor(h) and ceil(h), with h = (n - 1) * q.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import spread

#: Accuracy of the proposed values: ranks are off by at most 1 / ACCURACY of the rows.
ACCURACY = 10_000
#: Gaps of at most this many values are read off.
FETCH_LIMIT = 10_000


def _propose(values: DataFrame, shares) -> dict:
    """Per name, its row count and values just below and above the given shares of its rows."""
    margin = 1.5 / ACCURACY
    around = sorted({min(max(s + d, 0.0), 1.0) for s in shares for d in (-margin, margin)})
    found = values.groupBy("name").agg(
        F.count("x").alias("n"), F.percentile_approx("x", F.lit(around), ACCURACY).alias("edges")).collect()
    return {r["name"]: (r["n"], sorted(set(r["edges"]))) for r in found}


def _read_off(values: DataFrame, gaps: dict) -> dict:
    """The value at each wanted rank of gaps that hold few values."""
    found = {}
    counts = values.where(F.col("name").isin(list(gaps))).groupBy("name", "x").count().collect()
    below = dict.fromkeys(gaps, 0)
    for name, x, count in sorted(counts):
        found.update({(name, r): x for r in gaps[name] if below[name] <= r < below[name] + count})
        below[name] += count
    return found


def _values_at(values: DataFrame, edges: dict, ranks: dict) -> dict:
    """The value at each wanted 0-based rank, as ``{(name, rank): value}``.

    ``values`` has (name, x); ``edges`` maps a name to values that divide its own, and
    ``ranks`` to the ranks sought. Place 2i is the gap before edge i, place 2i + 1 the edge.
    """
    if not ranks:
        return {}
    known = F.create_map(*[c for name in ranks for c in (F.lit(name), F.lit(edges[name]).cast("array<double>"))])
    own = F.element_at(known, F.col("name"))
    place = F.size(F.filter(own, lambda e: e < F.col("x"))) + F.size(F.filter(own, lambda e: e <= F.col("x")))
    placed = values.where(F.col("name").isin(list(ranks))).select("name", "x", place.alias("place"))
    below = dict.fromkeys(ranks, 0)
    found, sought, sizes = {}, {}, {}
    for name, at, count in sorted(placed.groupBy("name", "place").count().collect()):
        inside = [r for r in ranks[name] if below[name] <= r < below[name] + count]
        if at % 2:
            found.update({(name, r): edges[name][at // 2] for r in inside})
        elif inside:
            gap = f"{name}/{at}"
            sizes[gap] = count
            sought[gap] = {r - below[name]: (name, r) for r in inside}
        below[name] += count
    if sought:
        gaps = placed.select(F.concat_ws("/", "name", "place").alias("name"), "x").where(F.col("name").isin(list(sought)))
        small = {g: set(s) for g, s in sought.items() if sizes[g] <= FETCH_LIMIT}
        large = {g: set(s) for g, s in sought.items() if g not in small}
        inner = _read_off(gaps, small) if small else {}
        if large:
            shares = {r / (sizes[g] - 1) for g in large for r in large[g]}
            proposed = _propose(gaps.where(F.col("name").isin(list(large))), shares)
            inner |= _values_at(gaps, {g: proposed[g][1] for g in large}, large)
        found.update({sought[g][r]: x for (g, r), x in inner.items()})
    return found


def exact_quantiles(df: DataFrame, columns: dict, qs) -> dict:
    """Exact, linearly interpolated quantiles ``qs`` of several columns.

    ``columns`` maps a name to a double column expression whose NULLs are
    ignored. Returns ``{name: [value per q]}``, with None for a column without
    values.
    """
    qs = list(qs)
    if not columns:
        return {}
    numbers = spread(df.select(*[expr.cast("double").alias(str(i)) for i, expr in enumerate(columns.values())]))
    values = numbers.select(F.inline(F.array(*[
        F.struct(F.lit(str(i)).alias("name"), F.col(str(i)).alias("x")) for i in range(len(columns))
    ]))).where(F.col("x").isNotNull())
    proposed = _propose(values, qs)
    heights = {name: [(n - 1) * q for q in qs] for name, (n, _) in proposed.items()}
    ranks = {name: {r for h in hs for r in (math.floor(h), math.ceil(h))} for name, hs in heights.items()}
    found = _values_at(values, {name: edges for name, (_, edges) in proposed.items()}, ranks)

    def value(name: str, h: float) -> float:
        low, high = found[name, math.floor(h)], found[name, math.ceil(h)]
        return low if low == high else low + (h - math.floor(h)) * (high - low)

    return {column: [value(str(i), h) for h in heights[str(i)]] if str(i) in heights else [None] * len(qs)
            for i, column in enumerate(columns)}
