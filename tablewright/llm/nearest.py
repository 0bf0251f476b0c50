"""Exact nearest vectors by inner product, pruned with statistics of their segments.

A vector is summed up by the mean and the deviation of its segments, first of one
segment, then of ever shorter ones. These bound any inner product from above:
within a segment it is at most ``length * (mean * mean + deviation * deviation)``.
Candidates whose bound falls below a query's tenth best score drop out, coarse
statistics first, and only the rest are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block; a task compares one block of queries with one of candidates.
QUERIES, CANDIDATES = 1024, 8192
SCALE = 1024


def nearest(vectors: DataFrame, queries: Column, k: int = 10, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    Components are first turned into ``floor(1024 * x)``, so scores are integers.
    ``queries`` is a condition on the rows of ``vectors``. Returns ``(query_id, rank,
    vec_id, score)`` with ranks from 1, ties to the smaller id.

    Rows with a null id or vector, or with a null, NaN or infinite component, take
    no part. Vectors are compared with those of their own length. Repeated rows are
    candidates for each other, and each repeated query row gets its own answers.
    """
    x = F.col(vector).cast("array<double>")
    usable = F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (vectors.withColumn("_asks", F.coalesce(queries, F.lit(False))).where(usable)
            .select(F.col(vec_id).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * SCALE)).alias("x"), F.col("_asks").alias("asks"))
            .groupBy("id", "x", "asks").agg(F.count("*").alias("copies")).withColumns({"size": F.size("x"), "row": F.xxhash64("id", "x")}))
    number = rows.groupBy("size").agg(F.ceil(F.count("*") / CANDIDATES).cast("int").alias("blocks"), F.ceil(F.count(F.when(F.col("asks"), 1)) / QUERIES).cast("int").alias("query_blocks"))
    dealt = rows.join(F.broadcast(number) if number.count() <= 10_000 else number, "size").where("query_blocks > 0")
    candidates = dealt.select("size", "row", "id", "x", "copies", F.lit(False).alias("asks"), F.pmod("row", "blocks").alias("block"),
                              F.explode(F.expr("sequence(0, query_blocks - 1)")).alias("query_block"))
    asking = dealt.where("asks").select("size", "row", "id", "x", "copies", "asks", F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("block"),
                                        F.pmod("row", "query_blocks").cast("int").alias("query_block"))
    found = candidates.unionAll(asking).groupBy("size", "block", "query_block").applyInArrow(
        _compare(k), "query_id long, query long, query_copies long, vec_id long, score long, copies long")
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    place = F.row_number().over(best)
    return (found.withColumn("place", place).where(F.col("place") <= k)
            .withColumn("copy", F.explode(F.expr(f"sequence(1, least(copies, {k}L))"))).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).withColumn("asked", F.explode(F.expr("sequence(1L, query_copies)")))
            .select("query_id", "rank", "vec_id", "score"))


def _compare(k: int):
    def compare(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        size = block.column("size")[0].as_py()
        x = block.column("x").combine_chunks()
        x = np.asarray(x.flatten()).reshape(len(block), size)
        ids, rows, copies = (block.column(c).to_numpy() for c in ("id", "row", "copies"))
        q, c = np.flatnonzero(asks), np.flatnonzero(~asks)
        c = c[np.argsort(ids[c], kind="stable")]
        exact = float(np.abs(x.astype(float)).max(initial=0)) ** 2 * max(size, 1) < 2**53
        full = x.astype(float) if exact else x.astype(object)
        stats = [_segments(x.astype(float), s) for s in (1, 4, 16) if s <= size]
        out = []
        for i in q.tolist():
            number = copies[c] - ((ids[c] == ids[i]) & (rows[c] == rows[i]))
            left = np.flatnonzero(number > 0)
            for level, (mean, deviation, length) in enumerate(stats):
                if len(left) <= k:
                    break
                bound = (mean[c[left]] * length) @ mean[i] + (deviation[c[left]] * length) @ deviation[i]
                likely = left[np.argpartition(-bound, k - 1)[:k]]
                floor = (full[c[likely]] @ full[i]).min()
                left = left[bound * (1 + 1e-9) + 1e-6 * (1 + abs(bound)) >= floor]
            scores = full[c[left]] @ full[i] if size else np.zeros(len(left))
            top = np.argsort(-scores, kind="stable")[:k]
            out += [(ids[i], rows[i], copies[i], ids[c[left[t]]], int(scores[t]), number[left[t]]) for t in top.tolist()]
        columns = zip(*out) if out else [[]] * 6
        return pa.table({n: pa.array(v, pa.int64()) for n, v in zip(("query_id", "query", "query_copies", "vec_id", "score", "copies"), columns)})

    return compare


def _segments(x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, deviation and length of ``count`` segments of each vector."""
    cuts = np.linspace(0, x.shape[1], count + 1).astype(int)
    parts = [x[:, a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    return np.stack([p.mean(axis=1) for p in parts], 1), np.stack([p.std(axis=1) for p in parts], 1), np.diff(cuts).astype(float)
