"""Pairwise-complete co-moments of many numerical columns, by matrix products.

For k columns, every task turns its rows into a value matrix X (gaps as 0) and
a presence mask M, and computes the k x k sums that Pearson's r needs over the
rows where both columns are present: counts MᵀM, sums XᵀM, squares (X∘X)ᵀM,
cross products XᵀX, and each column's least and greatest value. That is a few BLAS calls per batch instead of k² aggregate
updates per row. Each task emits k² small rows; a grouped sum combines them.
Values are centred on the column means first, so the final
``sxy = Σxy - ΣxΣy / n`` does not lose precision to large offsets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks run the pandas function of this module; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMS_SCHEMA = ("a int, b int, n double, sx double, sy double, sxx double, syy double, sxy double, "
               "lo_x double, hi_x double, lo_y double, hi_y double")


def _partial_sums(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        lo = np.full((k, k), np.inf)
        hi = np.full((k, k), -np.inf)
        for batch in batches:
            x = batch.to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sx += x.T @ m
            sxx += (x * x).T @ m
            sxy += x.T @ x
            present = m > 0
            for b in range(k):
                both = present & present[:, [b]]
                lo[:, b] = np.minimum(lo[:, b], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                hi[:, b] = np.maximum(hi[:, b], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        a, b = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "a": a.ravel().astype("int32"), "b": b.ravel().astype("int32"), "n": n.ravel(),
            "sx": sx.ravel(), "sy": sx.T.ravel(), "sxx": sxx.ravel(), "syy": sxx.T.ravel(), "sxy": sxy.ravel(),
            "lo_x": lo.ravel(), "hi_x": hi.ravel(), "lo_y": lo.T.ravel(), "hi_y": hi.T.ravel(),
        })
    return run


def pairwise_moments(values: DataFrame) -> DataFrame:
    """Per ordered column pair (by index): n, sxx, syy, sxy and constancy over rows where both are present.

    ``values`` holds only double columns; NULL is a gap.
    """
    names = values.columns
    k = len(names)
    means = values.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(names)]).first()
    centred = values.select(*[
        (F.col(c) - F.lit(means[f"m{i}"] if means[f"m{i}"] is not None else 0.0)).alias(f"c{i}")
        for i, c in enumerate(names)
    ])
    sums = centred.mapInPandas(_partial_sums(k), SUMS_SCHEMA).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
        F.min("lo_x").alias("lo_x"), F.max("hi_x").alias("hi_x"),
        F.min("lo_y").alias("lo_y"), F.max("hi_y").alias("hi_y"))
    n = F.col("n")
    return sums.select(
        "a", "b", n.cast("long").alias("n"),
        (F.col("lo_x") == F.col("hi_x")).alias("x_constant"), (F.col("lo_y") == F.col("hi_y")).alias("y_constant"),
        (F.col("sxx") - F.try_divide(F.col("sx") * F.col("sx"), n)).alias("sxx"),
        (F.col("syy") - F.try_divide(F.col("sy") * F.col("sy"), n)).alias("syy"),
        (F.col("sxy") - F.try_divide(F.col("sx") * F.col("sy"), n)).alias("sxy"),
    )


DENSITY_SCHEMA = "point int, total double"


def _kernel_sums(start: float, step: float, points: int, h: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grid = start + step * np.arange(points)
        total = np.zeros(points)
        for batch in batches:
            v = batch["v"].to_numpy(dtype="float64")
            w = batch["w"].to_numpy(dtype="float64")
            # Blocks of values keep the (values x points) matrix small.
            for i in range(0, len(v), 2048):
                z = (grid[None, :] - v[i:i + 2048, None]) / h
                total += (w[i:i + 2048, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        yield pd.DataFrame({"point": np.arange(points, dtype="int32"), "total": total})
    return run


def kernel_density(counts: DataFrame, start: float, step: float, points: int, h: float) -> DataFrame:
    """Unnormalized Gaussian kernel sums at ``start + i * step`` for i < points.

    ``counts`` holds distinct values ``v`` with their counts ``w``. Each task adds
    the kernels of its values at every grid point with numpy, then emits one row
    per point; a grouped sum combines the tasks. Work is values x points flops,
    with no row per (value, point) pair.
    """
    partial = counts.select(F.col("v").cast("double"), F.col("w").cast("double")).mapInPandas(
        _kernel_sums(start, step, points, h), DENSITY_SCHEMA)
    return partial.groupBy("point").agg(F.sum("total").alias("total"))
