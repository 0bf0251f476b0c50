"""Jobs without an exact SQL twin, checked by their promises or a brute-force version."""

import bisect
import math

import numpy as np
import pytest

from tablewright.plans import datasets


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _present(spark, data_dir, column):
    df = datasets.load(spark, data_dir).select(column).collect()
    return sorted(r[0] for r in df if r[0] is not None and not math.isnan(r[0]))


def _rank_ok(values, v, q):
    """v is a value of the column whose rank lies within 0.001 * n of (n - 1) * q."""
    n = len(values)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
    target, slack = (n - 1) * q, 0.001 * n
    return lo <= hi and lo - slack <= target <= hi + slack


def test_approx_quartiles_are_close_in_rank(spark, data_dir):
    rows = {r["column_name"]: r for r in datasets.describe_numerical_approx(spark, data_dir).collect()}
    for column in ("sepal_length_cm", "bloom_score", "stem_count"):
        values = _present(spark, data_dir, column)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, rows[column][name], q), (column, name)


def test_approx_median_fill(spark, data_dir):
    values = _present(spark, data_dir, "sepal_width_cm")
    filled = datasets.impute_median_approx(spark, data_dir).collect()
    original = {r["row_index"]: r["sepal_width_cm"] for r in datasets.load(spark, data_dir).collect()}
    fills = {r["sepal_width_cm"] for r in filled
             if original[r["row_index"]] is None or math.isnan(original[r["row_index"]])}
    assert len(fills) == 1 and _rank_ok(values, fills.pop(), 0.5)


def test_approx_quantile_bins_are_monotone_with_close_edges(spark, data_dir):
    values = _present(spark, data_dir, "petal_length_cm")
    x = {r["row_index"]: r["petal_length_cm"] for r in datasets.load(spark, data_dir).collect()}
    got = sorted((x[r["row_index"]], r["bin"]) for r in datasets.bin_quantile_approx(spark, data_dir).collect())
    bins = [b for _, b in got]
    assert bins == sorted(bins) and bins[0] == 0
    edges = sorted({v for (v, b), (_, prev) in zip(got[1:], got) if b != prev})
    assert all(any(_rank_ok(values, e, q) for q in (0.2, 0.4, 0.6, 0.8)) for e in edges)


def test_distinct_count_within_five_percent(spark, data_dir):
    df = datasets.load(spark, data_dir)
    for r in datasets.distinct_count_approx(spark, data_dir).collect():
        exact = df.select(r["column_name"]).dropna().distinct().count()
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact
        assert r["count"] == df.where(f"`{r['column_name']}` IS NOT NULL").count()


def test_sample_is_repeatable_and_sized(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    n = datasets.load(spark, data_dir).count()
    first = sorted(r["row_index"] for r in datasets.xy_series_sample(spark, data_dir).collect())
    again = sorted(r["row_index"] for r in datasets.xy_series_sample(spark, data_dir).collect())
    assert first == again
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def _lloyd(values, k):
    lo, hi = values.min(), values.max()
    edges = np.linspace(lo, hi, k + 1) if hi > lo else np.full(k + 1, lo)
    centres = (edges[1:] + edges[:-1]) / 2
    tol = 1e-4 * values.var()
    for _ in range(300):
        nearest = np.argmin(np.abs(values[:, None] - centres[None, :]), axis=1)
        moved = np.array([values[nearest == j].mean() if (nearest == j).any() else centres[j] for j in range(k)])
        shift = ((moved - centres) ** 2).sum()
        centres = moved
        if shift <= tol:
            break
    centres = np.sort(centres)
    inner = (centres[1:] + centres[:-1]) / 2
    return {v: int((inner <= v + 1e-8 + 1e-5 * abs(v)).sum()) for v in np.unique(values)}


def test_kmeans_bins_match_brute_force(spark, data_dir):
    rows = datasets.load(spark, data_dir).select("row_index", "petal_length_cm").collect()
    present = {r[0]: r[1] for r in rows if r[1] is not None and not math.isnan(r[1])}
    expected = _lloyd(np.array(list(present.values())), 5)
    got = {r["row_index"]: r["bin"] for r in datasets.bin_kmeans(spark, data_dir).collect()}
    assert set(got) == set(present)
    assert all(got[i] == expected[present[i]] for i in got)
