"""Operators on a small table with hand-derived answers: gaps, ties, bounds and constants."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators import binning, charts, columns, encode, filters, impute, profile, rows, scale, transform
from tablewright.operators.binning import Range

ROWS = [
    (0, "b", 1.0, 1, 7.0),
    (1, "a", 2.0, 0, 7.0),
    (2, None, None, 1, 7.0),
    (3, "b", 4.0, 1, 7.0),
    (4, "a", 4.0, 1, 7.0),
    (5, "c", 10.0, 0, 7.0),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(ROWS, "id long, cat string, x double, y long, k double")


def ids(df):
    return [r["id"] for r in df.orderBy("id").select("id").collect()]


def test_drop_rows_by_value_keeps_gaps(edge):
    assert ids(filters.drop_rows_by_value(edge, {"cat": ["a"]})) == [0, 2, 3, 5]


def test_drop_rows_by_range_drops_gaps(edge):
    assert ids(filters.drop_rows_by_range(edge, {"x": (2, 4)})) == [0, 5]


def test_filter_in_and_between(edge):
    assert ids(filters.filter_in(edge, {"cat": ["a", None]})) == [1, 2, 4]
    assert ids(filters.filter_between(edge, {"x": (2, 4)})) == [1, 3, 4]


def test_sort_rows_missing_last(edge):
    out = rows.sort_rows(edge, {"x": False}, "id").orderBy("sort_position")
    assert [r["id"] for r in out.collect()] == [5, 3, 4, 1, 0, 2]


def test_slice_and_drop_by_position(edge):
    assert [r["id"] for r in rows.slice_rows(edge, ["id"], 1, 3).orderBy("position").collect()] == [1, 2]
    assert [r["id"] for r in rows.slice_rows(edge, ["id"], 4).orderBy("position").collect()] == [4, 5]
    kept = rows.drop_rows_by_position(edge, "id", 1, 3).orderBy("new_position").collect()
    assert [(r["id"], r["new_position"]) for r in kept] == [(0, 0), (4, 1), (5, 2)]
    with pytest.raises(ValueError):
        rows.drop_rows_by_position(edge, "id", 3, 7)


@pytest.mark.parametrize("small_limit", [0, 10**6])
def test_with_position_is_dense_on_many_partitions(spark, small_limit):
    df = spark.range(0, 5000, 3).repartition(13).withColumnRenamed("id", "key")
    out = rows.with_position(df, ["key"], small_limit=small_limit).collect()
    assert sorted(r["position"] for r in out) == list(range(len(out)))
    assert all(r["position"] == r["key"] // 3 for r in out)


@settings(max_examples=8, deadline=None)
@given(keys=st.lists(st.integers(-10**6, 10**6), min_size=1, max_size=300, unique=True),
       parts=st.integers(1, 9), ties=st.integers(1, 5))
def test_positions_do_not_depend_on_partitioning(spark, keys, parts, ties):
    data = [(k, k % ties) for k in keys]
    df = spark.createDataFrame(data, "key long, g long").repartition(parts)
    order = [F.col("g").desc(), F.col("key")]
    want = {k: i for i, (k, _) in enumerate(sorted(data, key=lambda r: (-r[1], r[0])))}
    for limit in (0, 10**6):
        got = {r["key"]: r["position"] for r in rows.with_position(df, order, small_limit=limit).collect()}
        assert got == want


def test_preview_rows_boundaries(spark):
    for n, expected in ((50, 50), (51, 10)):
        df = spark.range(n).withColumnRenamed("id", "key")
        out = rows.preview_rows(df, ["key"]).collect()
        assert len(out) == expected and all(r["n_rows"] == n for r in out)
        assert sorted(r["position"] for r in out) == sorted(r["key"] for r in out)


def test_paginate_pages(spark):
    df = spark.range(25).withColumnRenamed("id", "key")
    kept = df.where("key % 2 = 1")
    page = rows.paginate(df, "key", kept, 1, page_size=5).orderBy("index").collect()
    assert [r["key"] for r in page] == [11, 13, 15, 17, 19]
    assert all(r["index"] == r["key"] and r["n_rows"] == 12 and r["n_pages"] == 3 for r in page)
    assert rows.paginate(df, "key", kept, 9, page_size=5).count() == 0


def test_describe_numerical(edge):
    r = {x["column_name"]: x for x in profile.describe_numerical(edge, "id").collect()}["x"]
    assert r["count"] == 5 and math.isclose(r["mean"], 4.2)
    assert math.isclose(r["std"], 3.492850, rel_tol=1e-6)
    assert (r["p25"], r["p50"], r["p75"]) == (2.0, 4.0, 4.0)


def test_missing_by_column(edge):
    r = {x["column_name"]: x for x in profile.missing_by_column(edge, "id").collect()}["x"]
    assert (r["missing_pct"], r["present_pct"]) == (16.67, 83.3)


def test_correlation_with_constant_is_null(edge):
    r = {(x["column_a"], x["column_b"]): x["r"] for x in profile.correlation_matrix(edge, None, "id").collect()}
    assert r[("x", "k")] is None and r[("k", "x")] is None
    assert r[("x", "x")] == 1.0
    assert r[("x", "y")] == r[("y", "x")]


def test_box_stats(edge):
    b = charts.box_stats(edge, "x").first()
    assert (b["lower_whisker"], b["upper_whisker"], b["n_outliers"], b["outliers"]) == (1.0, 4.0, 1, [10.0])


def test_impute_mode_tie_goes_to_smallest(edge):
    out = impute.impute_mode(edge, "cat").where("id = 2").first()
    assert out["cat"] == "a"


def test_impute_refusals(edge):
    with pytest.raises(ValueError):
        impute.impute_mean(edge, "cat")
    with pytest.raises(ValueError):
        impute.impute_constant(edge, "x", "zero")
    with pytest.raises(ValueError):
        impute.impute_constant(edge, "cat", 0)


def test_impute_is_idempotent(edge):
    once = impute.impute_all(edge, "median", "id")
    twice = impute.impute_all(once, "median", "id")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_standardize_and_normalize(edge):
    s = {r["id"]: r for r in scale.standardize(edge, ["x", "k"]).collect()}
    assert math.isclose(s[0]["x"], (1.0 - 4.2) / 3.124100, rel_tol=1e-6)
    assert s[2]["x"] is None and all(r["k"] == 0.0 for r in s.values())
    n = {r["id"]: r for r in scale.normalize(edge, ["x", "k"]).collect()}
    assert n[5]["x"] == 1.0 and n[0]["x"] == 0.0 and all(r["k"] == 0.0 for r in n.values())


def test_bins(edge):
    complete = edge.where("x IS NOT NULL")

    def bins(df):
        return [r["x"] for r in df.orderBy("id").collect()]

    assert bins(binning.bin_uniform(complete, "x", 3)) == [0, 0, 1, 1, 2]
    assert bins(binning.bin_quantile(complete, "x", 4)) == [0, 1, 2, 2, 2]
    assert bins(binning.bin_kmeans(complete, "x", 2)) == [0, 0, 0, 0, 1]
    with pytest.raises(ValueError):
        binning.bin_uniform(edge, "x", 3)
    with pytest.raises(ValueError):
        binning.bin_uniform(complete, "x", 9)


def test_bins_never_decrease(spark):
    df = spark.range(1000).select(F.col("id"), (F.sin("id") * 100).alias("x"))
    for make in (lambda d: binning.bin_quantile(d, "x", 7), lambda d: binning.bin_kmeans(d, "x", 4),
                 lambda d: binning.bin_quantile(d, "x", 7, approx=True)):
        got = [r["x"] for r in make(df).join(df.withColumnRenamed("x", "v"), "id").orderBy("v").collect()]
        assert got == sorted(got)


def test_custom_ranges(edge, spark):
    ranges = [Range(0, 2, "low"), Range(2, 5, "mid", True, True)]
    out = {r["id"]: r["x"] for r in binning.bin_custom(edge.where("x IS NOT NULL"), "x", ranges, "other").collect()}
    assert out == {0: "low", 1: "mid", 3: "mid", 4: "mid", 5: "other"}
    with pytest.raises(ValueError):
        binning.bin_custom(edge.where("x IS NOT NULL"), "x", [Range(0, 2, "a", True, True), Range(2, 3, "b")], "o")
    with pytest.raises(ValueError):
        binning.bin_custom(edge.where("x IS NOT NULL"), "x", [Range(0, 2, "cat")], "o")


def test_one_hot_rows_sum_to_one(edge):
    out = encode.encode_one_hot(edge, "cat", "id")
    sums = out.groupBy("id").agg(F.sum("value").alias("s")).collect()
    assert all(r["s"] == 1 for r in sums) and len(sums) == 6
    codes = {r["id"]: r["indicator"] for r in out.where("value = 1").collect()}
    assert codes == {0: "cat_1", 1: "cat_2", 2: "cat_4", 3: "cat_1", 4: "cat_2", 5: "cat_3"}


def test_target_and_leave_one_out(edge):
    t = {r["id"]: r["cat"] for r in encode.encode_target(edge, "cat", "y").collect()}
    assert math.isclose(t[0], 0.713950, rel_tol=1e-5) and math.isclose(t[1], 0.643025, rel_tol=1e-5)
    loo = {r["id"]: r["cat"] for r in encode.encode_leave_one_out(edge, "cat", "y").collect()}
    assert (loo[0], loo[1]) == (1.0, 0.5) and math.isclose(loo[5], 2 / 3) and math.isclose(loo[2], 2 / 3)
    ex = {r["id"]: r["cat"] for r in encode.encode_leave_one_out(edge, "cat", "y", exclude_self=True).collect()}
    assert (ex[0], ex[1], ex[4]) == (1.0, 1.0, 0.0)


def test_binary_frequency_ordinal(edge):
    bits = {}
    for r in encode.encode_binary(edge, "cat", "id").collect():
        bits.setdefault(r["id"], {})[r["bit"]] = r["value"]
    as_text = {i: "".join(str(b[f"cat_{j}"]) for j in range(3)) for i, b in bits.items()}
    assert (as_text[0], as_text[1], as_text[5], as_text[2]) == ("001", "010", "011", "100")
    freq = {r["id"]: r["cat_count"] for r in encode.encode_frequency(edge, "cat").collect()}
    assert [freq[i] for i in range(6)] == [2, 2, 1, 2, 2, 1]
    ordinal = {r["id"]: r["cat"] for r in encode.encode_ordinal(edge, "cat").collect()}
    assert [ordinal[i] for i in range(6)] == [1.0, 0.0, None, 1.0, 0.0, 2.0]
    mapped = {r["id"]: r["cat"] for r in encode.encode_ordinal_mapped(edge, "cat", {"a": 5}).collect()}
    assert [mapped[i] for i in range(6)] == [-1, 5, -1, -1, 5, -1]


def test_columns_rename_swap_and_drop_unknown(edge):
    swapped = columns.rename_columns(edge, {"x": "k", "k": "x", "nope": "z"})
    assert swapped.columns == ["id", "cat", "k", "y", "x"]
    with pytest.raises(ValueError):
        columns.drop_columns(edge, ["nope"])


def test_awkward_names(spark):
    df = spark.createDataFrame([(1, 2.0, "u"), (2, None, "v")], "`a.b` long, `a b` double, `c``d` string")
    out = impute.impute_all(df, "mean")
    assert out.columns == ["a.b", "a b", "c`d"]
    assert profile.missing_by_column(df).count() == 3


def test_find_replace_does_not_cascade(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    out = [r["v"] for r in transform.find_replace(df, "v", [("a", "b"), ("b", "c")]).collect()]
    assert out == ["b", "c", None]


def test_to_numerical_and_text(spark):
    df = spark.createDataFrame([(" 12 ",), ("1d",), ("1,5",), ("-.5e1",), ("NA",), (None,)], "v string")
    assert [r["v"] for r in transform.to_numerical(df, ["v"]).collect()] == [12.0, None, None, -5.0, None, None]
    nums = spark.createDataFrame([(5.0,), (0.1,), (1e7,), (float("nan"),), (None,)], "v double")
    assert [r["v"] for r in transform.to_categorical(nums, ["v"]).collect()] == ["5.0", "0.1", "10000000.0", None, None]


def test_log_and_exp(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (float("nan"),), (800.0,)], "v double")
    logs = [r["v"] for r in transform.log_transform(df, ["v"]).collect()]
    assert logs[:4] == [0.0, float("-inf"), None, None]
    exps = [r["v"] for r in transform.exp_transform(df, ["v"]).collect()]
    assert math.isclose(exps[0], math.e) and exps[3] is None and exps[4] == float("inf")


def test_degenerate_tables(spark):
    empty = spark.createDataFrame([], "id long, x double, s string")
    assert profile.describe_numerical(empty, "id").first()["count"] == 0
    assert charts.histogram(empty, "x").count() == 0
    one = spark.createDataFrame([(0, 3.0, "z")], "id long, x double, s string")
    h = charts.histogram(one, "x").orderBy("bin").collect()
    assert len(h) == 10 and sum(r["count"] for r in h) == 1 and h[0]["lower"] == 2.5
    assert impute.impute_all(spark.createDataFrame([(0, None)], "id long, x double"), "mean", "id").first()["x"] is None


def test_exact_quantiles_match_numpy(spark, monkeypatch):
    import numpy as np

    from tablewright.operators import quantiles

    rng = np.random.default_rng(5)
    heavy = np.concatenate([rng.lognormal(0, 3, 3000), np.full(500, 7.0), [1e9, -1e9]])
    ties = np.repeat([1.0, 2.0, 3.0], 400)
    rows = [(float(a), float(b) if i < len(ties) else None) for i, (a, b) in
            enumerate(zip(heavy, np.resize(ties, len(heavy))))]
    df = spark.createDataFrame(rows, "a double, b double")
    monkeypatch.setattr(quantiles, "ACCURACY", 40)
    monkeypatch.setattr(quantiles, "FETCH_LIMIT", 10)
    qs = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]
    got = quantiles.exact_quantiles(df, {"a": F.col("a"), "b": F.col("b")}, qs)
    want_a = np.quantile(heavy, qs)
    want_b = np.quantile(ties, qs)
    assert np.allclose(got["a"], want_a, rtol=1e-12)
    assert np.allclose(got["b"], want_b, rtol=1e-12)
    monkeypatch.undo()
    assert quantiles.exact_quantiles(df, {"a": F.col("a"), "b": F.col("b")}, qs) == got
    endless = df.select(F.when(F.col("a") > 50, float("inf")).when(F.col("a") < 0.1, float("-inf")).otherwise(F.col("a")).alias("a"))
    got = quantiles.exact_quantiles(endless, {"a": F.col("a")}, [0.0, 0.5, 1.0])["a"]
    assert got == [float("-inf"), want_a[3], float("inf")]
    empty = quantiles.exact_quantiles(df.where("a > 1e12"), {"a": F.col("a")}, [0.5])
    assert empty == {"a": [None]}


def test_query_table_slices_after_sorting_and_previews(spark):
    df = spark.createDataFrame([(i, "a" if i % 3 else "b", float(i % 7)) for i in range(120)],
                               "id long, g string, v double")
    out = rows.query_table(df, "id", values={"g": ["a"]}, ranges={"v": (1, 5)}, sort={"v": False},
                           columns=["v"], start=3, end=70).orderBy("position").collect()
    kept = sorted((r for r in df.collect() if r["g"] == "a" and 1 <= r["v"] <= 5), key=lambda r: (-r["v"], r["id"]))
    window = kept[3:70]
    want = window[:5] + window[-5:] if len(window) > 50 else window
    assert [r["id"] for r in out] == [r["id"] for r in want]
    assert all(r["n_rows"] == len(window) for r in out) and out[0]["position"] == 3
    assert out[0].asDict().keys() == {"id", "v", "position", "n_rows"}


def test_one_hot_wide_names(edge):
    wide = encode.encode_one_hot_wide(edge, "cat", "id", use_cat_name=True)
    assert wide.columns == ["id", "cat_b", "cat_a", "cat_c", "cat_nan", "x", "y", "k"]
    numbered = encode.encode_one_hot_wide(edge, "cat", "id")
    assert numbered.columns[1:5] == ["cat_1", "cat_2", "cat_3", "cat_4"]
    assert all(sum(r[c] for c in numbered.columns[1:5]) == 1 for r in numbered.collect())


@settings(max_examples=5, deadline=None)
@given(keys=st.lists(st.integers(0, 10**4), min_size=1, max_size=60, unique=True), modulus=st.integers(1, 4),
       page_size=st.integers(1, 7))
def test_pages_tile_the_filtered_table(spark, keys, modulus, page_size):
    df = spark.createDataFrame([(k,) for k in keys], "key long")
    kept = df.where(F.col("key") % modulus == 0)
    expected = sorted(k for k in keys if k % modulus == 0)
    n_pages = rows.page_count(len(expected), page_size)
    seen = []
    for page in range(n_pages):
        got = rows.paginate(df, "key", kept, page, page_size=page_size).orderBy("key").collect()
        assert all(r["n_rows"] == len(expected) and r["n_pages"] == n_pages for r in got)
        assert all(r["index"] == sorted(keys).index(r["key"]) for r in got)
        seen += [r["key"] for r in got]
    assert seen == expected
