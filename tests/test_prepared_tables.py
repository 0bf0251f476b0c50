"""Splits, labels and uploads as tables, on rows made up for the tests."""

from collections import defaultdict

from pyspark.sql import functions as F

from tablewright.operators import duplicates
from tablewright.plans import datasets


def test_split_keeps_repeats_together_and_classes_balanced(spark):
    nan = float("nan")
    rows = [(i, ["a", "a", "a", None, "b"][i % 5], None if i % 3 else nan if i % 2 else 1.0 * (i // 7), str(i // 4)) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, kind string, x double, note string")
    got = {r.id: r.split for r in duplicates.split_rows(df.repartition(7), "id", "kind").collect()}
    assert got == {r.id: r.split for r in duplicates.split_rows(df.coalesce(1), "id", "kind").collect()}
    groups = defaultdict(set)
    for i, kind, x, note in rows:
        groups[kind, None if x is None or x != x else x, note].add(got[i])
    assert all(len(sides) == 1 for sides in groups.values())
    for kind in ("a", "b", None):
        sides = [min(s) for g, s in groups.items() if g[0] == kind]
        assert sides.count("test") == round(len(sides) / 5)


def test_proposed_labels_leave_nothing_to_fix(spark, data_root):
    df = datasets.load(spark, f"{data_root}/sf0.001")
    fixes = datasets.labels.suggest_label_fixes(df, ["species"])
    pairs = {r.value: r.replacement for r in fixes.collect()}
    assert pairs
    mended = df.replace(pairs, subset=["species"])
    assert datasets.labels.suggest_label_fixes(mended, ["species"]).count() == 0


BODIES = [(1, 7, "a,b,c\n1,x,\n1,x,\n2,,\n,y,\n3,y,\n"), (2, 7, "b,a\nTrue,1.5\n"), (3, 8, "a,d\n1,true\n2,False\n"), (4, 7, ""), (5, 8, "a\n")]


def test_kmeans_over_cells_equals_rounds_over_all_values(spark):
    import numpy as np

    from tablewright.operators import binning

    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(0, 1, 3000), rng.normal(1.5, 0.2, 3000), [1e6, -40.0], np.full(500, 0.75)])
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    for k in (2, 5):
        centres = np.linspace(x.min(), x.max(), k + 1)
        centres = (centres[1:] + centres[:-1]) / 2
        for _ in range(300):
            own = np.abs(x[:, None] - centres).argmin(axis=1)
            moved = np.array([x[own == j].mean() if (own == j).any() else centres[j] for j in range(k)])
            shift, centres = ((moved - centres) ** 2).sum(), moved
            if shift <= 1e-4 * x.var():
                break
        got = binning.kmeans_centres(df, "x", k, {"min": x.min().item(), "max": x.max().item(), "var": x.var().item()})
        assert np.allclose(got, centres, rtol=1e-9)
