"""The manifest against a tree built row by row, on rows made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablewright.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*values):
    return sha256("".join(values).encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes``, and the neighbours of each, level by level."""
    proofs, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, span in enumerate(spans):
            run = range(i - i % 3, min(i - i % 3 + 3, len(nodes)))
            for leaf in span:
                proofs[leaf].append("".join(nodes[j] for j in run if j != i))
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        spans = [sum(spans[i : i + 3], []) for i in range(0, len(spans), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 7])
def test_manifest_matches_a_tree_built_row_by_row(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    ids = [*range(-70, 30, 3), 10**6, 2**62, -(2**63), *range(5000, 5140)]
    rows = [(i, None if k % 5 == 0 else ["", "b", "é", "B"][k % 4] if k % 7 else "only" + str(k % 3), None if k % 3 else "en", k, None if k % 11 == 0 else f"té\n{k}", "x")
            for k, i in enumerate(ids)]
    docs = spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(4)
    leaf = {r[0]: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5])) for r in rows}
    groups = {}
    for r in sorted(rows):
        groups.setdefault(r[1], []).append(r[0])
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: tree([leaf[i] for i in groups[s]]) for s in order}
    root, joint = tree([subtrees[s][0] for s in order])
    expected = {(i, leaf[i], subtrees[s][0], root, digest(*subtrees[s][1][k], *joint[g])) for g, s in enumerate(order) for k, i in enumerate(groups[s])}
    known = manifest.build_manifest(docs, COLUMNS)
    assert {tuple(r) for r in known.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest()).collect()} == expected
    assert known.count() == len(rows)
    changed = docs.withColumn("text", F.when(F.col("doc_id") != 5000, F.col("text")).otherwise("changed"))
    checked = manifest.verify(changed, known, COLUMNS).collect()
    assert len(checked) == len(rows) + 1
    assert {r.doc_id for r in checked if not r.verified} == {5000}


def test_no_rows_give_an_empty_manifest(spark):
    empty = spark.createDataFrame([], SCHEMA)
    known = manifest.build_manifest(empty, COLUMNS)
    assert known.collect() == []
    lost = spark.createDataFrame([(None, "a", None, None, None, None), (1, "a", None, None, None, None)], SCHEMA)
    assert [r.verified for r in manifest.verify(lost, known, COLUMNS).collect()] == [False, False]
