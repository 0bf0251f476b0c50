"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row is a leaf. The leaves of a group (a source, say) stand in the order of their
ids; runs of three nodes are hashed together until one is left, and the groups' roots
are joined in the same way. A row's proof holds the neighbours met on the way up, so
anyone with the row, its proof and the root can tell whether the row was changed.

Places come from a bitmap index instead of a sort. The ids of a group are bits in
64-bit words, kept only where one is set; counts of the words, summed over ever larger
ranges, tell how many ids lie before a word, and counting bits gives the place in it.
Nodes then go to arrays of 3**7 slots, keyed by group and block, and each array
reduces seven levels at once.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tablewright.operators.rows import with_position
from tablewright.session import reliable_checkpoint

FANOUT = 3
#: Levels that one array reduces.
LEVELS = 7
#: A range of slots summed by one window has at most two to this power of them.
RANGE_BITS = 15
_PROOF = "proof array<struct<before: binary, after: binary>>"


def leaf_digest(columns: list[str]) -> Column:
    """The SHA-256 of a row as hex: per value its length in bytes, a colon and the value; ``-`` if null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)).cast("binary"), 256)


def build_manifest(docs: DataFrame, columns: list[str], group: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The manifest: ``(doc_id, source, leaf, proof, subroot, root)``, a row per id and group.

    ``columns`` are what a leaf vouches for. The group null comes first, the others by
    their bytes. ``proof`` has an entry per level, from the leaf up: the digests before
    and after the node in its run, end to end. Digests are hex, those of proofs binary.

    Rows that repeat an id within a group are one leaf, the smallest of their digests;
    rows without an id are left out. An empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = reliable_checkpoint(
        docs.where(F.col(doc_id).isNotNull()).select(tree.alias("tree"), F.col(doc_id).cast("long").alias("id"), F.unhex(leaf_digest(columns)).alias("digest")))
    rounds = _climb(_placed(leaves))
    roots = rounds[-1].select("tree", "digest")
    places = with_position(roots, "tree", "place").select(F.lit("").alias("tree"), F.col("place").alias("id"), "place", "digest", F.col("tree").alias("of"))
    above = _climb(reliable_checkpoint(places))
    root = above[-1].select("digest").first()
    joint = _descend(above, above[-1].select("tree", "place", F.expr("array()").cast(_PROOF.split(" ", 1)[1]).alias("proof"), F.col("digest").alias("subroot")))
    start = joint.select("id", "proof").join(places.select("id", "of", "digest"), "id").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
    return _descend(rounds, start).select(
        F.col("id").alias("doc_id"), F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("source"), _text("digest").alias("leaf"),
        "proof", _text("subroot").alias("subroot"), F.lit(root and root[0].hex()).cast("string").alias("root"))


def verify(docs: DataFrame, manifest: DataFrame, columns: list[str], group: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Check rows against a manifest: its columns, then ``folded_root`` and ``verified``, for each row of ``docs``.

    The root is folded from the row as it is now and the proof that the manifest holds.
    Rows that the manifest does not know are not verified; their other columns are null.
    """
    now = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(group).cast("string").alias("_group"), leaf_digest(columns).alias("_leaf"))
    known = now.join(manifest, (F.col("_id") == F.col("doc_id")) & F.col("_group").eqNullSafe(F.col("source")), "left")
    folded = F.aggregate("proof", F.col("_leaf"), lambda node, s: F.sha2(F.concat(_text(s["before"]), node, _text(s["after"])).cast("binary"), 256))
    return known.withColumn("folded_root", folded).select(
        F.col("_id").alias("doc_id"), F.col("_group").alias("source"), "leaf", "proof", "subroot", "root", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def proof_digest(proof: str = "proof") -> Column:
    """One digest over all neighbours in a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(_text(s["before"]), _text(s["after"]))), "").cast("binary"), 256)


def _text(digest) -> Column:
    return F.lower(F.hex(digest))


def _placed(leaves: DataFrame) -> DataFrame:
    """Give each leaf its 0-based place among the ids of its tree, by bitmap rank."""
    index = reliable_checkpoint(leaves.groupBy("tree", F.shiftright("id", 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits")))
    ends = index.agg(F.min("slot"), F.max("slot")).first()
    span = (ends[1] - ends[0]).bit_length() if ends[0] is not None else 0
    before = _earlier(index.select("tree", "slot", F.bit_count("bits").cast("long").alias("n")), span)
    place = F.expr("before + bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))").cast("long")
    return (leaves.withColumn("slot", F.shiftright("id", 6)).join(index.join(before, ["tree", "slot"]), ["tree", "slot"])
            .select("tree", "id", place.alias("place"), "digest"))


def _earlier(counts: DataFrame, span: int) -> DataFrame:
    """How much is counted in earlier slots of the same tree: ``(tree, slot, before)``, for slots within two to the ``span``."""
    def total(*keys):
        window = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(window), F.lit(0))

    if span <= RANGE_BITS:
        return counts.select("tree", "slot", total("tree").alias("before"))
    ranges = counts.withColumn("range", F.shiftright("slot", RANGE_BITS))
    sums = ranges.groupBy("tree", F.col("range").alias("slot")).agg(F.sum("n").alias("n"))
    outer = _earlier(sums, span - RANGE_BITS + 1).withColumnsRenamed({"slot": "range", "before": "outer"})
    return (ranges.withColumn("inner", total("tree", "range")).join(outer, ["tree", "range"])
            .select("tree", "slot", (F.col("inner") + F.col("outer")).alias("before")))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Reduce every tree to its root: the nodes of each round, the last of which has one per tree."""
    rounds = [reliable_checkpoint(nodes)]
    last = rounds[0].agg(F.max("place")).first()[0] or 0
    while last:
        rounds.append(reliable_checkpoint(_blocks(rounds[-1]).applyInArrow(_reduce(LEVELS), "tree string, id long, place long, digest binary")))
        last //= FANOUT**LEVELS
    return rounds


def _descend(rounds: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Hand proofs down from the roots: ``(tree, id, digest, proof, subroot)`` for the nodes of the first round."""
    schema = f"tree string, id long, place long, digest binary, {_PROOF}, subroot binary"
    found = rounds[-1].join(proofs, ["tree", "place"])
    for nodes in reversed(rounds[:-1]):
        parents = found.select("tree", F.col("place").alias("block"), "proof", "subroot").groupBy("tree", "block")
        found = _blocks(nodes).cogroup(parents).applyInArrow(_prove(LEVELS), schema)
    return found.select("tree", "id", "digest", "proof", "subroot")


def _blocks(nodes: DataFrame) -> GroupedData:
    """Nodes by the array whose slots they fill."""
    return nodes.withColumn("block", F.expr(f"place div {FANOUT**LEVELS}")).groupBy("tree", "block")


def _slots(block: pa.Table, most: int) -> tuple[list[int], list[list[str]]]:
    """The ids in a block's slots, and the digests of its levels from the slots up; of rows for one slot the smallest digest stays."""
    slots: dict[int, tuple[str, int]] = {}
    for place, digest, node in zip(*(block.column(c).to_pylist() for c in ("place", "digest", "id"))):
        slots[place] = min(slots.get(place, ("g", 0)), (digest.hex(), node))
    filled = [slots[p] for p in sorted(slots)]
    levels = [[digest for digest, _ in filled]]
    whole = block.column("block")[0].as_py() > 0
    while len(levels[-1]) > 1 or (whole and len(levels) <= most):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return [node for _, node in filled], levels


def _reduce(most: int):
    def reduce(block: pa.Table) -> pa.Table:
        number = block.column("block")[0].as_py()
        root = _slots(block, most)[1][-1][0]
        return pa.table({"tree": block.column("tree")[:1], "id": pa.array([number], pa.int64()), "place": pa.array([number], pa.int64()),
                         "digest": pa.array([bytes.fromhex(root)], pa.binary())})

    return reduce


def _prove(most: int):
    def prove(block: pa.Table, parent: pa.Table) -> pa.Table:
        ids, levels = _slots(block, most)
        levels = [[bytes.fromhex(d) for d in level] for level in levels]
        above = [(s["before"], s["after"]) for s in parent.column("proof")[0].as_py()]
        before, after, bounds = [], [], [0]
        for slot in range(len(ids)):
            for level in levels[:-1]:
                run = slot - slot % FANOUT
                before.append(b"".join(level[run:slot]))
                after.append(b"".join(level[slot + 1 : run + FANOUT]))
                slot //= FANOUT
            before += [b for b, _ in above]
            after += [a for _, a in above]
            bounds.append(len(before))
        steps = pa.StructArray.from_arrays([pa.array(before, pa.binary()), pa.array(after, pa.binary())], ["before", "after"])
        first = block.column("block")[0].as_py() * FANOUT**most
        return pa.table({"tree": pa.array([block.column("tree")[0].as_py()] * len(ids), pa.string()), "id": pa.array(ids, pa.int64()),
                         "place": pa.array(range(first, first + len(ids)), pa.int64()), "digest": pa.array(levels[0], pa.binary()),
                         "proof": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), steps),
                         "subroot": pa.array([parent.column("subroot")[0].as_py()] * len(ids), pa.binary())})

    return prove
