"""Documents that share most of their word shingles, by T-occurrence search.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Every link is found, and no pair is made of documents that links
already join, so groups of copies cost in proportion to their members.

1. Two sets that link differ in few shingles. Each set is dealt by hash into more heaps
   than that, so some heaps of both hold the same shingles. A hash of each heap goes to
   inverted lists, packed and dealt by hash; the poorest heaps can stay at home. Heaps
   count as poor when they hold little besides the most frequent shingles, which are
   found beforehand and known everywhere, so that no list grows with a phrase that
   every document holds.
2. Documents that meet in a list form families of candidates, whose whole sets are read
   from the texts again. Texts seldom agree in a whole heap by chance, as they do in
   single shingles, so families stay small however many documents there are.
3. Within a family, sketches of the sets bound how much two of them can share, many
   pairs at a time. What remains is searched by DivideSkip: a set's short inverted lists
   are merged by a heap, and candidates that appear there often enough are looked up in
   its long lists by binary search, until they reach the required overlap or cannot.
   Large families are searched in blocks.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.packing import binary_column, group_bounds, narrow, partition_count, partition_of, widen
from tablewright.llm.words import _WINDOW_BASE, chunks, find_words, mix, ranged_hashes
from tablewright.session import reliable_checkpoint

#: Shingles held to be frequent: at most so many, each in so many documents of one chunk.
FREQUENT_SHINGLES = 1 << 17
FREQUENT_IN_CHUNK = 16
#: Shingles of a family that one task searches.
BLOCK_SHINGLES = 2_000_000
#: Documents of families are marked in a table of so many places, known to all tasks.
MARKS = 1 << 23
#: Meetings that leave a task together, sets compared with a block at once, and candidates searched together.
MEETINGS_PER_BATCH, ROWS_AT_ONCE, CANDIDATES_AT_ONCE = 1 << 18, 256, 32
#: Thresholds, in per cent, from which heaps hold several shingles each.
LEAST_FOR_HEAPS = 75
_POSTINGS = "part int, heaps binary, members binary, counts binary, doc_id long, size long, print binary"
_MEETINGS = "doc_id long, size long, print binary, hub long"


def similar_documents(docs: DataFrame, width: int = 5, threshold: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` per cent.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    shingle is ``width`` consecutive words; a shorter text is one shingle.
    Returns a row per ``doc_id``: ``(doc_id, n_shingles, component_id)``, the last
    being the smallest id that links reach.

    A text that is null or has no words links with nothing. Rows that repeat a
    ``doc_id`` count as one document; rows without one are left out. Extra columns
    are ignored, and an empty table gives an empty result.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    parts = partition_count(docs)
    lists = source.mapInArrow(_deal(width, threshold, parts, _frequent_shingles(source, width)), _POSTINGS)
    met = reliable_checkpoint(lists.repartitionById(parts, F.col("part")).mapInArrow(_meet, _MEETINGS))

    # Equal sets are one member from here on, named by their smallest document.
    cards = met.where("hub is null")
    sets = cards.where("size > 0").groupBy("size", "print").agg(F.min("doc_id").alias("first_id"))
    meetings = met.where("hub is not null").join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    families = reliable_checkpoint(connected_components(meetings.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
                                   .withColumnsRenamed({"node": "doc_id", "component": "family"}))
    grouped = reliable_checkpoint(_whole_sets(source, families, width).join(families, "doc_id"))
    found = connected_components(_links(grouped, threshold))
    labelled = sets.join(found, sets.first_id == found.node, "left").select(
        F.col("size").alias("set_size"), F.col("print").alias("set_print"), F.coalesce("component", "first_id").alias("label"))
    return cards.select("doc_id", "size", "print").join(
        labelled, (F.col("size") == F.col("set_size")) & (F.col("print") == F.col("set_print")), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("label", "doc_id").alias("component_id"))


def shingle_sets(chunk: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text of a chunk, in ascending order."""
    words = find_words(chunk.column("text"))
    hashes = words.hashes(fold_case=True)
    shingles, _ = words.windows(hashes, width)
    first = words.first
    whole = ranged_hashes(hashes, first[:-1], first[1:], _WINDOW_BASE)
    out = []
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        out.append(np.unique(shingles[a : b - width + 1]) if b - a >= width else whole[i : i + (b > a)])
    return out


def _slack(size, threshold: int):
    """How many of its shingles a set can lack in a partner; works on arrays, too."""
    return size * (100 - threshold) // 100


@lru_cache(maxsize=8)
def _size_classes(largest: int, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """The least size of each class, and in how many shingles a set of that class can differ from a larger partner.

    Partners are in the same class or in neighbouring ones.
    """
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // threshold + 1)
    partner = (np.array(starts[1:]) - 1) * 100 // threshold
    return np.array(starts[:-1]), (np.array(starts[1:]) - 1 + partner) * (100 - threshold) // (100 + threshold)


def heap_hashes(tokens: np.ndarray, known: np.ndarray, sizes: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of which two sets that link have one in common at least, and the set of each.

    ``tokens`` has the sets end to end, ``known`` says which shingles are frequent. Sets that can
    differ in ``d`` shingles are dealt into ``d + 1 + e`` heaps. At least ``1 + e`` of them agree,
    so the richest of these is not among the ``e`` poorest of either set, which are left out.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    if threshold < LEAST_FOR_HEAPS:
        # Heaps would be empty. In one order, with frequent shingles last, the first ones of both sets meet.
        order = np.lexsort((known, owner))
        order = order[np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes) <= _slack(sizes, threshold)[owner]]
        return mix(tokens[order]), owner[order]
    starts, differ = _size_classes(1 << int(sizes.max(initial=1)).bit_length(), threshold)
    own_class = np.searchsorted(starts, sizes, side="right") - 1
    scattered = mix(tokens ^ np.uint64(_WINDOW_BASE))
    found = []
    # A set meets larger partners in the heaps of its own class, and smaller ones also in those of the class below.
    for level in (own_class, own_class - 1):
        sent = np.where(level >= 0, differ[level] + 1, 0) * (sizes > 0)
        heaps = sent + sent // 2
        first = np.cumsum(heaps) - heaps
        dealt = heaps[owner] > 0
        values, own = scattered[dealt], owner[dealt]
        heap = first[own] + ((values >> np.uint64(32)) * heaps[own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        n = int(heaps.sum())
        # Sums of 32-bit halves are exact in floating point.
        content = mix(values)
        low, high = (np.bincount(heap, half.astype(np.float64), n).astype(np.uint64) for half in (content & np.uint64(0xFFFFFFFF), content >> np.uint64(32)))
        worth = np.minimum(np.bincount(heap[~known[dealt]], minlength=n), 255) * 256 + np.minimum(np.bincount(heap, minlength=n), 255)
        holder = np.repeat(np.arange(len(sizes)), heaps)
        place = np.arange(n) - first[holder]
        hashes = mix(low + (high << np.uint64(32)) + mix((level[holder] << 32 | place).astype(np.uint64)))
        order = np.lexsort(((65535 - worth).astype(np.uint16), holder))[place < sent[holder]]
        found.append((hashes[order], holder[order]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _frequent_shingles(source: DataFrame, width: int) -> np.ndarray:
    """The shingles that most documents share, at most FREQUENT_SHINGLES, in ascending order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            tokens, counts = np.unique(np.concatenate(shingle_sets(chunk, width)), return_counts=True)
            often = counts >= FREQUENT_IN_CHUNK
            yield pa.record_batch({"token": tokens[often].view(np.int64), "n": counts[often]})

    top = (source.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "token").limit(FREQUENT_SHINGLES).toPandas())
    return np.sort(top["token"].to_numpy(np.int64).view(np.uint64))


def _deal(width: int, threshold: int, parts: int, frequent: np.ndarray):
    """Send the hashes of each document's heaps to the inverted lists of their partition, and its own card to another."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            ids = chunk.column("doc_id").to_numpy(zero_copy_only=False)
            sets = shingle_sets(chunk, width)
            prints = [np.array([s.sum(), mix(s).sum()], np.uint64).tobytes() for s in sets]
            sizes, tokens = np.array([len(s) for s in sets], np.int64), np.concatenate(sets)
            yield _batch(part=partition_of(mix(ids.astype(np.uint64)), parts).astype(np.int32), doc_id=ids, size=sizes, print=prints)

            known = np.zeros(len(tokens), bool)
            if len(frequent):
                known = frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens
            heaps, owner = heap_hashes(tokens, known, sizes, threshold)
            part = partition_of(heaps, parts)
            order = np.lexsort((owner, part))
            cuts = group_bounds(part[order])
            rows = []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                own = owner[order[a:b]]
                runs = group_bounds(own)
                rows.append((narrow(heaps[order[a:b]], 6), ids[own[runs[:-1]]].tobytes(), np.diff(runs).astype(np.uint32).tobytes()))
            if rows:
                packed, members, lengths = zip(*rows)
                yield _batch(part=part[order[cuts[:-1]]].astype(np.int32), heaps=list(packed), members=list(members), counts=list(lengths))

    return deal


def _batch(**columns) -> pa.RecordBatch:
    """A batch of the dealt rows; null where nothing is given."""
    schema = pa.schema([("part", pa.int32()), ("heaps", pa.binary()), ("members", pa.binary()), ("counts", pa.binary()),
                        ("doc_id", pa.int64()), ("size", pa.int64()), ("print", pa.binary())])
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(columns["part"]), f.type) for f in schema], schema=schema)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A card per document, and who shares a list: each member with the smallest one, its hub."""
    cards: dict[int, tuple] = {}
    heaps, members = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for part, packed, ids, counts, doc_id, size, mark in zip(*(c.to_pylist() for c in batch.columns)):
            if doc_id is None:
                heaps.append(widen(packed, 6) | np.uint64(part << 48))
                members.append(np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.uint32)))
            else:
                cards[doc_id] = max(cards.get(doc_id, (-1,)), (size, mark))
    heap, member = np.concatenate(heaps), np.concatenate(members)
    heaps.clear(), members.clear()
    order = np.argsort(heap)
    cuts = group_bounds(heap[order])
    lengths = np.diff(cuts)
    order = order[np.repeat(lengths > 1, lengths)]
    lengths, member = lengths[lengths > 1], member[order]
    hub = np.repeat(np.minimum.reduceat(member, np.cumsum(lengths) - lengths), lengths) if len(member) else member
    member, hub = member[member != hub], hub[member != hub]
    order = np.lexsort((hub, member))
    member, hub = member[order], hub[order]
    new = np.ones(len(member), bool)
    new[1:] = (member[1:] != member[:-1]) | (hub[1:] != hub[:-1])
    member, hub = member[new], hub[new]
    names = ["doc_id", "size", "print", "hub"]
    for at in range(0, len(member), MEETINGS_PER_BATCH):
        some = slice(at, at + MEETINGS_PER_BATCH)
        n = len(member[some])
        yield pa.record_batch([pa.array(member[some]), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.array(hub[some])], names=names)
    if cards:
        sizes, prints = zip(*cards.values())
        yield pa.record_batch([pa.array(list(cards), pa.int64()), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.nulls(len(cards), pa.int64())], names=names)


def _whole_sets(source: DataFrame, families: DataFrame, width: int) -> DataFrame:
    """The shingles of the documents in families, and of a few others that share a mark with one: ``(doc_id, size, tokens)``."""
    places = families.select(F.pmod("doc_id", F.lit(MARKS)).cast("int").alias("place")).distinct().toPandas()["place"]
    marks = np.zeros(MARKS, bool)
    marks[places.to_numpy(np.int64)] = True
    marks = np.packbits(marks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(marks).view(bool)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for chunk in chunks([batch.filter(pa.array(marked[ids % MARKS]))], "text"):
                sets = shingle_sets(chunk, width)
                yield pa.record_batch({"doc_id": chunk.column("doc_id"), "size": np.array([len(s) for s in sets], np.int64),
                                       "tokens": pa.array([s.tobytes() for s in sets], pa.binary())})

    sets = source.mapInArrow(read, "doc_id long, size long, tokens binary")
    return sets.where("size > 0")


def _links(grouped: DataFrame, threshold: int) -> DataFrame:
    """Links ``(a, b)`` enough to join all members that a chain of similar sets joins."""
    # First only each family's smallest document searches; in most families that joins them all.
    first = reliable_checkpoint(_search(grouped.withColumn("label", F.col("doc_id")).withColumn("asks", F.expr("doc_id = family")), threshold))
    joined = first.select(F.col("a").alias("doc_id"), F.lit(True).alias("joined")).distinct()
    rest = grouped.join(joined, "doc_id", "left").withColumn("asks", F.expr("joined is null and doc_id != family"))
    open_families = rest.where("asks").select("family").distinct()
    rest = rest.join(open_families, "family", "left_semi").withColumn("label", F.expr("if(asks, doc_id, family)"))
    return first.unionAll(_search(rest, threshold))


def _search(grouped: DataFrame, threshold: int) -> DataFrame:
    """Let the members that ask search their whole family, block by block."""
    return _blocks(grouped).groupBy("family", "block", "turn").applyInArrow(_search_block(threshold), "a long, b long")


def _blocks(grouped: DataFrame) -> DataFrame:
    """Deal out families so that each turn of members that ask meets each block of members that are listed."""
    counts = (grouped.groupBy("family").agg(F.sum("size").alias("all"), F.sum(F.when(F.col("asks"), F.col("size")).otherwise(0)).alias("asking"))
              .where(F.col("all") > BLOCK_SHINGLES)
              .select("family", *(F.greatest(F.lit(1), F.ceil(F.col(c) / BLOCK_SHINGLES)).cast("int").alias(n) for c, n in (("all", "blocks"), ("asking", "turns")))))
    own = {"own_block": F.expr("cast(pmod(xxhash64(doc_id), coalesce(blocks, 1)) as int)"),
           "own_turn": F.expr("cast(pmod(xxhash64(doc_id, 'turn'), coalesce(turns, 1)) as int)")}
    places = F.expr("""array_union(transform(sequence(0, coalesce(turns, 1) - 1), t -> struct(own_block as block, t as turn)),
        if(asks, transform(sequence(0, coalesce(blocks, 1) - 1), b -> struct(b as block, own_turn as turn)), array()))""")
    return (grouped.join(F.broadcast(counts), "family", "left").withColumns(own).withColumn("place", F.explode(places))
            .select("family", "place.block", "place.turn", "doc_id", "size", "label", F.expr("asks and own_turn = place.turn").alias("asks"),
                    F.expr("own_block = place.block").alias("listed"), "tokens"))


def _places(size: int) -> int:
    """How many places a sketch needs for a set, as a power of two."""
    return max(6, int(2 * size).bit_length())


def _sketches(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """A row of signs per set: whether an even or odd number of its shingles falls on each place.

    Two rows differ in no more places than the sets have shingles that only one of them holds.
    """
    counts = np.zeros((len(sets), 1 << bits), np.float32)
    for row, tokens in zip(counts, sets):
        row += np.bincount((tokens >> np.uint64(20)).astype(np.int64) & ((1 << bits) - 1), minlength=1 << bits) % 2
    return 1 - 2 * counts


def _folded(signs: np.ndarray, bits: int) -> np.ndarray:
    """The same sketches with fewer places."""
    while signs.shape[1] > 1 << bits:
        half = signs.shape[1] // 2
        signs = signs[:, :half] * signs[:, half:]
    return signs


def _near(sets: list[np.ndarray], asking: np.ndarray, listed: np.ndarray, threshold: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set that asks, the listed ones that sizes and sketches allow to be similar.

    Sketches have places in proportion to the sets, so that those of large sets tell them
    apart in a family of mostly small ones. Sets of very different sizes are not compared.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    bits = np.array([_places(size) for size in sizes.tolist()], np.int64)
    kinds = {k: listed[bits[listed] == k] for k in np.unique(bits[listed]).tolist()}
    signs = {k: _sketches([sets[j] for j in members.tolist()], k) for k, members in kinds.items()}
    for k in np.unique(bits[asking]).tolist():
        alike = asking[bits[asking] == k]
        for at in range(0, len(alike), ROWS_AT_ONCE):
            some = alike[at : at + ROWS_AT_ONCE]
            own, found = _sketches([sets[i] for i in some.tolist()], k), [[] for _ in some]
            for other, members in kinds.items():
                few, many = np.minimum.outer(sizes[some], sizes[members]), np.maximum.outer(sizes[some], sizes[members])
                fits = 100 * few >= threshold * many
                rows, columns = np.flatnonzero(fits.any(axis=1)), np.flatnonzero(fits.any(axis=0))
                if not len(rows):
                    continue
                places = min(k, other)
                apart = ((1 << places) - _folded(own[rows], places) @ _folded(signs[other][columns], places).T) / 2
                within = np.ix_(rows, columns)
                near = fits[within] & ((100 + threshold) * apart <= (100 - threshold) * (few + many)[within])
                for row, hits in zip(rows.tolist(), near):
                    found[row].append(members[columns[hits]])
            for i, parts in zip(some.tolist(), found):
                yield i, np.sort(np.concatenate(parts)) if parts else listed[:0]


def _search_block(threshold: int):
    def search(block: pa.Table) -> pa.Table:
        ids, labels = (block.column(c).to_pylist() for c in ("doc_id", "label"))
        sizes = block.column("size").to_numpy()
        sets = [np.frombuffer(t, np.uint64) for t in block.column("tokens").to_pylist()]
        asking, listed = (np.flatnonzero(block.column(c).to_numpy()) for c in ("asks", "listed"))
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while above.get(x, x) != x:
                above[x] = x = above.get(above[x], above[x])
            return x

        links = []
        for i, near in _near(sets, asking, listed, threshold):
            candidates = near.tolist()
            while candidates := [j for j in candidates if top(labels[j]) != top(labels[i])]:
                # One of each group that links have joined so far is enough at a time.
                turn = list({top(labels[j]): j for j in reversed(candidates)}.values())[:CANDIDATES_AT_ONCE]
                lists: dict[int, list[int]] = {}
                for j in sorted(turn):
                    for t in sets[j].tolist():
                        lists.setdefault(t, []).append(j)
                for j, overlap in overlapping(sets[i].tolist(), math.ceil(sizes[i] * threshold / 100), lists):
                    if 100 * overlap >= threshold * (sizes[i] + sizes[j] - overlap):
                        links.append((max(ids[i], ids[j]), min(ids[i], ids[j])))
                        a, b = sorted((top(labels[i]), top(labels[j])))
                        above[b] = a
                tried = set(turn)
                candidates = [j for j in candidates if j not in tried]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return search


def overlapping(tokens: list[int], least: int, lists: dict[int, list[int]]) -> Iterator[tuple[int, int]]:
    """DivideSkip: members of at least ``least`` of the query's inverted lists, with the number of lists."""
    own = sorted((lists[t] for t in tokens if t in lists), key=len)
    if len(own) < least or not own:
        return
    aside = min(least - 1, int(least / (0.01 * math.log2(len(own[-1]) + 1) + 1)))
    short, long = own[: len(own) - aside], own[len(own) - aside :]
    for j, run in groupby(heapq.merge(*short)):
        count = sum(1 for _ in run)
        if count < least - aside:
            continue
        for k, postings in enumerate(long):
            if count + aside - k < least:
                break
            at = bisect_left(postings, j)
            count += at < len(postings) and postings[at] == j
        if count >= least:
            yield j, count
