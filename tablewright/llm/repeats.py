"""Passages that repeat across a corpus, and the earlier passages that they copy.

Documents are parsed as in relative Lempel-Ziv coding: from left to right, into factors
that copy an earlier passage and words that do not. Factors of enough words are removed.

What a factor may copy is found in blocks of the corpus. A block holds the windows of
words whose smallest inner phrase hashes to it, so copies of a window always come
together, whatever surrounds them, and meet by a hash of 64 bits. Windows around a phrase
that very many hold are dealt by their own hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.packing import binary_column, group_bounds, narrow, partition_count, partition_of, widen
from tablewright.llm.words import Words, chunks, find_words, mix

#: Words of the phrases by which windows are dealt to blocks.
PHRASE = 4
#: Phrases held to be frequent: at most so many, each the smallest of so many windows of one chunk, and of one in so many.
FREQUENT_PHRASES = 1 << 16
FREQUENT_IN_CHUNK = 200
FREQUENT_SHARE = 1000
#: A stretch of windows that continue one earlier passage.
COPY = np.dtype([("doc", "<i8"), ("start", "<i4"), ("windows", "<i4"), ("source", "<i8"), ("source_start", "<i4")])
#: Neighbouring windows with the same smallest phrase.
STRETCH = np.dtype([("phrase", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("windows", "<u2")])
_FACTOR = T.ArrayType(T.StructType([T.StructField(n, t) for n, t in (
    ("start", T.IntegerType()), ("n_words", T.IntegerType()), ("source_id", T.LongType()), ("source_start", T.IntegerType()))]))


def remove_repeats(docs: DataFrame, width: int = 20, text: str = "text", doc_id: str = "doc_id", keep_layout: bool = False) -> DataFrame:
    """Remove every word that a repeated window of ``width`` words covers.

    Words are runs of anything but ASCII white space. A window repeats if the same
    words also start earlier: in a document with a smaller id, or further up in the
    same one. Windows are judged on the input, not on what is left.

    Returns the rows and columns of ``docs`` with ``n_words``, ``n_removed``,
    ``kept_text`` and ``factors`` (``start``, ``n_words``, ``source_id``,
    ``source_start``; positions count words from 0; neighbours may overlap). Columns of
    these names are replaced. Kept words are joined by one space, or with ``keep_layout`` followed
    by their own white space.

    A null text has no words. Rows that repeat an id share their factors and do not
    repeat each other; rows without an id are kept whole. Ties go to the earliest copy.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    parts = partition_count(docs)
    blocks = source.mapInArrow(_deal(width, parts, _frequent_phrases(source, width)), "part int, stretches binary, hashes binary, copies binary")
    copies = (blocks.repartitionById(parts, F.col("part")).mapInArrow(_match_block(parts), "part int, copies binary")
              .repartitionById(parts, F.col("part")).mapInArrow(_gather, "_copied_id long, _copies binary"))
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
             T.StructField("kept_text", T.StringType()), T.StructField("factors", _FACTOR)]
    docs = docs.drop(*(f.name for f in added))
    joined = docs.join(copies, docs[doc_id].cast("long") == copies._copied_id, "left").drop("_copied_id")
    return joined.mapInArrow(_cut(width, text, keep_layout), T.StructType(docs.schema.fields + added))


def _frequent_phrases(source: DataFrame, width: int) -> np.ndarray:
    """The phrases that are the smallest of most windows, at most FREQUENT_PHRASES, in ascending order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            words = find_words(chunk.column("text"))
            hashes = words.hashes()
            at = np.flatnonzero(words.windows(hashes, width)[1])
            if len(at):
                phrases, counts = np.unique(_smallest_phrases(words, hashes, width)[at], return_counts=True)
                often = counts >= max(FREQUENT_IN_CHUNK, len(at) / FREQUENT_SHARE)
                yield pa.record_batch({"phrase": phrases[often].view(np.int64), "n": counts[often]})

    top = (source.mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "phrase").limit(FREQUENT_PHRASES).toPandas())
    return np.sort(top["phrase"].to_numpy(np.int64).view(np.uint64))


def _smallest_phrases(words: Words, hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest phrase within the window that starts at each word."""
    return _sliding_minimum(words.windows(hashes, PHRASE)[0], width - PHRASE + 1)


def _deal(width: int, parts: int, frequent: np.ndarray):
    """Deal out the windows of each chunk; of windows that it repeats itself, only the first."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            ids = chunk.column("doc_id").to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            ids, words = ids[order], find_words(chunk.column("text").take(pa.array(order)))
            hashes = words.hashes()
            window, whole = words.windows(hashes, width)
            at = np.flatnonzero(whole)
            if not len(at):
                continue
            phrase = _smallest_phrases(words, hashes, width)[at]
            text = np.searchsorted(words.first, at, side="right") - 1
            doc, start, window = ids[text], (at - words.first[text]).astype(np.int32), window[at]
            _, first, which = np.unique(window, return_index=True, return_inverse=True)
            first = first[which]
            later = (doc[first] != doc) | (start[first] != start)
            copies = _copies(doc[later], start[later], doc[first[later]], start[first[later]])

            new = np.flatnonzero(first == np.arange(len(at)))
            phrase, doc, start = phrase[new], doc[new], start[new]
            joins = np.zeros(len(new), bool)
            joins[1:] = (phrase[1:] == phrase[:-1]) & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + 1) & (start[1:] % 50_000 != 0)
            alone = np.isin(phrase, frequent)
            joins &= ~alone
            cuts = np.append(np.flatnonzero(~joins), len(new))
            stretch = np.zeros(len(cuts) - 1, STRETCH)
            stretch["phrase"], stretch["doc"], stretch["start"], stretch["windows"] = phrase[cuts[:-1]], doc[cuts[:-1]], start[cuts[:-1]], np.diff(cuts)

            part = partition_of(mix(np.where(alone, window[new], phrase)[cuts[:-1]]), parts)
            order = np.argsort(part, kind="stable")
            bounds = group_bounds(part[order])
            by_window = np.argsort(np.repeat(part, stretch["windows"]), kind="stable")
            ends = np.concatenate([[0], np.cumsum(stretch["windows"][order], dtype=np.int64)])[bounds]
            packed = narrow(window[new][by_window], 6)
            columns = [[stretch[f][order[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])] for f in STRETCH.names]
            n = len(bounds) - 1
            yield pa.record_batch({
                "part": part[order[bounds[:-1]]].astype(np.int32), "stretches": [b"".join(c) for c in zip(*columns)],
                "hashes": [packed[6 * a : 6 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())],
                "copies": [copies[i::n].tobytes() for i in range(n)]})

    return deal


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from minima over powers of two."""
    size, out = 1, values
    while 2 * size <= width:
        out, size = np.minimum(out[:-size], out[size:]), 2 * size
    rest = width - size
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _copies(doc: np.ndarray, start: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> np.ndarray:
    """Join neighbouring copied windows whose sources are neighbours too."""
    joins = np.zeros(len(doc), bool)
    joins[1:] = ((doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + 1) & (source[1:] == source[:-1])
                 & (source_start[1:] == source_start[:-1] + 1))
    first = np.flatnonzero(~joins)
    out = np.zeros(len(first), COPY)
    out["doc"], out["start"], out["source"], out["source_start"] = doc[first], start[first], source[first], source_start[first]
    out["windows"] = np.diff(np.append(first, len(doc)))
    return out


def _match_block(parts: int):
    """Find the windows of a block that an earlier one repeats; send these copies, and those found before, to their documents."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches, hashes, found = [], [], []
        for batch in batches:
            for packed, h, copies in zip(*(batch.column(c).to_pylist() for c in ("stretches", "hashes", "copies"))):
                n = len(packed) // STRETCH.itemsize
                stretch, at = np.zeros(n, STRETCH), 0
                for name in STRETCH.names:
                    kind = STRETCH[name]
                    stretch[name] = np.frombuffer(packed, kind, n, at)
                    at += n * kind.itemsize
                stretches.append(stretch)
                hashes.append(widen(h, 6))
                found.append(np.frombuffer(copies, COPY))
        if not stretches:
            return
        stretch, window = np.concatenate(stretches), np.concatenate(hashes)
        stretches.clear(), hashes.clear()
        begins = np.cumsum(stretch["windows"], dtype=np.int64) - stretch["windows"]
        order = np.lexsort((stretch["start"], stretch["doc"]))
        stretch, begins = stretch[order], begins[order]
        length = stretch["windows"].astype(np.int64)
        inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        key = mix(np.repeat(mix(stretch["phrase"]), length) + window[np.repeat(begins, length) + inner])
        doc, start = np.repeat(stretch["doc"], length), np.repeat(stretch["start"], length) + inner.astype(np.int32)
        order = np.argsort(key, kind="stable")
        cuts = group_bounds(key[order])
        first = np.empty_like(order)
        first[order] = np.repeat(order[cuts[:-1]], np.diff(cuts))
        later = (doc[first] != doc) | (start[first] != start)
        found.append(_copies(doc[later], start[later], doc[first[later]], start[first[later]]))
        copies = np.concatenate(found)
        home = partition_of(mix(copies["doc"].astype(np.uint64)), parts)
        order = np.argsort(home, kind="stable")
        cuts = group_bounds(home[order])
        if len(order):
            yield pa.record_batch({"part": home[order[cuts[:-1]]].astype(np.int32), "copies": binary_column(copies[order], cuts)})

    return match


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per copying document, with all its copies."""
    found = [np.frombuffer(c, COPY) for batch in batches for c in batch.column("copies").to_pylist()]
    if found:
        copies = np.concatenate(found)
        copies = copies[np.argsort(copies["doc"], kind="stable")]
        cuts = group_bounds(copies["doc"])
        for at in range(0, len(cuts) - 1, 10_000):
            some = cuts[at : at + 10_001]
            yield pa.record_batch({"_copied_id": copies["doc"][some[:-1]], "_copies": binary_column(copies[some[0] : some[-1]], some - some[0])})


def _cut(width: int, text: str, keep_layout: bool):
    """Parse each document into factors and cut them out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(iter([whole]), text, 16 << 20):
                n_words, n_removed, kept, factors = [], [], [], []
                for body, packed in zip(batch.column(text).to_pylist(), batch.column("_copies").to_pylist()):
                    body = (body or "").encode()
                    words = body.split()
                    total, parsed = len(words), []
                    if packed:
                        parsed, covered = _factors(np.frombuffer(packed, COPY), width, total)
                        if keep_layout:
                            column = find_words(pa.array([body.decode()]))
                            starts = np.append(column.starts, len(body)).tolist()
                            words = [body[starts[i] : starts[i + 1]] for i in np.flatnonzero(~covered).tolist()]
                        else:
                            words = [words[i] for i in np.flatnonzero(~covered).tolist()]
                    n_words.append(total)
                    n_removed.append(total - len(words))
                    kept.append(body if keep_layout and total == len(words) else (b"" if keep_layout else b" ").join(words))
                    factors.append(parsed)
                added = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
                         pa.array(factors, pa.list_(pa.struct([("start", pa.int32()), ("n_words", pa.int32()), ("source_id", pa.int64()), ("source_start", pa.int32())])))]
                columns = [c for c in batch.schema.names if c != "_copies"]
                yield pa.record_batch([*(batch.column(c) for c in columns), *added], names=[*columns, "n_words", "n_removed", "kept_text", "factors"])

    return cut


def _passages(copies: np.ndarray, width: int, total: int) -> list[tuple[int, int, int, int]]:
    """Join the copies that blocks found into whole passages: start, end, source and its start, in order of start."""
    copies = copies[copies["start"] + width <= total]
    shift = copies["source_start"].astype(np.int64) - copies["start"]
    order = np.lexsort((copies["start"], shift, copies["source"]))
    copies, shift = copies[order], shift[order]
    ends = np.minimum(copies["start"] + copies["windows"] + width - 1, total)
    joins = np.zeros(len(copies), bool)
    joins[1:] = (copies["source"][1:] == copies["source"][:-1]) & (shift[1:] == shift[:-1]) & (copies["start"][1:] <= ends[:-1])
    first = np.flatnonzero(~joins)
    begun = copies[first]
    reach = np.maximum.reduceat(ends, first) if len(first) else ends
    return sorted(zip(begun["start"].tolist(), reach.tolist(), begun["source"].tolist(), begun["source_start"].tolist()))


def _factors(copies: np.ndarray, width: int, total: int) -> tuple[list[dict], np.ndarray]:
    """Parse a document greedily; also tell which of its words the factors cover.

    Each factor is the passage that reaches furthest of those that begin before the last
    factor's end or right at it, so that passages across a boundary are not missed.
    """
    passages, at, i = _passages(copies, width, total), 0, 0
    out, covered = [], np.zeros(total, bool)
    while i < len(passages):
        at, furthest = max(at, passages[i][0]), None
        while i < len(passages) and passages[i][0] <= at:
            if passages[i][1] > (furthest[1] if furthest else at):
                furthest = passages[i]
            i += 1
        if furthest:
            start, at, source, source_start = furthest
            covered[start:at] = True
            out.append({"start": start, "n_words": at - start, "source_id": source, "source_start": source_start})
    return out, covered
