"""Toxicity of texts, read through the disguises that writers put on their words.

A disguised word is taken for a clean one that went through a noisy channel: letters
became look-alikes, were set apart, or were repeated. Each such word opens a lattice
of readings, and the Viterbi algorithm picks the likeliest under a model of letter
triples that is counted over the whole corpus. The restored words are then scored
with the plain ones, by a lexicon of words and word beginnings learned from labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.language import labelled_sample
from tablewright.llm.words import Words, chunks, letter_words, mix, text_bytes
from tablewright.session import reliable_checkpoint

#: Characters that stand in for letters.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: A character put after each text, so that no disguised word reaches from one text into the next.
TEXT_END = 0
#: Lengths of the word beginnings in the lexicon; 0 is the whole word.
STEMS = (0, 4, 5, 6)
#: The lexicon is fitted on about so many labelled documents, drawn by their id.
FIT_DOCUMENTS = 10_000
LEXICON = 50_000
#: Least log likelihood ratio by which a word must tell toxic from other documents.
EVIDENCE = 16.0


@dataclass
class ToxicityModel:
    """Letter-triple log odds, the lexicon by hash, and the weights that turn its hits into a score."""

    triples: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    scale: np.ndarray


def fit_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text", toxic: str = "toxic", doc_id: str = "doc_id",
                 documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn letter triples from all of ``docs``, and the lexicon from about ``documents`` rows of ``labelled``.

    ``labelled`` holds ``doc_id`` and ``toxic`` (1 or 0; null rows are ignored) and is
    joined to the texts. Without labelled rows every text scores 0.5.
    """
    triples = _letter_triples(docs.select(F.col(text).alias("text")))
    chosen = labelled_sample(labelled.where(F.col(toxic).isNotNull()).groupBy(doc_id).agg(F.max(toxic).cast("int").alias("toxic")), documents, doc_id)
    sample = reliable_checkpoint(docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(chosen), doc_id).select("text", "toxic"))
    totals = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    empty = ToxicityModel(triples, np.zeros(0, np.uint64), np.zeros(0), np.zeros(4))
    if not totals.n:
        return empty

    # The reader is made in the task: its cache of readings cannot travel with the job.
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _reader(triples)
        for chunk in chunks(batches, "text"):
            label = chunk.column("toxic").to_numpy()
            hashes, owner = (np.concatenate(x) for x in zip(*((h, o) for w, owners in read(chunk) for h, o in _stems(w, owners))))
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            found, which = np.unique(hashes[new], return_inverse=True)
            bad = np.bincount(which, label[owner[new]], minlength=len(found)).astype(np.int64)
            yield pa.record_batch({"hash": found.view(np.int64), "bad": bad, "n": np.bincount(which, minlength=len(found))})

    base = min(0.5, (totals.toxic + 0.5) / (totals.n + 1))
    share = (F.col("bad") + 0.1) / (F.col("n") + 0.2)
    ratio = F.col("bad") * F.log(share / base) + (F.col("n") - F.col("bad")) * F.log((1 - share) / (1 - base))
    lexicon = (sample.mapInArrow(count, "hash long, bad long, n long").groupBy("hash").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
               .where(2 * F.col("bad") > F.col("n")).where(ratio >= EVIDENCE).select("hash", F.log(share / (1 - share)).alias("weight"), ratio.alias("ratio"))
               .orderBy(F.desc("ratio"), "hash").limit(LEXICON).toPandas())
    hashes = lexicon["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = ToxicityModel(triples, hashes[order], lexicon["weight"].to_numpy(float)[order], np.zeros(4))
    seen = sample.mapInArrow(_measure(model, ("toxic",)), "toxic int, hits double, strongest double, density double").toPandas()
    model.scale = _logistic(seen[["hits", "strongest", "density"]].to_numpy(float), seen["toxic"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row of ``docs``: the columns ``keep``, and ``score`` from 0 to 1, higher where a toxic label is likelier.

    A null or empty text is scored as one without a word of the lexicon. Repeated rows
    give repeated scores.
    """
    source = docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), F.col(text).alias("text"))
    names = [f"k{i}" for i in range(len(keep))]
    kinds = ", ".join(f"{n} {t}" for n, (_, t) in zip(names, source.dtypes))
    measured = source.mapInArrow(_measure(model, tuple(names)), f"{kinds}, hits double, strongest double, density double")
    logit = F.lit(float(model.scale[0]))
    for name, weight in zip(("hits", "strongest", "density"), model.scale[1:].tolist()):
        logit = logit + F.col(name) * weight
    return measured.select(*(F.col(n).alias(c) for n, c in zip(names, keep)), (1 / (1 + F.exp(-logit))).alias("score"))


def _letter_triples(texts: DataFrame) -> np.ndarray:
    """Log odds of a letter after the two before it, against any letter; 0 stands for what is no letter."""
    letter = np.zeros(256, np.int32)
    letter[97:123] = letter[65:91] = np.arange(1, 27)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for chunk in chunks(batches, "text"):
            x = letter[text_bytes(chunk.column("text"))[0]]
            total += np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27**3)
        yield pa.record_batch({"triple": np.arange(27**3), "n": total})

    rows = texts.mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toPandas()
    n = np.ones(27**3)
    n[rows["triple"]] += rows["n"]
    n = n.reshape(27, 27, 27)
    return np.log(n / n.sum(axis=2, keepdims=True)) + math.log(27)


def restore(word: str, triples: np.ndarray) -> str:
    """The likeliest reading of a disguised word, by Viterbi over its last two letters."""
    best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for char, run in groupby(c for c in word if c.isalpha() or c in LOOK_ALIKES):
        times = len(list(run))
        options = [o * k for o in LOOK_ALIKES.get(char, char) for k in {1, min(times, 2)}]
        step: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, read) in best.items():
            for option in options:
                x, y, total = a, b, score
                for c in option:
                    z = ord(c) - 96 if "a" <= c <= "z" else 0
                    total += triples[x, y, z]
                    x, y = y, z
                if total > step.get((x, y), (-math.inf,))[0]:
                    step[x, y] = (total, read + option)
        best = step
    return max(best.values())[1]


def _disguised(words: Words) -> list[tuple[int, int]]:
    """Ranges of characters that may hide a word: look-alikes among letters, single characters set apart, letters repeated."""
    data, n = words.data, len(words.data)
    if n < 3:
        return []
    inside = np.zeros(n + 1, np.int32)
    for a, b in ((words.starts, 1), (words.ends, -1)):
        np.add.at(inside, a, b)
    letter = np.cumsum(inside[:-1]) > 0
    stand_in = np.isin(data, np.array([ord(c) for c in LOOK_ALIKES], np.uint32))
    member = np.concatenate([[False], letter | stand_in, [False]])
    starts, ends = np.flatnonzero(member[1:] & ~member[:-1]), np.flatnonzero(~member[1:] & member[:-1])
    letters, stand_ins, repeated = (np.zeros(n + 1, np.int64) for _ in range(3))
    np.cumsum(letter, out=letters[1:])
    np.cumsum(stand_in, out=stand_ins[1:])
    np.cumsum(letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]), out=repeated[3:])
    mixed = (stand_ins[ends] > stand_ins[starts]) & (letters[ends] > letters[starts])
    found = np.flatnonzero((mixed | (repeated[ends] > repeated[starts])) & (ends - starts > 2))
    out = list(zip(starts[found].tolist(), ends[found].tolist()))
    at = starts[ends - starts == 1]
    cuts = np.flatnonzero((np.diff(at, prepend=-9) != 2) | (data[at - 1] == TEXT_END))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(at)]):
        if b - a >= 3 and letters[at[b - 1] + 1] > letters[at[a]]:
            out.append((int(at[a]), int(at[b - 1]) + 1))
    return out


def _reader(triples: np.ndarray):
    """Read a chunk: its plain words, then its restored ones, each with the text that every word is from."""
    known = lru_cache(maxsize=1 << 15)(lambda word: restore(word, triples))

    def read(chunk: pa.RecordBatch) -> list[tuple[Words, np.ndarray]]:
        plain = letter_words([(t or "") + chr(TEXT_END) for t in chunk.column("text").to_pylist()])
        texts = np.repeat(np.arange(len(chunk)), np.diff(plain.first))
        ranges = _disguised(plain)
        restored = letter_words([known(plain.data[a:b].tobytes().decode("utf-32-le", "replace")) for a, b in ranges])
        owner = texts[np.maximum(np.searchsorted(plain.starts, [b for _, b in ranges]) - 1, 0)] if ranges else np.zeros(0, int)
        return [(plain, texts), (restored, np.repeat(owner, np.diff(restored.first)))]

    return read


def _stems(words: Words, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words and of their beginnings, with the text of each."""
    for length in STEMS:
        long = np.flatnonzero(words.ends - words.starts >= max(length, 1))
        starts = words.starts[long]
        hashes = words.parts(starts, starts + length) if length else mix(words.parts(starts, words.ends[long]))
        yield hashes, owner[long]


def _measure(model: ToxicityModel, keep: tuple[str, ...]):
    """Per text: the logarithm of its hits, its strongest word, and its hits a word."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _reader(model.triples)
        for chunk in chunks(batches, "text"):
            n = len(chunk)
            hits, strongest, words = np.zeros(n), np.zeros(n), np.ones(n)
            for found, owner in read(chunk):
                words += np.bincount(owner, minlength=n)
                if not len(model.hashes):
                    continue
                for hashes, text in _stems(found, owner):
                    at = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1)
                    hit = model.hashes[at] == hashes
                    hits += np.bincount(text[hit], minlength=n)
                    np.maximum.at(strongest, text[hit], model.weights[at[hit]])
            yield pa.record_batch([*(chunk.column(c) for c in keep), pa.array(np.log1p(hits)), pa.array(strongest), pa.array(np.sqrt(hits / words))],
                                  names=[*keep, "hits", "strongest", "density"])

    return measure


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w
