"""Language identification by words, backing off to ever shorter character n-grams.

The model holds how often each language uses a word, and each n-gram of up to five
letters. A known word votes by its log frequencies. An unseen one is read through
its longest known n-grams: those of five letters, else of four, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import Words, chunks, letter_words, mix

LONGEST = 5
#: The model is fitted on about so many labelled documents, drawn by their language and id.
FIT_DOCUMENTS = 20_000
#: And keeps so many words and n-grams, those most frequent within a language.
FEATURES = 250_000


@dataclass
class LanguageModel:
    """Sorted hashes of words and n-grams, and what each says for each language."""

    languages: list[str]
    hashes: np.ndarray
    votes: np.ndarray


def labelled_sample(docs: DataFrame, most: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``most`` rows of ``docs``, drawn by a hash of their id; all rows if there are no more."""
    count = docs.select(doc_id).count()
    if count <= most:
        return docs
    return docs.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(doc_id)), F.lit(1 << 20)) < int((1 << 20) * most / count))


def _sample_by_language(docs: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``docs`` (doc_id, text, lang); half of them are shared out evenly, so that no language is missed."""
    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    total = sum(counts.values())
    if total <= most:
        return docs
    chances = [(lang, min(1.0, most / 2 / len(counts) / n + most / 2 / total)) for lang, n in counts.items()]
    drawn = F.broadcast(docs.sparkSession.createDataFrame(chances, "lang string, chance double"))
    return docs.join(drawn, "lang").where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < F.col("chance") * (1 << 20)).drop("chance")


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                  documents: int = FIT_DOCUMENTS, features: int = FEATURES) -> LanguageModel:
    """Learn from the rows with a language; at most ``documents`` of them, about, and ``features`` words and n-grams.

    Every language is drawn from, and its features are kept by their share of its own letters.
    """
    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    sample = _sample_by_language(labelled, documents).select("text", "lang")
    letters = {r.lang: r.n or 1 for r in sample.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect()}
    languages = sorted(letters)
    share = F.greatest(F.lit(0.0), F.lit(0.0), *(F.col(f"n{i}") / letters[x] for i, x in enumerate(languages)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            words = letter_words([t or "" for t in chunk.column("text").to_pylist()])
            code = np.array([languages.index(x) for x in chunk.column("lang").to_pylist()])
            owner = np.repeat(code, np.diff(words.first))
            for level in range(LONGEST + 1):
                hashes, word = _features(words, np.arange(len(words.starts)), level)
                for which in np.unique(code).tolist():
                    found, n = np.unique(hashes[owner[word] == which], return_counts=True)
                    yield pa.record_batch({"hash": found.view(np.int64), "lang": np.full(len(found), which), "n": n})

    counted = (sample.mapInArrow(count, "hash long, lang long, n long").groupBy("hash")
               .agg(F.sum("n").alias("total"), *(F.sum(F.when(F.col("lang") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))))
               .where("total > 1").orderBy(share.desc(), "hash").limit(features).drop("total").toPandas())
    hashes = counted["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    n = counted.drop(columns="hash").to_numpy(float)[order]
    shares = n / np.maximum(n.sum(axis=0), 1) + 1e-7
    return LanguageModel(languages, hashes[order], np.log(shares / shares.sum(axis=1, keepdims=True) + 1e-3) if len(n) else n)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row of ``docs``: the columns ``keep``, ``lang_pred``, and ``score``, the share of belief in it.

    A null text, one without letters, or a model without languages gives ``und`` and a
    score of 0. Ties go to the first language by name. Repeated rows give repeated answers.
    """
    source = docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), F.col(text).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            words = letter_words([t or "" for t in chunk.column("text").to_pylist()])
            votes = _word_votes(words, model)
            total = np.zeros((len(words.starts) + 1, len(model.languages)))
            np.cumsum(votes, axis=0, out=total[1:])
            total = total[words.first[1:]] - total[words.first[:-1]]
            known = (np.diff(words.first) > 0) & bool(model.languages)
            belief = np.exp(total - total.max(axis=1, keepdims=True, initial=-np.inf))
            best = belief.argmax(axis=1) if model.languages else np.zeros(len(chunk), int)
            score = np.where(known, 1 / np.maximum(belief.sum(axis=1), 1), 0.0)
            names = [model.languages[b] if k else "und" for b, k in zip(best.tolist(), known.tolist())]
            yield pa.record_batch([*chunk.columns[:-1], pa.array(names, pa.string()), pa.array(score)], names=[*keep, "lang_pred", "score"])

    kinds = ", ".join(f"`{c}` {t}" for c, (_, t) in zip(keep, source.dtypes))
    return source.mapInArrow(predict, f"{kinds}, lang_pred string, score double")


def _features(words: Words, chosen: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chosen words (level 0) or of their n-grams of ``level`` letters, and each one's place in ``chosen``."""
    starts, ends = words.starts[chosen], words.ends[chosen]
    if level == 0:
        return mix(words.parts(starts, ends)), np.arange(len(chosen))
    count = np.maximum(ends - starts - level + 1, 0)
    word = np.repeat(np.arange(len(chosen)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + starts[word]
    return words.parts(at, at + level), word


def _word_votes(words: Words, model: LanguageModel) -> np.ndarray:
    """What each word says for each language; equal words are looked up once."""
    hashes, first, which = np.unique(words.parts(words.starts, words.ends), return_index=True, return_inverse=True)
    votes, unseen = np.zeros((len(hashes), len(model.languages))), np.arange(len(hashes))
    for level in (0, *range(LONGEST, 0, -1)):
        if not len(unseen) or not len(model.hashes):
            break
        grams, word = _features(words, first[unseen], level)
        at = np.minimum(np.searchsorted(model.hashes, grams), len(model.hashes) - 1)
        known = model.hashes[at] == grams
        count = np.bincount(word[known], minlength=len(unseen))
        for i in range(len(model.languages)):
            votes[unseen, i] = np.bincount(word[known], model.votes[at[known], i], minlength=len(unseen)) / np.maximum(count, 1)
        unseen = unseen[count == 0]
    return votes[which]


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, told by their id alone, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
