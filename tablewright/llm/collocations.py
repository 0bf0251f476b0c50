"""Find the phrases of each language whose words belong together, by best-first branch and bound.

A phrase is as good as its weakest cut: how often it occurs, measured against how often
the two parts occur. Counting every phrase of up to four words would cost many times
the corpus, but a phrase cannot beat what its first two words promise, nor its last two:

1. All words and pairs of words are counted, and pairs are scored.
2. The best pairs of each language set a score to beat. Pairs that could open or close
   a phrase with such a score are the frontier. All tasks know them from a table of
   fixed size; a place in it shared by chance costs a count, but changes no result.
3. Phrases of three and four words are counted where the frontier opens or closes them.
   This makes every phrase with the score to beat, its parts and its extensions known.
4. If a language has too few phrases left at that score, the frontier grows to more
   pairs, until its last place, ties included, is settled or no pair is left out.

Words are told apart by 64-bit hashes of word and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.packing import group_bounds, partition_count, partition_of
from tablewright.llm.words import byte_table, chunks, find_words, mix
from tablewright.session import reliable_checkpoint

_BREAKS = byte_table(b".,;:!?\n\v\f\r")
_IN_WORD = ~byte_table(b" \t.,;:!?\n\v\f\r")
#: Words whose phrases a task counts before it passes the counts on.
COUNTED_AT_ONCE = 1 << 20
#: Places in the frontier's table, of a byte each.
TABLE_SIZE = 1 << 23
_FREQUENT, _OPENS, _CLOSES = 1, 2, 4
#: So many pairs of a language for each phrase wanted set its first score to beat; each round takes so many times more.
PAIRS_PER_PHRASE, GROWTH = 3, 8
#: Sizes of rows that hold no phrases: the number of all words, and the spelling of words.
_TOTAL, _SPELLING = 0, -1
_PACKED = "part int, lang string, size int, words binary, counts binary, texts string"
_COUNTS = "lang string, size int, words array<bigint>, n long, spelling string"


def mine_collocations(docs: DataFrame, limit: int = 2000, least: int = 30, covered: int = 80, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``limit`` best phrases of two to four words per language.

    A-Z is lower-cased; ``. , ; : ! ?`` and line ends separate, and words are runs of
    anything but spaces and tabs between them. Returned are ``lang`` (``und`` for null),
    ``rank``, ``phrase``, ``a`` (its occurrences, ``least`` or more), ``l`` and ``r``
    (those of the parts at the weakest cut), ``n`` (all words of the language) and
    ``score``, the whole part of ``2000000 * a / (l + r)``. Ties go to more occurrences,
    then to the phrase that comes first by its bytes; of equally weak cuts the first counts.

    A phrase inside a longer one that has at least ``covered`` per cent of its
    occurrences is left out. Null and empty texts add nothing, repeated rows count each
    time, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    short = reliable_checkpoint(_count(texts, (_TOTAL, 1, 2), least))
    pairs = reliable_checkpoint(_pair_bounds(short))
    wanted = limit * PAIRS_PER_PHRASE
    while True:
        goals = reliable_checkpoint(_goals(pairs, wanted))
        longer = reliable_checkpoint(_count(texts, (3, 4), least, _frontier(pairs, goals)))
        left = _uncovered(_scored(short.unionAll(longer).where("size > 0"), goals), longer, covered)
        place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
        best = reliable_checkpoint(left.withColumn("place", place).where(F.col("place") <= limit))
        found = best.groupBy("lang").agg(F.count("*").alias("found"))
        if goals.join(found, "lang", "left").where((F.col("goal") > 0) & (F.coalesce("found", F.lit(0)) < limit)).isEmpty():
            break
        wanted *= GROWTH
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = short.where(F.col("size") == _TOTAL).select("lang", "n")
    return (_spelled(best, longer).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= limit)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _score(a: str, left: str, right: str) -> Column:
    """The whole part of 2000000 * a / (left + right), exact for every count."""
    return F.expr(f"cast(2000000 as decimal(7, 0)) * cast({a} as decimal(19, 0)) div (cast({left} as decimal(19, 0)) + cast({right} as decimal(19, 0)))")


def _pair_bounds(short: DataFrame) -> DataFrame:
    """Each pair's score, and the best that a phrase can reach which it opens or closes."""
    words = short.where("size = 1").select("lang", F.col("words")[0].alias("word"), "n")
    pairs = short.where("size = 2").select("lang", F.col("words")[0].alias("first"), F.col("words")[1].alias("second"), F.col("n").alias("a"))
    return (pairs.join(words.withColumnsRenamed({"word": "first", "n": "l"}), ["lang", "first"])
            .join(words.withColumnsRenamed({"word": "second", "n": "r"}), ["lang", "second"])
            .select("lang", "first", "second", _score("a", "l", "r").alias("score"), _score("a", "l", "a").alias("opens"), _score("a", "r", "a").alias("closes")))


def _goals(pairs: DataFrame, wanted: int) -> DataFrame:
    """Per language the score to beat: that of its pair in place ``wanted``, or 0 if it has fewer."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    top = pairs.select("lang", "score", place.alias("place")).where(F.col("place") <= wanted)
    return top.groupBy("lang").agg(F.coalesce(F.min(F.when(F.col("place") == wanted, F.col("score"))), F.lit(0)).alias("goal"))


def _frontier(pairs: DataFrame, goals: DataFrame) -> np.ndarray:
    """What is known of the pairs at each place of a table: frequent, and able to open or close a phrase that reaches the goal."""
    flags = F.expr(f"{_FREQUENT} + if(opens >= goal, {_OPENS}, 0) + if(closes >= goal, {_CLOSES}, 0)")
    place = F.expr(f"cast((first ^ shiftrightunsigned(second, 7)) & {TABLE_SIZE - 1} as int)")
    rows = pairs.join(goals, "lang").groupBy(place.alias("place")).agg(F.bit_or(flags.cast("byte")).alias("flags")).toPandas()
    table = np.zeros(TABLE_SIZE, np.uint8)
    table[rows["place"].to_numpy(np.int64)] = rows["flags"].to_numpy(np.uint8)
    return table


def _scored(counts: DataFrame, goals: DataFrame) -> DataFrame:
    """Phrases that reach their language's goal, each with its weakest cut."""
    cuts = counts.where("size > 1").select("lang", "size", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    parts = counts.select("lang", F.col("words").alias("part"), "n")
    cuts = cuts.withColumns({"first": F.expr("slice(words, 1, cut)"), "rest": F.expr("slice(words, cut + 1, size)")})
    known = (cuts.join(parts.withColumnsRenamed({"part": "first", "n": "l"}), ["lang", "first"])
             .join(parts.withColumnsRenamed({"part": "rest", "n": "r"}), ["lang", "rest"]))
    weakest = known.groupBy("lang", "size", "words", "a").agg(
        F.count("*").alias("cuts"), F.min(F.struct(_score("a", "l", "r").alias("score"), "cut", "l", "r")).alias("weakest"))
    # A part that was not counted belongs to a phrase below the goal.
    return (weakest.where("cuts = size - 1").select("lang", "words", "a", "weakest.l", "weakest.r", "weakest.score")
            .join(goals, "lang").where("score >= goal").drop("goal"))


def _uncovered(phrases: DataFrame, longer: DataFrame, covered: int) -> DataFrame:
    """Leave out phrases that mostly occur inside one longer phrase; one word more tells, as longer ones occur no more often."""
    inside = longer.where("size > 2").select("lang", "n", F.explode(F.expr("array(slice(words, 1, size - 1), slice(words, 2, size - 1))")).alias("words"))
    most = inside.groupBy("lang", "words").agg(F.max("n").alias("most"))
    apart = F.expr(f"most is null or cast(100 as decimal(3, 0)) * most < cast({covered} as decimal(3, 0)) * a")
    return phrases.join(most, ["lang", "words"], "left").where(apart).drop("most")


def _spelled(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Add each phrase's text."""
    spelling = longer.where(F.col("size") == _SPELLING).select("lang", F.col("words")[0].alias("word"), "spelling")
    placed = phrases.select("lang", "words", F.posexplode("words").alias("at", "word")).join(spelling, ["lang", "word"])
    texts = placed.groupBy("lang", "words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "spelling"))), lambda w: w["spelling"]), " ").alias("phrase"))
    return phrases.join(texts, ["lang", "words"])


def _count(texts: DataFrame, sizes: tuple[int, ...], least: int, frontier: np.ndarray | None = None) -> DataFrame:
    """Count phrases of the given sizes that occur ``least`` times or more; with a frontier, those it opens or closes, and spell its words."""
    parts = partition_count(texts)
    packed = texts.mapInArrow(_tally(sizes, parts, frontier), _PACKED).repartitionById(parts, F.col("part"))
    return packed.mapInArrow(_add_up(least), _COUNTS)


@lru_cache(maxsize=1 << 16)
def _language_hash(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


def _identity(words: np.ndarray) -> np.ndarray:
    """One hash per row of word hashes."""
    key = np.zeros(len(words), np.uint64)
    for column in words.T:
        key = mix(key * np.uint64(3) + column)
    return key


def _tally(sizes: tuple[int, ...], parts: int, frontier: np.ndarray | None):
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pieces, count, spelled = [], 0, 0, set()
        for chunk in chunks(batches, "text"):
            langs = chunk.column("lang").to_pylist()
            found = find_words(chunk.column("text"), _IN_WORD)
            owner = np.searchsorted(found.first, np.arange(len(found.starts)), side="right") - 1
            salt = np.array([_language_hash(x) for x in langs], np.uint64)
            words = mix(found.hashes(fold_case=True) ^ salt[owner])
            piece = np.concatenate([[0], np.cumsum(_BREAKS[found.data])])[found.starts] + owner + pieces
            pieces = int(piece[-1]) + 1 if len(piece) else pieces
            if frontier is not None:
                yield from _spell(found, words, piece, owner, langs, frontier, spelled, parts)
            held.append((words, piece, np.array(langs, object)[owner]))
            count += len(words)
            if count >= COUNTED_AT_ONCE:
                yield from _pack(held, sizes, parts, frontier)
                held, count = [], 0
        if count:
            yield from _pack(held, sizes, parts, frontier)

    return tally


def _flags(words: np.ndarray, piece: np.ndarray, frontier: np.ndarray) -> np.ndarray:
    """What the frontier's table knows of each word and the next; nothing across the pieces of a text."""
    place = (words[:-1] ^ (words[1:] >> np.uint64(7))) & np.uint64(TABLE_SIZE - 1)
    return np.where(piece[:-1] == piece[1:], frontier[place], 0)


def _spell(found, words, piece, owner, langs, frontier, spelled, parts) -> Iterator[pa.RecordBatch]:
    """The words of frontier pairs with their texts, each once a task."""
    pair = (_flags(words, piece, frontier) & (_OPENS | _CLOSES)) > 0
    used = np.flatnonzero(np.concatenate([pair, [False]]) | np.concatenate([[False], pair])) if len(words) else np.zeros(0, np.int64)
    _, first = np.unique(words[used], return_index=True)
    at = [i for i in used[first].tolist() if int(words[i]) not in spelled]
    spelled.update(words[at].tolist())
    data = found.data
    texts = [data[a:b].tobytes().lower().decode() for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]
    if at:
        yield _rows([(int(p), langs[o], _SPELLING, w.tobytes(), None, t) for p, o, w, t in
                     zip(partition_of(words[at], parts), owner[at], words[at], texts)])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.string())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["part", "lang", "size", "words", "counts", "texts"])


def _pack(held: list[tuple], sizes: tuple[int, ...], parts: int, frontier: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Count the phrases of some texts, and pack the counts for each partition and language into a row."""
    words, piece, lang = (np.concatenate(x) for x in zip(*held))
    names, language = np.unique(lang.astype(str), return_inverse=True)
    flags = _flags(words, piece, frontier) if frontier is not None else None
    rows = []
    for size in sizes:
        if size == _TOTAL:
            rows += [(0, str(names[i]), _TOTAL, b"", np.array([n], np.uint32).tobytes(), None) for i, n in enumerate(np.bincount(language))]
            continue
        n = max(0, len(words) - size + 1)
        whole = piece[:n] == piece[size - 1 :][:n]
        if flags is not None:
            pairs = [flags[i : i + n] for i in range(size - 1)]
            for p in pairs:
                whole &= p > 0
            whole &= (pairs[0] & _OPENS > 0) | (pairs[-1] & _CLOSES > 0)
        at = np.flatnonzero(whole)
        if not len(at):
            continue
        phrases = np.stack([words[at + i] for i in range(size)], axis=1)
        key, first, counts = np.unique(_identity(phrases), return_index=True, return_counts=True)
        part, spoken = partition_of(key, parts).astype(np.int64), language[at[first]]
        group = part * len(names) + spoken
        order = np.argsort(group, kind="stable")
        cuts = group_bounds(group[order])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            own = order[a:b]
            rows.append((int(part[own[0]]), str(names[spoken[own[0]]]), size, phrases[first[own]].tobytes(), counts[own].astype(np.uint32).tobytes(), None))
    yield _rows(rows)


def _add_up(least: int):
    """Add up what tasks have counted of each phrase, and keep the frequent ones, totals and spellings."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, list] = {}
        spelled: dict[tuple, str] = {}
        for batch in batches:
            for _, lang, size, words, counts, text in zip(*(c.to_pylist() for c in batch.columns)):
                if size == _SPELLING:
                    spelled[lang, words] = text
                else:
                    groups.setdefault((lang, size), []).append((words, counts))
        if spelled:
            yield _counted([k[0] for k in spelled], _SPELLING, np.frombuffer(b"".join(k[1] for k in spelled), np.int64)[:, None], np.zeros(len(spelled), np.int64), list(spelled.values()))
        while groups:
            (lang, size), packed = groups.popitem()
            counts = np.frombuffer(b"".join(c for _, c in packed), np.uint32).astype(np.int64)
            phrases = np.frombuffer(b"".join(w for w, _ in packed), np.uint64).reshape(len(counts), size)
            key = _identity(phrases)
            order = np.argsort(key)
            cuts = group_bounds(key[order])
            sums = np.add.reduceat(counts[order], cuts[:-1])
            often = (sums >= least) | (size == _TOTAL)
            if often.any():
                yield _counted([lang] * int(often.sum()), size, phrases[order[cuts[:-1][often]]].view(np.int64), sums[often], None)

    return add_up


def _counted(langs: list[str], size: int, words: np.ndarray, n: np.ndarray, spelling: list[str] | None) -> pa.RecordBatch:
    offsets = np.arange(len(n) + 1, dtype=np.int32) * words.shape[1]
    return pa.record_batch({"lang": pa.array(langs, pa.string()), "size": pa.array(np.full(len(n), size, np.int32)),
                            "words": pa.ListArray.from_arrays(pa.array(offsets), pa.array(words.ravel())), "n": pa.array(n),
                            "spelling": pa.array(spelling, pa.string()) if spelling else pa.nulls(len(n), pa.string())})
