"""Collocation mining against a count of every phrase, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tablewright.llm import collocations


def made_up_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "new", "York"]
    idioms = ["new york city hall", "of the art", "w1 w2", "ha ha ha ha", "É  w3\tw4"]
    rows = []
    for i in range(160):
        words = [rng.choice(idioms) if rng.random() < 0.3 else rng.choice(vocabulary[: rng.randint(5, 43)]) for _ in range(rng.randint(1, 60))]
        rows.append((i, "".join(w + rng.choice([" ", " ", " ", ", ", "\n", " "]) for w in words), [None, "en", "fr", "en"][i % 4]))
    return [*rows, (900, None, "en"), (901, "", "en"), (902, " ,. ", "de"), rows[5], rows[6]]


def every_phrase(rows, limit, least):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q[i:j] for q, b in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                   if j - i < len(q) and 100 * b >= 80 * f[q[i:j]]}
        scored = []
        for p, a in candidates.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:limit], 1)]
    return out


@pytest.mark.parametrize("limit, least, pairs", [(2000, 5, 3), (7, 4, 1), (25, 3, 1)])
def test_best_phrases_match_a_full_count(spark, monkeypatch, limit, least, pairs):
    monkeypatch.setattr(collocations, "PAIRS_PER_PHRASE", pairs)
    monkeypatch.setattr(collocations, "GROWTH", 2)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    got = collocations.mine_collocations(docs, limit=limit, least=least).collect()
    assert sorted(map(tuple, got)) == sorted(every_phrase(rows, limit, least))


def test_no_texts_give_no_phrases(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, n long")
    assert collocations.mine_collocations(empty).collect() == []
    assert collocations.mine_collocations(spark.createDataFrame([(1, None, None, 1)], empty.schema)).collect() == []
