"""Find licences in texts with a positional index of their rarest words.

A licence is known by its text and by phrases that name it. Of each, the words that
fewest documents use are indexed with their places. A text is looked up by these words
alone. Where their places agree on one start, a phrase is verified word for word: it
cannot stand anywhere without its rare words, so every place is found. A licence text
may have words changed, added or left out: most of its rare words must agree on about
the same start, and a key phrase of the licence must stand there as written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import ALPHANUMERIC, chunks, find_words

#: Phrases that name a licence, and the label each stands for.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Key phrases of licence texts and of other notices.
KEY_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Licence texts by label, each with a key phrase that no copy may change.
TEMPLATES = {
    "mit": ("without restriction including without limitation", """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including without limitation the rights to use
        copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished
        to do so subject to the following conditions the above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the software"""),
    "isc": ("for any purpose with or without fee", """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies the software is provided as is and the
        author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness in no event
        shall the author be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use
        data or profits"""),
    "zlib": ("must not be misrepresented", """this software is provided as is without any express or implied warranty in no event will the authors be held liable for
        any damages arising from the use of this software permission is granted to anyone to use this software for any purpose including commercial
        applications and to alter it and redistribute it freely subject to the following restrictions the origin of this software must not be
        misrepresented you must not claim that you wrote the original software altered source versions must be plainly marked as such and must not be
        misrepresented as being the original software this notice may not be removed or altered from any source distribution"""),
    "bsl-1": ("machine executable object code", """permission is hereby granted free of charge to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to
        prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following
        the copyright notices in the software and this entire statement including the above license grant this restriction and the following
        disclaimer must be included in all copies of the software in whole or in part and all derivative works of the software unless such copies or
        derivative works are solely in the form of machine executable object code generated by a source language processor"""),
    "bsd": ("in source and binary forms", """redistribution and use in source and binary forms with or without modification are permitted provided that the following
        conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
        redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the
        documentation and or other materials provided with the distribution"""),
    "unlicense": ("released into the public domain", """this is free and unencumbered software released into the public domain anyone is free to copy modify publish
        use compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial
        and by any means"""),
}
#: Rare words indexed for each phrase and for each licence text.
RARE_WORDS, RARE_IN_TEXT = 2, 24
#: Added or missing words may move the later places of a licence text by so many; this share of its rare words must agree.
DRIFT, AGREEING = 16, 0.6


def scan_licences(docs: DataFrame, notices: dict[str, str] = NOTICES, key_phrases: dict[str, str] = KEY_PHRASES,
                  templates: dict[str, tuple[str, str]] = TEMPLATES, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: which licences its text names, and where.

    Words are runs of ASCII letters and digits and characters beyond ASCII, with A-Z
    lower-cased. Returns ``(doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score)``: the places of ``notices``, the smallest and
    largest of them as word positions from 0 (null if there is none), their labels,
    those of ``key_phrases`` and ``templates`` too (each distinct, sorted,
    comma-joined), and the largest share of a phrase's or licence text's rare words
    found in place: 1 for a verified phrase, less for parts of one. Where a key phrase
    continues as a longer one, only the longer counts.

    A null text reads as empty. Every row gives one, repeated rows and rows without
    an id too.
    """
    phrases = [*notices.items(), *key_phrases.items()]
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    used = sorted({w for phrase in [p for p, _ in phrases] + [t for pair in templates.values() for t in pair] for w in phrase.split()})
    rarity = _rarity(source, used)
    hashes = dict(zip(used, _hash_words(used).tolist()))
    index = []
    for phrase, label in phrases:
        words = phrase.split()
        rare = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[:RARE_WORDS]
        index.append((label, np.array([hashes[w] for w in words], np.uint64), [(i, rarity[words[i]]) for i in rare]))

    texts = []
    for label, (key, body) in templates.items():
        words = body.split()
        rare = sorted({w: i for i, w in enumerate(words) if words.count(w) == 1}.items(), key=lambda x: (-rarity[x[0]], x[1]))[:RARE_IN_TEXT]
        texts.append((label, np.array([hashes[w] for w in key.split()], np.uint64), np.array([hashes[w] for w, _ in rare], np.uint64), np.array([i for _, i in rare]), len(words)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            words = find_words(chunk.column("text"), ALPHANUMERIC)
            found = words.hashes(fold_case=True)
            n, first = len(chunk), words.first
            places: list[list[int]] = [[] for _ in range(n)]
            base, labels, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
            wanted = np.unique(np.concatenate([phrase[[i for i, _ in rare]] for _, phrase, rare in index]))
            at = np.flatnonzero(np.isin(found, wanted))
            longest: dict[int, int] = {}
            for number, (label, phrase, rare) in sorted(enumerate(index), key=lambda x: -len(x[1][1])):
                for start, share in _alignments(found, at, first, phrase, rare):
                    if share == 1 and number >= len(notices) and longest.setdefault(start, len(phrase)) > len(phrase):
                        continue
                    text = int(np.searchsorted(first, start, side="right")) - 1
                    if share == 1:
                        labels[text].add(label)
                        if number < len(notices):
                            places[text].append(start - int(first[text]))
                            base[text].add(label)
                    score[text] = max(score[text], share)
            for label, key, rare, places_in_text, length in texts:
                for text, share in _copies(found, first, key, rare, places_in_text, length):
                    labels[text].add(label)
                    score[text] = max(score[text], share)
            yield pa.record_batch({
                "doc_id": chunk.column("doc_id"), "n_words": np.diff(first), "n_base": pa.array([len(p) for p in places], pa.int64()),
                "first_word": pa.array([min(p, default=None) for p in places], pa.int64()),
                "last_word": pa.array([max(p, default=None) for p in places], pa.int64()),
                "base_labels": [",".join(sorted(x)) for x in base], "labels": [",".join(sorted(x)) for x in labels], "score": score})

    return source.mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def _alignments(found: np.ndarray, at: np.ndarray, first: np.ndarray, phrase: np.ndarray, rare: list[tuple[int, float]]) -> list[tuple[int, float]]:
    """Starts at which rare words agree, with the share of their weight; 1 only where the whole phrase stands in one text."""
    starts, weights = [], []
    for i, weight in rare:
        hits = at[found[at] == phrase[i]] - i
        starts.append(hits)
        weights.append(np.full(len(hits), weight))
    start, which = np.unique(np.concatenate(starts), return_inverse=True)
    share = np.bincount(which, np.concatenate(weights), minlength=len(start)) / sum(w for _, w in rare)
    agreed = np.bincount(which, minlength=len(start)) == len(rare)
    out = []
    for s, part, full in zip(start.tolist(), share.tolist(), agreed.tolist()):
        if s < 0:
            continue
        end = first[np.searchsorted(first, s, side="right")] if s < first[-1] else 0
        whole = full and s + len(phrase) <= end and bool((found[s : s + len(phrase)] == phrase).all())
        if s < end:
            out.append((s, 1.0 if whole else 0.9 * part))
    return out


def _copies(found: np.ndarray, first: np.ndarray, key: np.ndarray, rare: np.ndarray, places: np.ndarray, length: int) -> list[tuple[int, float]]:
    """Texts with a copy of a licence text, and the share of its rare words that agree on about one start."""
    order = np.argsort(rare)
    which = np.minimum(np.searchsorted(rare[order], found), len(rare) - 1)
    hits = np.flatnonzero(rare[order][which] == found)
    if len(hits) < AGREEING * len(rare):
        return []
    word = order[which[hits]]
    text = np.searchsorted(first, hits, side="right") - 1
    # Starts fall into bins; a copy whose starts lie around the edge of two fills one of the bins moved by half.
    out: dict[int, float] = {}
    for moved in (0, DRIFT):
        bins = (hits - places[word] - first[text] + length + moved) // (2 * DRIFT)
        spots = np.unique(np.stack([text, bins, word], axis=1), axis=0)[:, :2]
        starts, agreeing = np.unique(spots, axis=0, return_counts=True)
        for (t, b), n in zip(starts.tolist(), agreeing.tolist()):
            if n >= AGREEING * len(rare):
                begin = int(first[t]) + b * 2 * DRIFT - length - moved
                part = found[max(begin, int(first[t])) : min(begin + length + 4 * DRIFT, int(first[t + 1]))]
                if len(part) >= len(key) and (np.lib.stride_tricks.sliding_window_view(part, len(key)) == key).all(axis=1).any():
                    out[t] = max(out.get(t, 0.0), 0.99 * n / len(rare))
    return list(out.items())


def _hash_words(words: list[str]) -> np.ndarray:
    return find_words(pa.array(words), ALPHANUMERIC).hashes(fold_case=True)


def _rarity(source: DataFrame, words: list[str]) -> dict[str, float]:
    """The inverse document frequency of each word, over all documents."""
    order = np.argsort(_hash_words(words))
    wanted = _hash_words(words)[order]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = np.zeros(len(words), np.int64), 0
        for chunk in chunks(batches, "text"):
            scanned = find_words(chunk.column("text"), ALPHANUMERIC)
            found = scanned.hashes(fold_case=True)
            which = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            hits = np.flatnonzero(wanted[which] == found)
            text = np.searchsorted(scanned.first, hits, side="right")
            total += np.bincount(np.unique(text * len(words) + which[hits]) % len(words), minlength=len(words))
            docs += len(chunk)
        yield pa.record_batch({"word": np.append(order, -1), "n": np.append(total, docs)})

    counts = {r.word: r.n for r in source.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: float(np.log((counts.get(-1, 0) + 1) / (counts.get(i, 0) + 0.5)) + 0.1) for i, w in enumerate(words)}
