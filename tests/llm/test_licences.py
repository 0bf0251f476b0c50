"""Licence texts are told apart, and base notices match a plain scan; texts are made up around public licences."""

import random
import re

from tablewright.llm import licences


def test_licence_texts_get_their_own_labels_though_words_change(spark):
    rng = random.Random(8)
    rows, expected = [], []
    for label, (key, body) in licences.TEMPLATES.items():
        for changes in range(0, 12, 3):
            words, kept = body.split(), " ".join(body.split()).index(key)
            at = len(" ".join(body.split())[:kept].split())
            free = [i for i in range(len(words)) if not at <= i < at + len(key.split())]
            for i in sorted(rng.sample(free, changes), reverse=True):
                words[i : i + 1] = rng.choice([["persons"], [], [words[i], "also"]])
            rows.append((len(rows), "Copyright (c) 2020 Somebody. " + " ".join(words).capitalize() + " and so on."))
            expected.append(label)
    rows += [(100, "Creative Commons Attribution-ShareAlike 4.0"), (101, "Creative Commons Attribution 4.0"), (102, "The software is free of charge for any person, without fee.")]
    got = {r.doc_id: r.labels for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert [got[i] for i in range(len(expected))] == expected
    assert (got[100], got[101], got[102]) == ("cc-by-sa", "cc-by", "")


def test_base_notices_match_a_plain_scan(spark):
    rng = random.Random(9)
    pieces = ["under the MIT license", "Apache License, Version 2", "cc-by-nc", "under the", "license", "mit", "é", "apache", "2", "x_y", "cc by"]
    rows = [(i, " ".join(rng.choices(pieces, k=rng.randint(0, 9))) if i % 20 else None) for i in range(300)]
    for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), rows[r.doc_id][1] or "")
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        found = [(i, label) for phrase, label in licences.NOTICES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(words), len(found))
        assert (r.first_word, r.last_word) == (min(found)[0] if found else None, max(found)[0] if found else None)
        assert r.base_labels == ",".join(sorted({label for _, label in found})) and set(r.base_labels.split(",")) <= set(r.labels.split(","))
