"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import extraction, language, licences, mixture, nearest, quality, queries, repeats, similarity, tokens, toxicity
from tablewright.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(seed=1):
    """Random prose with exact and near copies, shared passages, repeated rows, nulls and empty texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(40)]
    texts += [t.upper() if i % 3 else t for i, t in enumerate(texts[:8])]
    for t in texts[8:20]:
        words = t.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[i] + "\n" + passage + "\t" + texts[i + 1] for i in range(20, 26)]
    texts += [None, "", " \n\t ", "one", "one", "a b " * 400, "long " + " ".join(rng.choices(vocabulary, k=20_000))]
    rows = [(i, t, "xy"[i % 2], None if i % 9 == 0 else f"s{i % 4}", 0) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[50]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


def test_similar_documents_match_all_pairs(docs):
    sets = {}
    for doc_id, text, *_ in corpus():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()}
    lowest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
        if all(lowest[lowest[i]] == lowest[i] for i in sets):
            break
    got = similarity.similar_documents(docs, width=4, threshold=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), lowest[i]) for i, s in sets.items()}
    assert len(got) == len(sets)


def test_large_families_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 300)
    base = [f"w{i}" for i in range(60)]
    chain = [" ".join([f"x{j}" for j in range(i)] + base[i:]) for i in range(0, 30)]
    got = similarity.similar_documents(spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string"), 1, 80).collect()
    assert {r.component_id for r in got} == {0}


def test_a_shared_template_makes_no_candidates_and_blocks_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 2000)
    dealt, blocks = [], similarity._blocks
    monkeypatch.setattr(similarity, "_blocks", lambda grouped: dealt.append(blocks(grouped)) or dealt[-1])
    template = [f"t{i}" for i in range(88)]
    # Every third text is shorter, so that some of them do link by the template alone.
    texts = [" ".join(template + [f"own{n}x{i}" for i in range(12 if n % 3 else 6 + n % 5)]) for n in range(150)]
    got = similarity.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 1, 85).collect()
    sizes = [len(t.split()) for t in texts]
    linked = {a for a in range(150) for b in range(150) if a != b and 100 * 88 >= 85 * (sizes[a] + sizes[b] - 88)}
    assert {r.doc_id: r.component_id for r in got} == {i: min(linked) if i in linked else i for i in range(150)} and 0 < len(linked) < 150
    held = [r for d in dealt for r in d.groupBy("family", "block", "turn").agg(F.sum("size").alias("size")).collect()]
    assert max(r["size"] for r in held) < 3 * 2000

    rows = spark.range(60).selectExpr("0L as family", "id as doc_id", "100L as size", "id as label", "true as asks", "binary('') as tokens")
    held = blocks(rows).groupBy("block", "turn").agg(F.sum("size").alias("size"), F.count_if("asks").alias("asks")).collect()
    assert len(held) == 9 and max(r["size"] for r in held) < 3 * 2000 and sum(r["asks"] for r in held) == 3 * 60


def test_words_shared_with_many_different_texts_make_no_family(spark, monkeypatch):
    dealt, blocks = [], similarity._blocks
    monkeypatch.setattr(similarity, "_blocks", lambda grouped: dealt.append(blocks(grouped)) or dealt[-1])
    # Each word is in two texts, but hardly any two texts share more than one or two words.
    words = [f"w{i}" for i in range(10_000)] * 2
    random.Random(3).shuffle(words)
    texts = [" ".join(words[i : i + 100]) for i in range(0, len(words), 100)]
    texts.append(texts[7].replace(words[700], "other", 1))
    got = similarity.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 1, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(200)} | {200: 7}
    assert {r.doc_id for d in dealt for r in d.select("doc_id").collect()} == {7, 200}


@pytest.mark.parametrize("threshold", [50, 75, 80, 85, 99, 100])
def test_sets_at_the_threshold_have_a_heap_in_common(threshold):
    rng = np.random.default_rng(threshold)
    for size in [*range(1, 60), 200, 999]:
        for lost in {0, size * (100 - threshold) // 200, size * (100 - threshold) // 100}:
            a = rng.integers(0, 1 << 63, size, np.uint64)
            added = (100 * (size - lost) - threshold * size) // threshold
            b = np.concatenate([a[lost:], rng.integers(0, 1 << 63, added, np.uint64)])
            tokens = np.concatenate([np.sort(a), np.sort(b)])
            heaps, owner = similarity.heap_hashes(tokens, tokens % np.uint64(3) == 0, np.array([len(a), len(b)]), threshold)
            assert np.intersect1d(heaps[owner == 0], heaps[owner == 1]).size


def test_sets_of_many_sizes_in_one_family_are_told_apart():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 63, n, np.uint64)) for n in [40] * 60 + [300] * 30 + [6000] * 20]
    sets += [s[len(s) // 20 :] for s in sets[::10]]
    everyone = np.arange(len(sets))
    near = {(i, j) for i, found in similarity._near(sets, everyone, everyone, 80) for j in found.tolist() if i != j}
    alike = {(i, 110 + n) for n, i in enumerate(range(0, 110, 10))}
    assert near == alike | {(j, i) for i, j in alike}


def test_removed_passages_match_a_scan_in_order(docs):
    seen, expected = {}, Counter()
    for doc_id, text, *_ in sorted(corpus(), key=lambda r: r[0]):
        w = WORD.findall(text or "")
        covered = set()
        for i in range(len(w) - 19):
            if seen.setdefault(tuple(w[i : i + 20]), (doc_id, i)) != (doc_id, i):
                covered.update(range(i, i + 20))
        expected[doc_id, len(w), len(covered), " ".join(x for i, x in enumerate(w) if i not in covered)] += 1
    got = repeats.remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == expected
    assert all(f.n_words >= 20 and (f.source_id, f.source_start) < (r.doc_id, f.start) for r in got for f in r.factors)
    laid_out = {r.doc_id: r for r in repeats.remove_repeats(docs, keep_layout=True).collect()}
    assert all(WORD.findall(laid_out[r.doc_id].kept_text) == r.kept_text.split(" ") for r in got if r.kept_text)


def test_documents_are_parsed_into_the_furthest_reaching_passages(spark):
    def words(a, b):
        return " ".join(f"w{i}" for i in range(a, b))

    rows = [(0, words(10, 30)), (1, words(0, 60)), (2, "new " + words(0, 60) + " end"), (3, words(50, 90)), (4, words(40, 80))]
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    factors = {i: [tuple(f) for f in r.factors] for i, r in got.items()}
    assert factors == {0: [], 1: [(10, 20, 0, 0)], 2: [(1, 60, 1, 0)], 3: [], 4: [(0, 20, 1, 40), (10, 30, 3, 0)]}
    assert [got[i].kept_text for i in (2, 4)] == ["new end", ""]


def test_windows_around_a_common_line_are_spread(spark):
    line = "one line that all share"
    rows = [(n, " ".join([f"a{n}x{i}" for i in range(19)] + [line] + [f"b{n}x{i}" for i in range(19)])) for n in range(400)]
    docs = spark.createDataFrame([*rows, (400, rows[7][1])], "doc_id long, text string").coalesce(1)
    frequent = repeats._frequent_phrases(docs, 20)
    dealt = docs.mapInArrow(repeats._deal(20, 8, frequent), "part int, stretches binary, hashes binary, copies binary")
    sizes = [r.n for r in dealt.groupBy("part").agg(F.sum(F.length("hashes")).alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.5 * sum(sizes) / 8
    assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs.repartition(3)).where("n_removed > 0").collect()} == {400: 43}


def test_tokens_round_trip_and_pieces_do_not_matter(docs, monkeypatch):
    coded = tokens.decode(tokens.encode(docs, queries.rank_file()), queries.rank_file()).collect()
    assert all(bytes(r.decoded) == (r.text or "").encode() and len(r.tokens) == 4 * r.n_tokens for r in coded)
    codec = tokens._codec(open(queries.rank_file(), "rb").read())
    text = "It's  odd 's \n\n x  y\x1c z 12 !? " * 30 + " \n "
    assert [i for p in tokens.pieces(text, 7) for i in codec.encode_ordinary(p)] == codec.encode_ordinary(text)


def test_ledger_matches_plain_counts(docs):
    for r in quality.ledger(docs).collect():
        text = r.text or ""
        w = WORD.findall(text)
        windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        repeated = {i + k for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))


def test_ablation_counts_rules_alone(spark):
    rows = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,), (4,)], "failed_rules long")
    assert {r.rule: (r.n_failed, r.n_failed_alone) for r in quality.ablate(rows, quality.BASE).collect()} == {"too_short": (2, 1), "repeated_passages": (3, 2)}


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; what passes a source's limit is shared again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[o] for o in order if o not in full) for s in order}
        above = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_mixture_meets_plainly_shared_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), [None, "s0", "s1", "s2", "s3", "s4"][min(i % 40, 5)]) for i in range(4000)]
    rows += [(5000, None, "s0"), (5001, "", "empty"), rows[1], rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.mix_sources(docs).collect()
    sizes, taken, of = Counter(), Counter(), {i: s for i, _, s in rows}
    for r in got:
        sizes[of[r.doc_id]] += r["size"]
        taken[of[r.doc_id]] += r.taken
    expected = plain_targets(sizes)
    assert len(got) == len(rows) and all(r.taken in range(0, 3 * r["size"] + 1) and r.source_size == sizes[of[r.doc_id]] for r in got)
    assert all(abs(r.target - expected[of[r.doc_id]]) < 1e-6 for r in got)
    assert all(abs(taken[s] - expected[s]) <= 7 for s in expected)
    again = mixture.mix_sources(docs.repartition(7)).collect()
    assert Counter((r.doc_id, r.copies) for r in again) == Counter((r.doc_id, r.copies) for r in got)


def test_documents_with_higher_odds_are_taken_more_often(spark):
    rows = [(i, "w " * (100 if i % 2 else 4), "ab"[i % 4 > 1]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for power in (0.0, 0.5):
        got = mixture.mix_sources(docs, weights=(3, 1), length_power=power).where("source = 'b'").collect()
        long, short = ([r.copies for r in got if r["size"] == n] for n in (100, 4))
        assert abs(sum(r.taken for r in got) - got[0].target) <= 50 and max(long + short) == 1
        # The odds of a text 25 times as long are 5 times those of the short one.
        odds = [sum(c) / (len(c) - sum(c)) for c in (long, short)]
        assert 25 ** power * 0.75 < odds[0] / odds[1] < 25 ** power * 1.35


def test_nearest_matches_all_products(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(20)]) for i in range(300)] + [(300, None), (400, [float("nan")] * 20), (7, [0.5] * 20), (7, [0.5] * 20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = [(i, [int(x * 1024 // 1) for x in v]) for i, v in rows if v and v[0] == v[0]]
    expected = {}
    for k, (i, v) in enumerate(whole):
        if i % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for n, (j, w) in enumerate(whole) if n != k)[:10]
            expected |= {(i, rank): (j, -s) for rank, (s, j) in enumerate(scores, 1)}
    got = nearest.nearest(table, F.col("vec_id") % 100 == 0).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == expected and len(got) == len(expected)


def test_licences_are_found_in_place(spark):
    rows = [(1, "Text. Released under the MIT License. Under the mit-license"), (2, "CC BY-NC 4.0"), (3, "under theé mit license"), (4, None), (5, "GNU General Public License")]
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 2, 6, "mit")
    assert (got[2].base_labels, got[3].n_base, got[4].n_words, got[5].labels, got[5].base_labels) == ("cc-by-nc", 0, 0, "gpl", "")


def test_article_is_extracted(spark):
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a>menu item words here</a></li></ul></nav><div class='ad'>buy this now</div>"
            "<article><h1>Head &amp; line</h1><p>One  <b>bold</b>\ntext.<p>Two &lt;x&gt;</article><footer>&copy; many words in this footer line</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.extract_text(pages, extraction.learn_tag_weights(pages)).collect()}
    assert got == {1: "Head & line\nOne bold text.\nTwo <x>", 2: "", 3: ""}


@pytest.mark.parametrize("page, text", [
    ('<div class="content has-sidebar"><p>All of the words of this article.</div><div class="sidebar">Other things</div>', "All of the words of this article."),
    ('<div class="sidebar"><p>All of the words of this article.</div><div class="sidebar">Other things</div>', "All of the words of this article."),
    ('<form><div>A page within one form.</div></form>', "A page within one form."),
    ('<p>Some words before it.<h2 id="related-work">Related work</h2><p>Some words after it.', "Some words before it.\nRelated work\nSome words after it."),
    ('<div class="post-header"><h1>The head line</h1>By me</div><p>Some words after it.', "The head line\nBy me\nSome words after it."),
    ('<p>Some words before it.<p class="notice">Mind the gap.<p>Some words after it.', "Some words before it.\nSome words after it."),
    ('<ul><li class="nav">Home<li>The first of many words.</ul><p>Some words after it.', "The first of many words.\nSome words after it."),
    ('<p>A few words first.<nav><a>One</a> <a>Two</a></nav><p>Many more words follow after the table of contents.',
     "A few words first.\nMany more words follow after the table of contents."),
])
def test_names_of_elements_do_not_hide_the_article(page, text):
    assert extraction.main_text(page, {}) == text


def test_language_of_unseen_words(spark):
    rng = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ter"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 5))) for _ in range(12)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ?", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.predict_language(table, language.fit_languages(table.where(~language.held_out()))).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows) and got[900].lang_pred == got[901].lang_pred == "und"


def test_disguised_insults_are_scored(spark):
    # Invented insults and chat lines.
    rng = random.Random(4)
    clean = ["the", "garden", "river", "stone", "green", "window", "paper", "morning", "letter", "winter"]
    rows = [(i, " ".join(rng.choices(clean, k=20) + ["grobnik"] * (i % 4 == 0))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    probe = spark.createDataFrame([(1, "you gr0bn1k of the river"), (2, "g r o b n i k"), (3, "grobniiiik paper"), (4, "the green river"), (5, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(probe, model).collect()}
    assert min(score[1], score[2], score[3]) > 0.5 > max(score[4], score[5])


def test_rare_languages_are_learned(spark):
    rows = [(i, "the green river", "aa") for i in range(3000)] + [(5000 + i, "schung terung", "bb") for i in range(2)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), documents=100, features=60)
    got = language.predict_language(spark.createDataFrame([(1, "schung terung"), (2, "green river")], "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "bb", 2: "aa"}


@pytest.mark.parametrize("text, hidden", [
    ("you gro55 one", ["gro55"]), ("a grobn17", ["grobn17"]), ("so g r o it is", ["g r o"]), ("oh g r 0 b n 1 k", ["g r 0 b n 1 k"]),
    ("in 1984 or 1 2 3 4", []), ("the green river", []),
])
def test_disguises_are_noticed(text, hidden):
    # Invented insults.
    words = toxicity.letter_words([text + "\0", "1 b\0"])
    assert [words.data[a:b].tobytes().decode("utf-32-le") for a, b in toxicity._disguised(words)] == hidden


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (5, 5)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**{i: 1 for i in range(1, 41)}, 80: 80, 90: 80}


@pytest.mark.parametrize("rows", ["none", "without text"])
def test_odd_tables_do_not_fail(spark, rows):
    data = [] if rows == "none" else [(None, None, None, None, None), (1, None, None, None, None), (1, None, None, None, None), (2, "", "x", "", 0)]
    docs = spark.createDataFrame(data, SCHEMA).withColumns({"size": F.lit("clash"), "tokens": F.lit(1), "n_words": F.lit("clash"), "copies": F.lit(0)})
    n, labels = len(data), docs.select("doc_id", F.lit(1).alias("toxic"))
    for out in (tokens.encode(docs, queries.rank_file()), language.predict_language(docs, language.fit_languages(docs)), licences.scan_licences(docs),
                repeats.remove_repeats(docs), mixture.mix_sources(docs), quality.ledger(docs), toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))):
        assert out.count() == n and len(out.collect()) == n
    assert similarity.similar_documents(docs).count() == (2 if data else 0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest(vectors, F.col("vec_id") % 100 == 0).count() == 0
