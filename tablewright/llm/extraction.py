"""The main text of web pages, as the best-scoring stretch of words and tags.

A page is a row of words and tags. Words score for the article, tags against it, the
more so the more often pages with a marked article hold them outside it. One pass
finds the stretch with the greatest sum; its text is returned block by block.
Words in elements that usually surround an article count against them. Such an element
is left out if its headings do not outweigh that, unless it holds most of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The beginning of a tag, a comment or a declaration.
_OPENING = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][a-zA-Z0-9]*))")
#: What follows up to the end of a tag or the value of an attribute, and a value without quotes.
_UP_TO_VALUE, _BARE_VALUE = re.compile(r"[^>=]*(?:(>)|=\s*)"), re.compile(r"[^\s>]*")
#: Elements whose content is no text of the page.
_CONTENT_END = {name: re.compile(rf"</{name}[^>]*>", re.I) for name in "script style template noscript svg iframe textarea select title".split()}
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that rarely hold a part of an article.
ASIDES = frozenset("nav footer aside form button menu dialog".split())
#: Elements whose words do not count when it is asked what holds most of a page.
_NO_PROSE = frozenset("a nav footer menu button".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end, without an end tag, where one of the same group begins, and the elements that bound the group.
_SIBLINGS = {name: (frozenset(group.split()), frozenset(bounds.split())) for group, bounds in (
    ("li", "ul ol menu table"), ("dt dd", "dl table"), ("td th", "tr table"), ("tr", "table"), ("tbody thead tfoot", "table")) for name in group.split()}
_PARAGRAPH = frozenset(["p"]), frozenset("button td th table".split())
#: Names of classes and ids that speak for what surrounds an article: some as part of a longer name too, others only alone.
_SURROUNDING = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:["'](?:[^"'>]*?(?<![a-z]))??|(?:[^\s"'>]*?(?<![a-z]))??)(?:(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|popup|modal|breadcrumbs?
|comments?|disqus|newsletter|subscribe)(?![a-z]|-free|-less|-off)|(?<![\w-])(?:banner|notice|menu|nav\w*|navigation|sidebar|footer|header|masthead|replies|related|share|sharing|social|widget)(?![\w-]))""".replace("\n", ""), re.I)
#: No tag counts against the article as much as half a word: an item of one word outweighs its own tags.
MOST_WEIGHT = 0.45


class Tag(NamedTuple):
    """A tag or other markup: where it begins and ends, if it closes, its name (empty if it is no tag) and attributes."""

    begin: int
    end: int
    closes: bool
    name: str
    attributes: str


def tags_of(page: str) -> Iterator[Tag]:
    """The markup of a page in one pass, read as leniently as browsers do.

    Quotes count only where a value begins, and only if they close. An element whose
    content is no text is one piece of markup.
    """
    at, last = 0, {quote: page.rfind(quote) for quote in "\"'"}
    while (at := page.find("<", at)) >= 0:
        opening = _OPENING.match(page, at)
        if opening is None:
            at += 1
            continue
        comment, declaration, closing, name = opening.groups()
        if comment or declaration:
            end = page.find("-->" if comment else ">", opening.end())
            end = len(page) if end < 0 else end + (3 if comment else 1)
            yield Tag(at, end, False, "", "")
        else:
            end = opening.end()
            while (step := _UP_TO_VALUE.match(page, end)) and not step[1]:
                end = step.end()
                quote = page[end : end + 1]
                end = page.find(quote, end + 1) + 1 if quote in last and quote and last[quote] > end else _BARE_VALUE.match(page, end).end()
            end = step.end() if step else len(page)
            name, attributes = name.lower(), page[opening.end() : end]
            if not closing and name in _CONTENT_END:
                content_end = _CONTENT_END[name].search(page, end)
                yield Tag(at, end := content_end.end() if content_end else len(page), False, "", "")
            else:
                yield Tag(at, end, bool(closing), name, attributes)
        at = end


def learn_tag_weights(pages: DataFrame, html: str = "html", known_tags: int = 500) -> dict[str, float]:
    """How much each tag speaks against the article, from all pages that mark exactly one.

    The weight of a tag is the log odds of finding it outside rather than inside an
    ``<article>``, at least a little and never as much as half a word. Without such pages
    no tag has a weight. The ``known_tags`` most frequent names are told apart.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, bool], int] = {}
        for batch in batches:
            for page in batch.column("html").to_pylist():
                inside, marked = False, []
                for tag in tags_of(page or ""):
                    if tag.name == "article":
                        inside = not tag.closes
                    if tag.name:
                        marked.append((tag.name, inside or tag.name == "article"))
                if sum(name == "article" for name, _ in marked) == 2:
                    for key in marked:
                        counts[key] = counts.get(key, 0) + 1
        yield pa.record_batch({"tag": pa.array([t for t, _ in counts], pa.string()), "inside": pa.array([i for _, i in counts], pa.bool_()), "n": pa.array(counts.values(), pa.int64())})

    rows = (pages.select(F.col(html).alias("html")).mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag")
            .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")).orderBy(F.desc("n"), "tag").limit(known_tags).collect())
    return {r.tag: min(MOST_WEIGHT, max(0.01, log((r.n - r.inside + 0.5) / (r.inside + 0.5)))) for r in rows}


def extract_text(pages: DataFrame, weights: dict[str, float], html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Per row of ``pages``: the columns ``keep`` and ``text``, the main text of the page.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by a line break. Menus, headers, footers, sidebars, notices,
    adverts, forms, comments of readers, scripts and styles are left out. A null or
    empty page, or one without words, gives an empty text. Repeated rows stay.
    """
    source = pages.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), F.col(html).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column("html").to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*keep, "text"])

    kinds = ", ".join(f"`{c}` {t}" for c, (_, t) in zip(keep, source.dtypes))
    return source.mapInArrow(extract, f"{kinds}, text string")


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the stretch with the greatest sum of scores."""
    scored = _scored(page, weights)
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, (_, score) in enumerate(scored):
        total += score
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, best_range = total, (start, i + 1)
    blocks, block = [], []
    for text, _ in scored[slice(*best_range)]:
        if text is None:
            blocks.append(block)
            block = []
        else:
            block.append(text)
    lines = (" ".join(unescape("".join(b)).split()) for b in (*blocks, block))
    return "\n".join(line for line in lines if line)


def _scored(page: str, weights: dict[str, float]) -> list[tuple[str | None, float]]:
    """Text runs with the number of their words, and tags (None where they end a block) with their weight against."""
    out: list[tuple[str | None, float]] = []
    # Names of the open elements; where those that may surround the article begin in ``out``, else -1.
    names: list[str] = []
    begins: list[int] = []
    surrounding: list[tuple[int, int]] = []
    # Up to each place in ``out``: words outside links and frames, those of them in a marked article, and what words say for a surrounding element.
    prose, marked, worth = [0], [0], [0]
    at, article = 0, 0
    open_names: Counter[str] = Counter()
    quiet = heading = 0

    def add(text: str | None, score: float, words: int = 0) -> None:
        out.append((text, score))
        words_here = words if not quiet else 0
        prose.append(prose[-1] + words_here)
        marked.append(marked[-1] + (words_here if article > 0 else 0))
        worth.append(worth[-1] + (words if heading else -words))

    def close(group: frozenset[str], bounds: frozenset[str]) -> None:
        nonlocal quiet, heading
        if not any(open_names[name] for name in group):
            return
        for i in range(len(names) - 1, -1, -1):
            if names[i] in group:
                surrounding.extend((begin, len(out)) for begin in begins[i:] if begin >= 0)
                open_names.subtract(names[i:])
                quiet -= sum(name in _NO_PROSE for name in names[i:])
                heading -= sum(name in HEADINGS for name in names[i:])
                del names[i:], begins[i:]
                return
            if names[i] in bounds:
                return

    for begin, end, closes, name, attributes in tags_of(page):
        text = page[at:begin]
        at = end
        if text:
            words = len(text.split())
            add(text, float(words), words)
        if not name:
            continue
        article += (not closes) - closes if name == "article" else 0
        if closes:
            close(frozenset([name]), frozenset() if name in BLOCKS else BLOCKS)
        elif name in BLOCKS:
            close(*_PARAGRAPH)
            if name in _SIBLINGS:
                close(*_SIBLINGS[name])
        add(None if name in BLOCKS else " " if name == "br" else "", -weights.get(name, 0.01))
        if not closes and name not in VOID:
            aside = name in ASIDES or (name == "header" and article <= 0) or (
                name not in ("html", "body", "article", "main") and name not in HEADINGS and _SURROUNDING.search(attributes))
            names.append(name)
            open_names[name] += 1
            quiet += name in _NO_PROSE
            heading += name in HEADINGS
            begins.append(len(out) if aside else -1)
    if at < len(page):
        words = len(page[at:].split())
        add(page[at:], float(words), words)
    surrounding.extend((begin, len(out)) for begin in begins if begin >= 0)

    kept, end = [], 0
    held = marked if marked[-1] else prose
    for a, b in sorted(surrounding):
        if a >= end and worth[b] <= worth[a] and 2 * (held[b] - held[a]) <= held[-1]:
            kept += out[end:a]
            end = b
    return kept + out[end:]
