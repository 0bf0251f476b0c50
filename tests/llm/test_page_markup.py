"""Pages with markup as it is written in practice; all are made up for the tests."""

import time

import pytest

from tablewright.llm import extraction

#: Weights as learned where articles hold hardly any tags but paragraphs.
WEIGHTS = dict.fromkeys(["html", "body", "div", "ul", "li", "a", "nav", "footer"], extraction.MOST_WEIGHT)
LONG = "Enough words to make up an article of some length."


@pytest.mark.parametrize("page, text", [
    (f"<html><head><meta charset=utf-8><title>T</title><body><p>{LONG}</body></html>", LONG),
    (f"<p title=it's>{LONG}</p><p>It's fine.</p>", f"{LONG}\nIt's fine."),
    (f'<p class="a"">{LONG}</p>', LONG),
    (f'<p title="a > b">{LONG}</p><img alt=\'x>y\'>', LONG),
    (f"<p>{LONG}<ul><li>One<li>Two</ul>", f"{LONG}\nOne\nTwo"),
    (f"<article><p>{LONG}</p><p><a href=x>More</a> <a href=y>Less</a></p></article>", f"{LONG}\nMore Less"),
    (f"<p>{LONG} 1 < 2 and a<b>c</b></p>", f"{LONG} 1 < 2 and ac"),
    (f"<p>{LONG}</p><SCRIPT>if (a < b) '<p>no</p>'</Script ><p>End of it.</p><!-- <p>no</p> -->", f"{LONG}\nEnd of it."),
    (f"<p>{LONG}</p><p title='never closed>Still text</p>", f"{LONG}\nStill text"),
    (f"<p>{LONG}</p><p class=\"comment-free\">No remarks here.</p>", f"{LONG}\nNo remarks here."),
    (f"<p>{LONG}</p><script>never closed", LONG),
    ("<", "<"), ("<p", ""), ("<p title=", ""), ("a <1> b", "a <1> b"),
])
def test_articles_survive_odd_markup(page, text):
    assert extraction.main_text(page, WEIGHTS) == text


@pytest.mark.parametrize("piece", ["<p title=\"x>word ", "<div>word ", "<p title='x>word <b title=\"y>", "<a <", "</section>w ", "<li class='ad x'>word"])
def test_time_grows_with_the_page(piece):
    began = time.process_time()
    extraction.main_text(piece * (2_000_000 // len(piece)), WEIGHTS)
    assert time.process_time() - began < 20
