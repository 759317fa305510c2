"""Main text of web pages, with an exact check of the message passing. All pages are made up."""

import itertools

import numpy as np
import pytest

from pubflow.llm import main_text
from pubflow.llm.dom import read_page
from pubflow.llm.main_text import Forest, general_model, marginals
from pubflow.llm.page_examples import labelled_pages

ARTICLE = "<h1>A &amp; B</h1><p>First\n  one, with <b>bold</b> and <a href='x>y'>a link</a>.<br>Next<p>Second &eacute;.</p><p>No.</p>"


def test_marginals_equal_sums_over_all_states():
    rng = np.random.default_rng(1)
    pages = [read_page("<div>a<p>b</p></div><ul><li>c</ul>"), read_page(""), read_page("<p>x</p>y")]
    columns = {name: k for k, name in enumerate(sorted({f for p in pages for own in main_text.features(p) for f in own}))}
    forest, weights, ties = Forest.of(pages, columns), rng.normal(size=len(columns)), rng.normal(size=(2, 2))
    found, pairs = marginals(forest, weights, ties)
    n = len(forest.parents)
    own = np.bincount(forest.nodes, weights[forest.columns], n)
    total, likely, both = 0.0, np.zeros(n), np.zeros((n, 2, 2))
    for states in itertools.product((0, 1), repeat=n):
        s = np.array(states)
        held = forest.parents >= 0
        p = np.exp(own @ s + ties[s[forest.parents[held]], s[held]].sum())
        total += p
        likely += p * s
        both[np.flatnonzero(held), s[forest.parents[held]], s[held]] += p
    assert np.allclose(found, likely / total) and np.allclose(pairs, both / total)


def test_held_out_pages():
    right = missed = wrong = 0
    for html, own in labelled_pages(150, seed=77):
        found = [t for t in general_model().main_texts([html])[0].split("\n\n") if t]
        runs = [t for t in read_page(html).texts if t in own]
        right += len([t for t in runs if t in found])
        missed += len([t for t in runs if t not in found])
        wrong += len([t for t in found if t not in own])
    assert missed < 0.03 * right and wrong < 0.03 * right


@pytest.mark.parametrize("page", [
    "<!DOCTYPE html><head><title>t</title><script>var t='</p><p>no</p>';</script></head><nav><ul><li><a href=/>Home</a></ul></nav>"
    "<article>{}</article><footer>&copy; us</footer>",
    "<BODY><div id=sidebar><p>About this site, in a long line of text.</p></div><DIV CLASS='post-content'>{}</DIV><section id=comments><p>I agree!</p></section>",
    "<div class=cookie-notice>We use cookies, as all sites do.</div><main>{}<form><label>Mail</label><input></form></main",
])
def test_page_layouts(page):
    want = "A & B\n\nFirst one, with bold and a link. Next\n\nSecond é.\n\nNo."
    assert general_model().main_texts([page.format(ARTICLE)]) == [want]


def test_odd_pages(spark):
    long_text = "word " * 200_000
    pages = [
        (1, None, "x"), (2, "", None), (3, "<div" * 50_000, None), (4, "<div>" * 3_000 + "deep", None), (5, "</p></div>&#0;&nosuch;<", None),
        (6, f"<article><p>{long_text}</p></article>", None), (6, f"<article><p>{long_text}</p></article>", None), (7, "<!-- never closed <p>x</p>", None),
    ]
    schema = "page_id long, html string, text string"
    rows = main_text.extract(spark.createDataFrame(pages, schema)).collect()
    assert [r["page_id"] for r in rows] == [1, 2, 3, 4, 5, 6, 6, 7] and all(r["text"] is not None for r in rows)
    assert [r["text"] for r in rows[:2]] == ["", ""] and rows[5]["text"] == rows[6]["text"] == long_text.strip()
    assert main_text.extract(spark.createDataFrame([], schema)).count() == 0
