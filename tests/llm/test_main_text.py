"""Tests for tree CRF inference against brute force, and main text extraction on held-out pages."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbline.llm.dom import parse_pages
from ebbline.llm.jobs import main_texts
from ebbline.llm.main_text import fit_content_model, extract_main_blocks
from ebbline.llm.page_layouts import generate_synthetic_pages
from ebbline.llm.tree_crf import TreeCrf, Trees
from tests.llm.corpus import read_sample_rows
from tests.support import assert_same_rows

# Page templates. "K" is an article word and "j" a boilerplate word; "KK" and "jj" expand to many.
PAGES = {
    "blog": """<header><h1><a href=/>j</a></h1><p>j j j</p></header><nav><a>j</a> <a>j</a></nav>
        <main><article><header><h1>K K</h1><p class="byline">j j</p></header><p>KK<p>K.<h2>K</h2>
        <ul><li>K K<li>K</ul><div class="ad-slot">jj</div><p>KK <a>K K</a> K</p>
        <footer><a>j</a></footer></article><section id="comments"><article><p>jj jj</p></article>
        <article><p>jj jj</p></article></section></main><aside><p>jj</p></aside>
        <footer>j</footer>""",
    "named boxes": """<div id="cookieBar"><p>jj</p><button>j</button></div><div class="top-menu">
        <a>j</a><a>j</a></div><div class="wrap with-sidebar"><div class="post"><h1>K</h1>
        <div class="entry-content"><p>KK</p><blockquote>K K</blockquote><p>KK</p></div>
        <div class="share-links"><a>j</a></div></div><div class="sidebar"><p>jj</p></div></div>
        <div class="comment-list"><div><p>jj jj jj</p></div></div><div id="footer">jj</div>""",
    "nameless boxes": """<div class="x1"><ul><li><a>j</a><li><a>j j</a><li><a>j</a></ul></div>
        <div class="x2"><div class="x3"><h1>K K</h1><p>KK</p><p>K</p><p>KK</p></div>
        <div class="x4"><h3>j</h3><ul><li><a>j j j</a><li><a>j j</a></ul></div></div>
        <div class="x5">j j j j</div>""",
    "table": """<table><tr><td colspan=2><a>j</a> | <a>j</a><tr><td><a>j</a><br><a>j</a>
        <td><h2>K K</h2>KK<br><br>KK<p>KK</table><center><small>j j j</small></center>""",
    "one big form": """<form id="aspnetForm"><div id="nav"><a>j</a></div><div id="content">
        <h1>K</h1><p>KK</p><p>KK</p></div><div id="footer">j j</div></form>""",
    "short story, long thread": """<nav><a>j</a></nav><article><h1>K</h1><p>K K.</p></article>
        <div class="comments"><p>jj jj</p><p>jj jj</p><p>jj</p></div><footer>jj</footer>""",
    "nameless thread": """<div><a>j</a> <a>j</a></div><div><h1>K K</h1><p>KK</p><p>K K</p></div>
        <div><h3>j</h3><div><b><a>j</a></b><p>jj</p></div>
        <div><b><a>j</a></b><p>jj</p></div></div>""",
    "furniture inside": """<article><h1>K</h1><p>KK</p><aside>jj</aside>
        <form><label>j</label></form>
        <p hidden>jj</p><table><tr><td>K<td>K</table><pre>K\n  K</pre><nav><a>j</a></nav><p>K</p>
        <div class="notice">jj</div><section class="comments"><p>jj</p></section></article>""",
    "sections": """<header><a>j</a></header><main><h1>K</h1>
        <section><h2>K</h2><p>KK KK</p></section>
        <section><h2>K</h2><p>K K</p></section><section><div><p>KK</p></div></section></main>""",
    "site name as h1": "<header><h1>j</h1></header><nav><a>j</a></nav><article><p>KK</p></article>",
    "links and headings": """<article><h1>K</h1><p>KK<p><a>K K</a>
        <h2 id="related-work" class="section-header">K</h2><p>KK</article>""",
    "styling classes": """<nav><a>j</a></nav><div class="overflow-hidden category-social"><h2>K</h2>
        <p>KK</p><p class="hidden-print md:hidden">KK</p><p class="hidden">jj</p></div>""",
    "names run together": """<div class="topnav"><a>j</a></div><div class="maincontent"><h1>K</h1>
        <p>KK</p><div class="adbox">jj</div><p>KK</p></div><div class="usercomments">jj</div>""",
    "labelled regions": """<main><h1>K</h1><p>KK</p><div aria-label="Advertisement"><p>jj</p></div>
        <p>KK</p><section aria-label="Comments"><p>jj</p></section></main>""",
    "section headers": """<article><h1>K</h1><section><header><h2>K K</h2></header><p>KK</p>
        </section><section><header><h2>K</h2></header><p>KK</p></section></article>""",
    "bare": "<h1>K</h1><p>KK</p><p>K K</p>",
    "bare with furniture": "<nav><a>j</a></nav><h1>K</h1><p>KK</p><p>K</p><footer>j j</footer>",
    "no markup": "K K K",
    "one paragraph": "<html><body><p>K</p></body></html>",
    "only furniture": "<nav><a>j</a> <a>j</a></nav><div class=ad>jj</div><footer>j j j</footer>",
}


@pytest.fixture(scope="module")
def model():
    return fit_content_model(generate_synthetic_pages())


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 1, 1, 0, 4, -1, 6])
    depths = np.array([0, 1, 2, 2, 1, 2, 0, 1])
    trees = Trees(parents, depths, rng.integers(0, 6, (8, 2)), rng.integers(0, 3, 8))
    crf = TreeCrf(rng.normal(size=6), rng.normal(size=(3, 2, 2)))
    labellings = np.array(list(product((0, 1), repeat=8)))
    edge_scores = crf.edge_weights[trees.edge_kinds, labellings[:, parents], labellings]
    weights = np.exp(
        labellings @ crf.node_weights[trees.features].sum(1)
        + edge_scores @ (parents >= 0)
    )
    marginals, _, log_partition = crf.infer(trees)
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>a<b>b</B> &amp;lt;&#233;&nbsp;\n c<br>d<p>e", ["ab &lt;é c d", "e"]),
        ('a<script>"</p><p>"</script>b<style>p{}</style><!-- <p>x -->c', ["abc"]),
        ("<a title='1>2' href=\"x>\">1 < 2 <3</a><hr>b</div>c", ["1 < 2 <3", "b", "c"]),
        (
            "<title>t</title><div>a<div/>b</div><textarea><p>x</textarea>c<!-- cut",
            ["a", "b", "c"],
        ),
        ('<svg><title/></svg><p>a<iframe src="x"/>b<script /></script>c', ["abc"]),
        ("a<iframe src=//host/>fallback</iframe>b", ["ab"]),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;&#{'0' * 5000}x",
            ["\ufffdA\ufffdx"],
            id="numbers",
        ),
    ],
)
def test_parses_html_like_a_browser(page, blocks):
    assert list(filter(None, parse_pages([page]).texts)) == blocks


@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <a> </a> <li> <td> </b> <h1> x".split())
    )
)
def test_preserves_text_with_malformed_nesting(model, parts):
    page = "".join(parts)
    assert "".join(parse_pages([page]).texts) == "x" * parts.count("x")
    assert len(extract_main_blocks([page, page], model)) == 2


def test_precision_and_recall_on_held_out_synthetic_pages(model):
    pages, labels = zip(*generate_synthetic_pages(200, seed=2))
    predictions = [set(blocks) for blocks in extract_main_blocks(pages, model)]
    true_positives = sum(
        len(blocks.intersection(expected))
        for blocks, expected in zip(predictions, labels)
    )
    assert (
        true_positives / sum(map(len, predictions)) > 0.98
        and true_positives / sum(len({*expected}) for expected in labels) > 0.98
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text_from_handwritten_pages(model, name):
    page = re.sub(r"(K|j)\1", lambda match: f"{match[1]} " * 40, PAGES[name])
    [blocks] = extract_main_blocks(
        [page.replace("K", "Keeps").replace("j", "junks")], model
    )
    assert re.findall("Keeps|junks", " ".join(blocks)) == ["Keeps"] * page.count("K")


def test_extracts_sample_articles_exactly(spark, small_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        small_dir, "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(main_texts(spark, small_dir), expected)


def test_handles_null_empty_large_and_deeply_nested_pages(spark, make_corpus):
    lines = [f"Line {i} of a very long article \U0001f600." for i in range(60_000)]
    large_page = f"<nav><a>Home</a></nav><article><h1>Long</h1><p>{'<p>'.join(lines)}"
    nested_page = "<div>" * 5_000 + "deep"
    cases = [
        (None, ""),
        ("", ""),
        (nested_page, "deep"),
        (large_page, " ".join(["Long", *lines])),
    ]
    rows = [(page_id, None, page) for page_id, (page, _) in enumerate(cases)]
    expected = [
        (page_id, None, text, len(text)) for page_id, (_, text) in enumerate(cases)
    ]
    actual_df = main_texts(spark, make_corpus(pages=[*rows, rows[2], (None, "u", "")]))
    assert_same_rows(actual_df, [*expected, expected[2], (None, "u", "", 0)])


def test_empty_input_returns_no_texts(spark, make_corpus):
    assert main_texts(spark, make_corpus(pages=[])).collect() == []
