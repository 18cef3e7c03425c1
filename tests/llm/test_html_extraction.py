"""Test marginals against brute-force enumeration, and article extraction on unseen layouts. Pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import property_test_settings, random_text
from tests.support import assert_same_rows, collect_tuples
from tillstar.llm.html_extraction import fit_extractor, predict_main_texts
from tillstar.llm.jobs import page_texts
from tillstar.llm.page_layouts import generate_synthetic_pages
from tillstar.llm.page_tree import parse_page
from tillstar.llm.tree_model import Tree, TreeModel

ONE = random_text(1, 70)
TWO = random_text(2, 45)
ASIDE = random_text(3, 90)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{ASIDE}</p><p>{ASIDE}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><footer>Imprint</footer>""",
    "named": f"""<div id="page" class="has-sidebar"><div class="siteHeader">Site {MENU}</div>
        <div class="cookie-banner">We use cookies. {TWO}</div><div class="post-body">{ARTICLE_HTML}</div>
        <div class="comment-list"><div class="comment-body"><p>{ASIDE}</p><p>{ASIDE}</p></div></div></div>""",
    "unnamed": f"<div><div>{MENU}</div><div><div>{ARTICLE_HTML}</div><div>{MENU}</div></div><div>Imprint</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td colspan=2>Imprint</table>",
    "interrupted": f"""<article><header><h1>Title</h1></header><p>{ONE}</p><div class="ad-slot">{ASIDE}</div>
        <p>Yes.</p><form><p>Join our list</p></form><aside>{TWO}</aside><p>{TWO}</p>
        <span class="sponsored">Buy <b>now</b></span><footer>Filed under pets</footer>
        <div class="comments"><p>{ASIDE}</p></div></article>""",
    "all in a form": f'<form id="f1"><nav>{MENU}</nav><div id="content">{ARTICLE_HTML}</div><footer>Imprint</footer></form>',
    "bare": f"<nav>{MENU}</nav>{ARTICLE_HTML}<footer>Imprint</footer>",
}


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    tree = Tree(
        [-1, 0, 0, 1, 1, 4],
        [0, 1, 1, 2, 2, 3],
        [[name, "unknown"] for name in "abcdef"],
    )
    model = TreeModel(
        dict(zip("abcdef", range(6))), rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
    )
    totals = np.zeros((6, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        edge_scores = model.couplings[states[tree.parents[1:]], states[1:]]
        totals[range(6), states] += np.exp(
            model.weights[range(6), states].sum() + edge_scores.sum()
        )
    assert model.marginals([tree, tree]) == pytest.approx(
        np.vstack([totals, totals]) / totals[0].sum()
    )


def test_extracts_articles_from_sample_corpus(spark, sample):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    expected = [
        (page_id, url, *extract_article(page))
        for page_id, url, page in collect_tuples(
            pq.read_table(sample / "pages.parquet")
        )
    ]
    assert_same_rows(page_texts(spark, sample), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_handwritten_layouts(extractor, layout):
    assert predict_main_texts([LAYOUTS[layout]], extractor) == [
        f"Title {ONE} Yes. {TWO}"
    ]


def test_most_held_out_pages_are_extracted_exactly(extractor):
    pages, expected = zip(*generate_synthetic_pages(300, seed=1))
    assert (
        np.mean(np.array(predict_main_texts(pages, extractor)) == np.array(expected))
        > 0.9
    )


def test_handles_pages_without_article_or_markup(extractor):
    pages = {
        "": "",
        "<html></html>": "",
        f"<nav>{MENU}</nav><footer>Imprint</footer>": "",
        "just  text": "just text",
    }
    assert predict_main_texts(pages, extractor) == list(pages.values())


def test_learns_site_specific_layout_from_labelled_pages(spark, extractor):
    def make_page(seed):
        return (
            f"<article><p>{random_text(seed)}</p><address>{random_text(seed + 1, 30)}</address></article>",
            random_text(seed),
        )

    labelled_df = spark.createDataFrame(
        [*map(make_page, range(0, 160, 2)), (None, "")], "html string, text string"
    )
    unseen_page, text = make_page(500)
    assert (
        predict_main_texts([unseen_page], extractor)
        != [text]
        == predict_main_texts([unseen_page], fit_extractor(labelled_df))
    )


@pytest.mark.parametrize(
    ("page", "runs"),
    [
        ("<p>un<b>broken</b>\n word<br>next<p>last", ["unbroken word next", "last"]),
        ("&lt;i&gt; &amp;amp; &#233;&nbsp;&x", ["<i> &amp; é &x"]),
        (
            '<title>a<b</title><SCRIPT>s="</p>"</SCRIPT ><style>p{}</style><!-- <p>no --><![if x]>1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a>b">kept<span hidden>no</span><svg/><svg><text>no</text></svg>!</div>',
            ["kept!"],
        ),
        (
            '<div style="DISPLAY: none"><div>no</div>no</div>yes<select><option>no</select><script>no',
            ["yes"],
        ),
        pytest.param(
            "<div>" * 20_000 + "deep&#" + "9" * 5_000,
            ["deep\ufffd"],
            id="deep and long",
        ),
    ],
)
def test_parser_extracts_visible_text(page, runs):
    assert [node.text for node in parse_page(page) if node.text] == runs


@property_test_settings
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& a",
                "<p>",
                "</p>",
                "<li",
                "<!--",
                "<![",
                "hidden",
                "<script>",
                "</body>",
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_text(extractor, fragments):
    [text] = predict_main_texts(["".join(fragments)], extractor)
    assert text == " ".join(text.split())
