"""Check that the extractor keeps article text and drops boilerplate. All pages here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tendermill.llm import queries
from tendermill.llm.html_examples import generate_example_pages
from tendermill.llm.html_extraction import (
    decode_tree,
    default_extractor,
    extract_main_text,
    main_texts,
    train_extractor,
)
from tendermill.llm.html_nodes import parse_pages
from tests.llm.corpora import add_conflicting_columns

FIRST_PARAGRAPH = " ".join(
    ["The harbour reopened on Monday after three weeks of repairs to its wall."] * 2
)
SECOND_PARAGRAPH = (
    "Ferries will run to the usual timetable from next week, the harbour master said."
)
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}<p>Why?</p><h2>Ferries</h2><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"Harbour reopens\n{FIRST_PARAGRAPH}\nWhy?\nFerries\n{SECOND_PARAGRAPH}"
MENU_HTML = "<ul>" + '<li><a href="/">Section</a>' * 5 + "</ul>"
COMMENT_HTML = "<p>I have lived here for forty years, and have never seen such a mess as this one.</p>"
COPYRIGHT_NOTICE = "&copy; Example Gazette. All rights reserved."

LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1><nav>{MENU_HTML}</nav></header>"
    f"<main><article>{ARTICLE_HTML}</article>"
    f"<aside>{COMMENT_HTML}</aside></main><footer>{COPYRIGHT_NOTICE}</footer>",
    "named": f"<div id=topMenu>{MENU_HTML}</div><div class='cookie-notice'>We use cookies.</div>"
    f"<div class=post>{ARTICLE_HTML}</div><div id=commentlist>{COMMENT_HTML * 9}</div>"
    f"<div class=foot>{COPYRIGHT_NOTICE}</div>",
    "unnamed": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div></div><div>{COPYRIGHT_NOTICE}</div>",
    "wrapped": f"<form><div class=has-sidebar><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article></form>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><div>{COPYRIGHT_NOTICE}</div>",
    "intruded": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>", "<div class=advert><p>Buy two anchors, get one free!</p></div><h2>"
    )
    + f"<form><p>Your address</p><input></form><section class=comments>{COMMENT_HTML * 2}</section>",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(layout):
    assert main_texts([LAYOUTS[layout]], default_extractor()) == [MAIN_TEXT]


def test_classifies_blocks_accurately_on_unseen_pages():
    pages, texts = zip(*generate_example_pages(300, seed=99))
    actual = {
        line
        for text in main_texts(pages, default_extractor())
        for line in text.split("\n")
    }
    expected = {line for text in texts for line in text.split("\n")}
    assert len(actual & expected) > 0.97 * len(actual | expected)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e&nbsp;f<p>g", ["a bc d e f", "g"]),
        ("&amp;lt; &#233;&#xE9;&eacute; &bogus; 1 < 2", ["&lt; ééé &bogus; 1 < 2"]),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>x --><STYLE>p{}</style>a",
            ["a"],
        ),
        ("<p title='1>0'>a</span></div><hr>b", ["a", "b"]),
        (
            "<p>a<span hidden><span>x</span>y</span>b<button>z</button></p>c",
            ["ab", "c"],
        ),
        (
            "<div style='display: none'><p>x</div><h2>a</h3>b<script>never closed",
            ["a", "b"],
        ),
        ("a&#" + "9" * 5000 + ";<p <<", ["a�"]),
    ],
    ids=range(7),
)
def test_parses_markup_into_plain_text_blocks(page, blocks):
    assert list(filter(None, parse_pages([page]).texts)) == blocks


def test_decode_tree_selects_highest_scoring_rooted_subtree():
    rng = np.random.default_rng(10)
    for _ in range(30):
        parents, logits = np.append(0, rng.integers(np.arange(1, 8))), rng.normal(
            size=8
        )
        masks = map(np.array, product([False, True], repeat=8))
        best_mask = max(
            (mask for mask in masks if mask[parents[mask]].all()), key=logits.dot
        )
        assert decode_tree(parents, logits) == best_mask.tolist()


def test_handles_edge_case_and_very_long_pages(spark):
    long_page = f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}{f'<p>{SECOND_PARAGRAPH}' * 20_000}</article>"
    expected = {
        None: "",
        "": "",
        "<html><body></body></html>": "",
        f"<nav>{MENU_HTML}</nav><footer>{COPYRIGHT_NOTICE}</footer>": "",
        "<div>" * 5000 + LAYOUTS["semantic"]: MAIN_TEXT,
        long_page: MAIN_TEXT + f"\n{SECOND_PARAGRAPH}" * 20_000,
    }
    rows = [(page,) for page in expected] * 2
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "html string")
    ).withColumn("text", F.lit(1))
    result_rows = extract_main_text(pages_df.coalesce(2)).collect()
    assert [row.text == expected[row.html] for row in result_rows] == [True] * len(rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extractor_learns_site_specific_layout(spark):
    rows = [
        (f"<article>Index</article><aside>Note {n}</aside>", f"Note {n}")
        for n in range(40)
    ]
    model = train_extractor(spark.createDataFrame(rows, "html string, text string"))
    assert main_texts(["<article>Index</article><aside>A note</aside>"], model) == [
        "A note"
    ]


def test_extracted_text_matches_article_element_for_all_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pages_df = queries.read_table(spark, data_dir, "pages")
    for row in queries.page_texts(spark, data_dir).join(pages_df, "page_id").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, lines)),
            len(row.text),
        )
