from __future__ import annotations

import html
import itertools
import random
import re

import numpy as np
import pytest

from tapehouse.llm.boosting import fit_boosted_trees
from tapehouse.llm.dom import DomForest
from tapehouse.llm.extraction import (
    SYNTHETIC_LAYOUT_COUNT,
    decode,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from tapehouse.llm.layouts import MAIN_LETTER, OTHER_LETTER, draw_layout
from tapehouse.llm.queries import html_main_text
from tests.llm.corpora import sort_rows, with_conflicting_columns, words

PAGES_SCHEMA = "page_id long, url string, html string"
ONE, TWO, THREE, CHATTER = (
    " ".join(words(random.Random(seed), 70)) for seed in range(4)
)
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "News", "Sport", "About us")
)
MENU = f"<nav><ul>{NAV_LINKS}</ul></nav>"
FOOTER = "<footer>All rights reserved</footer>"
STORY = f"<h1>A title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
STORY_TEXT = f"A title\n{ONE}\n{TWO}\n{THREE}"

# Synthetic (HTML, expected main text) pairs for designs that the built-in layouts do not explicitly cover.
PAGE_TEMPLATES = {
    "semantic": (
        f"""<!DOCTYPE html><HTML><head><title>Site</title><style>p > a {{}}</style></head><body class="has-sidebar">
        <header><h1>The Daily</h1><nav><ul>{NAV_LINKS}</ul></nav></header><div id="cookieNotice">We use cookies.</div>
        <main><article><h1>Caf&eacute; &amp;amp; &#x41;&#66;</h1><p>{ONE} <a href="/x" title="a > b">li<b>nk</b></a>.
        <script>document.write("</p><p>no")</script><!-- <p>no</p> --><div class="ad-slot">Buy now</div>
        <h2>More</h2><p>  1 < 2\n\tand<br>on <span class="share">Share <span>it</span> now</span>we go</p>
        <ul><li>first<li>second</ul><p hidden>no</p><p>{TWO}</p><footer>Filed under things</footer>
        <section class="comments"><article><p>{CHATTER} {CHATTER}</p></article></section></article>
        <aside><h3>Related</h3><p>{CHATTER}</p></aside></main><footer>&copy; The Daily</footer>""",
        f"Café &amp; AB\n{ONE} link.\nMore\n1 < 2 and\non we go\nfirst\nsecond\n{TWO}",
    ),
    "classes": (
        f"""<body><form id="all"><div id="header"><h1>Blog</h1></div><div class="menu"><ul>{NAV_LINKS}</ul></div>
        <div id="content"><div class="post"><h2>A title</h2><p>{ONE}<p>Yes.<p>{TWO}</div>
        <div id="comments"><div><b>Kim</b><p>{CHATTER}</p></div><div><b>Sam</b><p>{CHATTER}</p></div></div></div>
        <div id="sidebar"><p>{CHATTER}</p></div><div id="footer">All rights reserved</div></form></body>""",
        f"A title\n{ONE}\nYes.\n{TWO}",
    ),
    "unnamed": (
        f"""<html><body><div class="x1"><ul>{NAV_LINKS}</ul></div><div class="x2"><div class="x3"><h1>A title</h1>
        <p>{ONE}</p><p>{TWO}</p><p>Short one.</p><p>{THREE}</p></div><div class="x4"><h3>Also</h3><ul>{NAV_LINKS}</ul></div>
        </div><div class="x5">Copyright somebody. <a href="/terms">Terms</a></div></body></html>""",
        f"A title\n{ONE}\n{TWO}\nShort one.\n{THREE}",
    ),
    "table": (
        f"""<body><table><tr><td><ul>{NAV_LINKS}</ul><td><h1>A title</h1><p>{ONE}<p>{TWO}<p>{THREE}
        <tr><td><a href="/c">Contact</a> | <a href="/i">Imprint</a></table></body>""",
        f"A title\n{ONE}\n{TWO}\n{THREE}",
    ),
    "misleading names": (
        f"""<body><nav><ul>{NAV_LINKS}</ul></nav><div class="sidebar-right"><main><article class="post has-comments">
        <h1>A title</h1><p>{ONE}</p><p>{TWO}</p></article></main><div><h3>Read next</h3><ul>{NAV_LINKS}</ul>
        <article><a href="/next">Another story</a><p>In a few words.</p></article></div></div><footer>Bye</footer>""",
        f"A title\n{ONE}\n{TWO}",
    ),
    "line breaks": (
        f"""<div><ul>{NAV_LINKS}</ul></div><div><h1>A title</h1>{ONE}<br><br>So.<br/>{TWO}<br>{THREE}</div>
        <div>Copyright somebody</div>""",
        f"A title\n{ONE}\nSo.\n{TWO}\n{THREE}",
    ),
    "fragment": (f"<p>{ONE}</p><p>{TWO}", f"{ONE}\n{TWO}"),
    "bare text": (ONE, ONE),
    "tiny article": ("<article><p>Hi</p></article>", "Hi"),
    "no article": (
        f"<body><nav><ul>{NAV_LINKS}</ul></nav><footer>{CHATTER}</footer></body>",
        "",
    ),
    "only a menu": (f"<nav><ul>{NAV_LINKS}</ul></nav>", ""),
}

# Synthetic wrappers whose class names and tags could get content misclassified as boilerplate, or vice versa.
CONTENT_WRAPPERS = {
    "a state in the class": '<article class="post comments-open">{story}</article>',
    "a layout": '<div class="sidebar-right"><div class="post">{story}</div><div class="sidebar">{talk}</div></div>',
    "two columns": '<div class="content-sidebar-wrap"><article>{story}</article><aside>{talk}</aside></div>',
    "a widget in the main part": '<main><div class="widget"><div class="widget-container">{story}</div></div></main>',
    "a post in a widget": '<div class="widget Blog"><div class="post-body">{story}</div></div>',
    "a form around the content": '<form><div id="content">{story}</div></form>',
    "responses": '<article>{story}<section class="responses"><h3>Two responses</h3>{talk}</section></article>',
    "fused names": '<div id="content">{story}<p class="adsbox">Buy</p><ol class="commentlist"><li>{talk}</ol></div>',
    "unnamed comments": "<main><article>{story}</article><section>"
    + "<div>{talk}</div>" * 12
    + "</section></main>",
    "embedded media": "<article><svg/><video src=clip>Your browser cannot play this.</video>{story}</article>",
}


@pytest.fixture(
    scope="module", params=["false", "true"], ids=["layouts only", "with a crawl"]
)
def model(spark, data_root, request):
    return fit_extractor(
        spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").filter(request.param)
    )


@pytest.mark.parametrize("design", PAGE_TEMPLATES)
def test_extracts_main_text_from_handwritten_pages(model, design):
    page, expected = PAGE_TEMPLATES[design]
    assert predict_main_texts(DomForest([page]), model) == [expected]


@pytest.mark.parametrize("name", CONTENT_WRAPPERS)
def test_extracts_article_from_misleading_wrappers(model, name):
    page = (
        MENU
        + CONTENT_WRAPPERS[name].format(story=STORY, talk=f"<p>{CHATTER}</p>")
        + FOOTER
    )
    assert predict_main_texts(DomForest([page]), model) == [STORY_TEXT]


def test_ignores_long_boilerplate_when_article_is_short_or_missing(model):
    sidebar, comments = (
        f'<div class="{name}"><div class="text">{STORY}</div></div>'
        for name in ("side", "comments")
    )
    bodies = [
        f"<article></article>{sidebar}",
        f"<article><p>Hi</p></article>{sidebar}",
        comments,
    ]
    assert predict_main_texts(
        DomForest(MENU + body + FOOTER for body in bodies), model
    ) == ["", "Hi", ""]


def test_preserves_anchors_links_and_highlighted_code(model):
    page = f"""{MENU}<article><h2 id="related-work">Related work</h2><p>{ONE}</p>
    <p>See <a href="/r">the long report on this</a>.</p><pre>x = 1 <span class="comment"># one</span></pre></article>"""
    assert predict_main_texts(DomForest([page]), model) == [
        f"Related work\n{ONE}\nSee the long report on this.\nx = 1 # one"
    ]


def test_held_out_layouts_are_extracted_accurately(model):
    forest = DomForest(
        map(draw_layout, range(SYNTHETIC_LAYOUT_COUNT, SYNTHETIC_LAYOUT_COUNT + 400))
    )
    extracted_text = "".join(predict_main_texts(forest, model))
    full_text = "".join(forest.texts)
    assert extracted_text.count(MAIN_LETTER) > 0.995 * full_text.count(MAIN_LETTER)
    assert extracted_text.count(OTHER_LETTER) < 0.02 * full_text.count(OTHER_LETTER)


def test_extracts_article_text_from_every_sample_page(spark, data_root):
    folder = str(data_root / "sf0.1")
    expected = []
    for page_id, url, page in spark.read.parquet(f"{folder}/pages.parquet").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected.append(
            (page_id, url, text := "\n".join(filter(None, lines)), len(text))
        )
    assert sorted(map(tuple, html_main_text(spark, folder).collect())) == sorted(
        expected
    )


def test_decode_finds_optimal_labels_without_orphan_nodes():
    forest = DomForest(["<div><p>a</p><ul><li>b</ul></div><p>c", "d"])
    candidates = np.array(
        list(itertools.product([False, True], repeat=len(forest.parents)))
    )
    feasible = candidates[(candidates <= candidates[:, forest.parents]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(forest.parents))):
        assert (
            decode(forest, log_odds) == feasible[(feasible @ log_odds).argmax()]
        ).all()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(1).random((4_000, 5), np.float32)
    labels = (features[:, 1] > 0.3) != (features[:, 3] > 0.6)
    classifier = fit_boosted_trees(
        features[:3_000], labels[:3_000], trees=10, depth=3, rate=0.5
    )
    assert np.mean((classifier.log_odds(features[3_000:]) > 0) == labels[3_000:]) > 0.97


def test_handles_malformed_and_edge_case_pages(spark):
    # These pages are intentionally malformed.
    cases = [
        (None, ""),
        ("", ""),
        ("<", "<"),
        (f"<article>&#{'9' * 5_000}; &#{'0' * 5_000}65;", "\ufffd A"),
        ("<article><p>cut off <a href='", "cut off"),
        ("<article></div></b><p>stray ends<script>never closed <p>no", "stray ends"),
        ("<article>" + "<div>" * 5_000 + ONE, ONE),
        (
            "<article>" + f"<p>{ONE}" * 5_000 + "</article><footer>no",
            "\n".join([ONE] * 5_000),
        ),
        PAGE_TEMPLATES["semantic"],
        PAGE_TEMPLATES["semantic"],
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(None, None, page) for page, _ in cases], PAGES_SCHEMA)
    )
    actual = extract_main_text(pages_df, fit_extractor(pages_df)).collect()
    assert sort_rows(actual) == sort_rows(
        (None, None, text, len(text)) for _, text in cases
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        extract_main_text(spark.createDataFrame([], PAGES_SCHEMA), model).collect()
        == []
    )
