"""Tests for main-text extraction on synthetic pages with known article content."""

import html
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithspark.llm import main_text
from kithspark.llm.html_lines import LineParser
from kithspark.llm.main_text import extract_main_text, with_main_text
from kithspark.plans.small import create_small_df
from tests.helpers import as_multiset
from tests.llm.corpora import prose

_rng = random.Random(9)
BLOCKS = [
    "A <title> & more",
    *(" ".join(prose(_rng, n).split()) for n in (90, 2, 60, 1)),
]
HEADLINE = f"<h1>{html.escape(BLOCKS[0])}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE = HEADLINE + BODY
MENU = "<ul>" + "<li><a href='/x'>Somewhere else</a>" * 6 + "</ul>"
BOILERPLATE = f"<p>{prose(_rng, 200)}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<title>T</title><script>a='</p>'</script><nav>{MENU}</nav><article>{ARTICLE}</article>{BOILERPLATE}",
        f"<header>{BOILERPLATE}</header><div class='has-sidebar'>{ARTICLE}</div><aside>{BOILERPLATE}</aside>",
        f"<form><main>{ARTICLE}<form>{BOILERPLATE}</form><div id='userComments'><article>{BOILERPLATE}",
        f"<div>{MENU}</div><div><b>Hello</b></div><div>{ARTICLE}</div><div>&copy; <i>2020</i> us</div>",
        f"<table><tr><td>{MENU}<td>{ARTICLE}<div class='ad'>{BOILERPLATE}</div>{MENU}<td>Buy now</table>",
        f"<form id='page'><div>{MENU}</div><div>{ARTICLE}</div><div class='comments'>{BOILERPLATE}</div></form>",
        f"<div class='layout sidebar-left'><div class='sidebar'>{BOILERPLATE}</div><div>{ARTICLE}</div></div>",
        f"<article class='post tag-social category-ads'>{ARTICLE}</article><div>{BOILERPLATE}</div>",
        f"<main><article>{ARTICLE}</article><section><h2>Your views</h2>{BOILERPLATE}</section></main>",
        f"<article>{ARTICLE}</article><article><h3>A reader</h3>{BOILERPLATE}</article>",
        f"<main><header>{HEADLINE}</header><article>{BODY}</article></main>",
        f"<div class='post-header'>{HEADLINE}</div><div class='post-body'>{BODY}</div>",
        f"<div class='header'><h1>Site</h1><p>All the news</p></div><div>{ARTICLE}</div>",
        f"<div><h1>Site</h1></div><div>{MENU}</div><div>{ARTICLE}</div>",
        f"<div>{ARTICLE}</div><div id='comments'><h1>Comments</h1>{BOILERPLATE * 3}</div>",
        f"<h1>Site</h1><div class='content-sidebar-wrap'>{ARTICLE}</div>",
        f"<div>{ARTICLE}</div><div><h3>3 responses</h3><div>{BOILERPLATE}</div>{BOILERPLATE * 2}</div>",
        f"<main>{ARTICLE}<div><h3>3 responses</h3>{BOILERPLATE * 3}</div></main>",
        f"<div>{ARTICLE}</div><div><b>3 responses</b>{BOILERPLATE * 3}</div>",
    ],
)
def test_extracts_article_with_and_without_semantic_markup(page):
    assert extract_main_text(page) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id='page'>{}</form>",
        "<div class='layout sidebar-left'>{}</div>",
        "<article class='post comments-open'>{}</article>",
        "<div><h1>Site</h1></div><div class='content-sidebar-wrap'>{}</div>",
    ],
)
def test_extracts_article_with_h2_title_from_boilerplate_like_wrapper(wrapper):
    assert extract_main_text(
        wrapper.format(ARTICLE.replace("h1>", "h2>"))
    ) == "\n".join(BLOCKS)


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "part, text",
    [
        (
            "<section id='related-work'><h2>Related</h2><p>Some tried.</section>",
            ["Related", "Some tried."],
        ),
        ("<section id='discussion'><p>It works.</section>", ["It works."]),
        ("<h2 id='social-impact'>Social impact</h2>", ["Social impact"]),
        (
            "<p>It closed at <span class='share-price'>41.20</span> today.",
            ["It closed at 41.20 today."],
        ),
        (
            "<p><a href=x>The whole report, with its tables</a>.",
            ["The whole report, with its tables."],
        ),
        (f"<div class='share'>Share this:{MENU}</div>", []),
    ],
)
def test_ids_classes_and_links_do_not_exclude_body_text(tag, part, text):
    assert extract_main_text(f"<{tag}>{ARTICLE}{part}</{tag}>") == "\n".join(
        BLOCKS + text
    )


def test_finds_headline_far_before_article_body():
    bylines = [f"Credit {n}" for n in range(9)]
    page = "".join(f"<div>{block}</div>" for block in [HEADLINE, *bylines, MENU, BODY])
    assert extract_main_text(page) == "\n".join([BLOCKS[0], *bylines, *BLOCKS[1:]])


@pytest.mark.parametrize(
    "step, without",
    [
        ("text_to_tag_ratio", lambda line: len(line.text)),
        ("smoothed", lambda values, sigma: values),
        ("high_cluster", lambda values: values > 0),
    ],
)
def test_each_step_is_required_without_semantic_markup(monkeypatch, step, without):
    article = [BLOCKS[1], "So it ended."]
    tagged_words = "".join(f"<i>{word}</i> " for word in BLOCKS[1].split())
    page = "".join(
        f"<div>{block}</div>" for block in [MENU, *article, tagged_words, "Imprint"]
    )
    assert extract_main_text(page) == "\n".join(article)
    monkeypatch.setattr(main_text, step, without)
    assert extract_main_text(page) != "\n".join(article)


def test_ratios_smoothing_and_clustering_match_reference():
    page = (
        f"<p>{'a' * 40}</p><div><b>{'b' * 8}</b></div><p><a href=x>{'c' * 80}</a></p>"
        * 3
    )
    lines = LineParser(page).lines
    ratios = [main_text.text_to_tag_ratio(line) for line in lines]
    assert ratios == [20, 2, 1] * 3
    kernel = {offset: math.exp(-offset * offset / 2) for offset in range(-4, 5)}
    weighted_sums = [
        sum(ratio * kernel.get(j - i, 0) for j, ratio in enumerate(ratios))
        for i in range(9)
    ]
    means = [total / sum(kernel.values()) for total in weighted_sums]
    assert main_text.smoothed(np.array(ratios), 1.0) == pytest.approx(means)
    tails = (sorted(means)[i:] for i in range(9))
    expected_cluster = next(
        tail for tail in tails if tail[0] >= sum(tail) / len(tail) / 2
    )
    assert main_text.high_cluster(np.array(means)).tolist() == [
        mean in expected_cluster for mean in means
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain \n text", "plain text"),
        pytest.param(
            f"<p>a &#{'9' * 5000}; &#{'0' * 5000}98;",
            "a \ufffd b",
            id="long references",
        ),
        (
            "<p>a<b>b</b> &#233;&amp;lt;<br>c<p>d <a href=x>e</a> f",
            "ab é&lt;\nc\nd e f",
        ),
        (
            "<p>a<!-- b --><span hidden>c</span><button>d</button><style>p{}</style> e",
            "a e",
        ),
        (f"<nav>{MENU}</nav><footer>Legal</footer>", ""),
        ("<header><h1>Site</h1><p>All the news</p></header>", ""),
        (
            f"<article><h1>Only a headline</h1></article>{BOILERPLATE}",
            "Only a headline",
        ),
    ],
)
def test_handles_blocks_whitespace_and_character_references(page, text):
    assert extract_main_text(page) == text


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*"<>p x'=", "</", "a href", "nav", "![", "!--", "&#"]))
)
def test_malformed_html_yields_normalized_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_with_main_text_populates_every_row(spark):
    deeply_nested_html = "<div>" * 20_000 + "<p>word " * 20_000
    rows = [
        (1, None, "old"),
        (2, "", None),
        (3, "<p>a", "old"),
        (3, "<p>a", "old"),
        (None, deeply_nested_html, "old"),
    ]
    pages_df = create_small_df(spark, rows, "page_id bigint, html string, text string")
    expected = [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "\n".join(["word"] * 20_000)),
    ]
    assert as_multiset(with_main_text(pages_df)) == as_multiset(expected)
