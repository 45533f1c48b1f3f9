"""Tests for main text extraction. The pages and reader comments in this module are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, read_column
from tests.support import index_by_key
from tillroll.llm import jobs
from tillroll.llm.main_text import (
    ContentModel,
    find_max_subarray,
    extract_main_text,
    fit_content_model,
    label_by_markup,
)

FIRST = "The river rose all night and took the old bridge."
SECOND = "By noon the ferry was running again for everyone."
PAGE = f"""<!DOCTYPE html><html><head><title>Flood</title><style>p {{}}</style></head><body class="has-sidebar">
<header><h1>The Daily Puddle</h1><nav><ul><li><a href="/">Home</a><li><a href="/a>b">News</a></ul></nav></header>
<div id="cookieNotice"><p>We use cookies to count how many people read this.</p></div>
<ARTICLE><header><h1>Flood &amp; ferry</h1></header><p>{FIRST}<script>var p = "</p>";</script>
<div class="ad"><p>Buy boots now</p></div><!-- <p>draft</p> -->
<p>{SECOND}<p>Caf&eacute;   <b>o</b>pen,\n 1 < 2<br>&#x41;&nbsp;<a href="/x">map</a></p>
<section class="comments"><article><p>First! I have a great many things to say about this.</p></article></section>
</ARTICLE><aside><p>More stories</p></aside><form><label>Mail</label></form><footer>&copy; Puddle</footer>"""


def extract(page):
    return next(ContentModel().extract([page]))


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]

    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -9, 2]) == slice(0, 1)


def test_extracts_only_article_text():
    assert extract(PAGE).split("\n\n") == [
        "Flood & ferry",
        FIRST,
        SECOND,
        "Café open, 1 < 2 A map",
    ]


def test_extracts_from_table_layout_without_semantic_markup():
    links = "".join(f'<a href="/{i}">Section {i}</a><br>' for i in range(9))
    page = f"<table><tr><td>{links}</td><td>{FIRST}<br> <br>{SECOND}</td></tr><tr><td>Imprint</td></tr></table>"

    assert extract(page) == f"{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="page has-sidebar">',
        '<div class="content-sidebar-wrap">',
        '<article class="post tag-social comments-open">',
        '<form><div role="main">',
        '<title>Flood</title><form id="page"><nav>Home</nav>',
        "<nav><main>",
        '<body hidden><div class="not hidden here">',
    ],
)
def test_page_wrapper_is_not_treated_as_boilerplate(wrapper):
    assert extract(f"{wrapper}<p>{FIRST}</p><p>{SECOND}") == f"{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    "inset",
    [
        "<aside><ul>" + '<li><a href="/">Other news</a></li>' * 20 + "</ul></aside>",
        '<div class="ad"><div><a href="/"><img src="boots.png"></a></div><div>Buy boots</div></div>',
        "<form><p>Tell us what you think of this story</p></form>",
        "<div hidden><p>Shown only after a click</p></div>",
        '<p style="color: red; display: none">Never shown</p>',
        '<div class="reply"><p>I was there and it was not so bad</p></div>',
    ],
    ids=["aside", "advert", "form", "hidden", "not displayed", "reply"],
)
def test_skips_embedded_boilerplate_without_truncating_article(inset):
    assert (
        extract(f"<article><p>{FIRST}</p>{inset}<p>{SECOND}</p></article>")
        == f"{FIRST}\n\n{SECOND}"
    )


def test_keeps_short_trailing_list_items_and_table_cells():
    trailing_html = (
        "<ul><li>boots<li>rope</ul><table><tr><td>7</td><td>9</td></tr></table>"
    )
    page = f"<article><p>{FIRST}</p>{trailing_html}</article><div>Imprint</div>"

    assert extract(page).split("\n\n") == [FIRST, "boots", "rope", "7", "9"]


def test_keeps_short_title_separated_by_layout_tags():
    assert (
        extract(f"<div><h1>Flood</h1></div><div><div>{FIRST}</div></div>")
        == f"Flood\n\n{FIRST}"
    )


def test_fitted_model_generalizes_to_unlabelled_pages(spark):
    boilerplate = '<div class="xq"><p>Read our other fine papers and tell all your friends about them today</p></div>'
    train_df = create_df(
        spark,
        "pages",
        [
            (n, None, f"🙂{boilerplate}<article><p>{FIRST}</p></article>")
            for n in range(50)
        ],
    )
    unlabelled_page = f"{boilerplate}<p>{FIRST}</p><p>{SECOND}</p>"

    model = fit_content_model(label_by_markup(train_df))

    assert "fine papers" in extract(unlabelled_page)
    assert list(model.extract([unlabelled_page])) == [f"{FIRST}\n\n{SECOND}"]


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<div>",
        "</i><b>",
        "<script>",
        "&#1",
        "1",
        "<p><b>",
        "<form>",
    ],
)
def test_parses_adversarial_markup_in_linear_time(unit):
    start_time = time.process_time()

    extract("&#" + unit * 50_000)

    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None, None),
        (1, "u", ""),
        (2, "u", "<nav>menu</nav>"),
        (None, "u", "bare"),
        (None, "u", "bare"),
    ]
    pages = create_df(spark, "pages", rows).selectExpr(
        "*", "'extra' AS text", "'extra' AS article_end"
    )

    extracted_df = extract_main_text(pages, fit_content_model(label_by_markup(pages)))

    assert [row.text for row in extracted_df.collect()] == ["", "", "", "bare", "bare"]


def test_job_returns_text_blocks_of_each_article(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    rows = index_by_key(jobs.page_main_texts(spark, sample_dir), "page_id")

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_column(sample_dir, "pages", "html").items()
    }
    assert {page_id: row["text"] for page_id, row in rows.items()} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows.values())
