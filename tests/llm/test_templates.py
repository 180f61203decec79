"""Tests for main-text extraction and site template removal. All pages are synthetic."""

import re
from html import unescape

import pytest

from cellarscope.llm.markup import ParsedPage
from cellarscope.llm.queries import page_texts
from cellarscope.llm.templates import extract_main_text, main_text
from cellarscope.operators import joins
from tests.llm.support import (
    assert_extra_columns_pass_through,
    to_multiset,
    generate_prose,
)

PAGE_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_TEXT = "Opening hours: nine to five"


def make_paragraph(seed: int) -> str:
    return " ".join(generate_prose(seed, 40).split())


def make_unmarked_page(*paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<body><div><p>{BOILERPLATE_TEXT}</div><div>{body}<p>Tell a friend</p></div><div>Imprint</div>"


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a \n\t b<b>c</b><P> </p>d<br/>e", "a bc\nd\ne"),
        ("&amp; &#x41;&eacute; &lt;p&gt;", "& Aé <p>"),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><style>s</style>1 < 2",
            "1 < 2",
        ),
        (
            "<p title='a>b'>x<img alt=\"it's\">y<button>no</button><svg/>z<script>never",
            "xyz",
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>s</aside><form>f</form><footer>f",
            "x",
        ),
        (
            '<div class="cookie-bar">c</div><div class="lead">x</div><div id="readerComments">c',
            "x",
        ),
        ('<p>a<span class="ad">buy</span>b<p hidden>c<p style="display: none">d', "ab"),
        (
            "<ul><li><a href=/>Home</a><li><a>Shop</a></ul><p>See <a>this</a> one.",
            "See this one.",
        ),
        (
            "<p>o<article><header><h1>T</h1>by A</header><p><a>x</a><footer>f</article>",
            "T\nx",
        ),
        (
            "<aside><article>a long teaser</article></aside><main>o<article>x</article></main>",
            "x",
        ),
        (
            '<form><div class="sidebar-wrap"><h1>T</h1><p>text</p><nav>n</nav></form>',
            "T\ntext",
        ),
        ('<article class="comments-open"><h1>T</h1></article><p>a longer remark', "T"),
        (
            "<div><div><h1>T</h1></div><p>the story</div><div><p>remark</div>",
            "T\nthe story",
        ),
        ("&#" + "9" * 5000 + ";&#xD800;", "\N{REPLACEMENT CHARACTER}" * 2),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></span>d", "a\nb\nc\nd"),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep"),
    ],
    ids=range(16),
)
def test_extracts_main_text_from_markup(html, text):
    assert main_text(ParsedPage(html)) == (text, 0)


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_removes_recurring_subtrees_only_within_same_host(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    articles = [
        [make_paragraph(n), *["A much quoted line."] * (n % 3 == 0)] for n in range(30)
    ]
    articles += [[make_paragraph(99)]] * 100
    pages = [
        (n, f"http://Big.test/{n}", make_unmarked_page(*paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    expected = [(n, "\n".join(paragraphs), 3) for n, paragraphs in enumerate(articles)]
    for page_id, url in enumerate(["http://small.test/", *[None] * 10], start=500):
        pages.append((page_id, url, make_unmarked_page(make_paragraph(page_id))))
        expected.append(
            (
                page_id,
                f"{BOILERPLATE_TEXT}\n{make_paragraph(page_id)}\nTell a friend\nImprint",
                0,
            )
        )
    extracted_df = extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA))
    assert to_multiset(
        extracted_df.select("page_id", "text", "n_template")
    ) == to_multiset(expected)


def test_handles_edge_cases_empty_input_and_extra_columns(spark):
    url = "http://a.test/"
    long_text = "word " * 200_000
    pages = [
        (1, url, None),
        (None, url, ""),
        (2, "?", "x"),
        (2, "?", "x"),
        (3, url, f"<p>{long_text}"),
    ]
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA)
    expected = [(1, ""), (None, ""), (2, "x"), (2, "x"), (3, long_text.strip())]
    assert to_multiset(
        extract_main_text(pages_df).select("page_id", "text")
    ) == to_multiset(expected)
    assert extract_main_text(pages_df.limit(0)).count() == 0
    assert_extra_columns_pass_through(
        extract_main_text, pages_df, "host", "layout", "n_total", "main"
    )


def test_query_extracts_exact_article_text(spark, corpus, corpus_dir):
    expected = []
    for page_id, url, html in corpus("pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = [
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_texts(spark, corpus_dir).drop("n_template")) == to_multiset(
        expected
    )
