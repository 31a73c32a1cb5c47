"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.texts import prose, query_corpus, with_conflicting_columns
from tillflow.llm import queries
from tillflow.llm.html_lines import extract_visible_lines
from tillflow.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
    extract_page_text,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_unmarked_page(section: str, seed: int) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    return (
        f"<div><div>Welcome to our {section} pages</div><p>We bake since 1901.</p></div>"
        f"<div><p>{prose(seed, 20)}</p><p>* * *</p><p>{prose(seed + 1000, 20)}</p></div>"
        f"<div><p>Write to the {section} desk for anything that you miss here.</p></div>"
    )


def extract_without_neighbours(markup: str) -> str:
    return extract_page_text(extract_visible_lines(markup), [])[0]


def test_removes_section_boilerplate_without_semantic_markup(spark):
    sections = ["news", "recipes", "shop"]
    pages = [
        (
            n,
            f"https://Bakery.test/{sections[n % 3]}/{n}",
            make_unmarked_page(sections[n % 3], n),
        )
        for n in range(90)
    ]
    texts_df = extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA)).select(
        "page_id", "text"
    )
    assert_rows(
        texts_df,
        [(n, f"{prose(n, 20)} * * * {prose(n + 1000, 20)}") for n in range(90)],
    )


def test_boilerplate_detection_ignores_other_hosts_and_duplicate_pages(spark):
    urls = [
        "http://a.test/1",
        "http://a.test/1?again",
        "http://b.test/1",
        None,
        "no scheme",
    ]
    pages = [
        (n, url, make_unmarked_page("news", max(n, 1))) for n, url in enumerate(urls)
    ]
    texts_df = extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA)).select(
        "page_id", "text"
    )
    assert_rows(
        texts_df, [(n, extract_without_neighbours(markup)) for n, _, markup in pages]
    )


def test_keeps_shared_article_paragraphs_and_removes_buttons():
    page, neighbour = (
        extract_visible_lines(
            f"<article><p>Same start.</p><p>{unique_text}</p><div>Print this</div></article>"
        )
        for unique_text in ("One.", "Two.")
    )
    assert extract_page_text(page, [neighbour]) == ("Same start. One.", 1)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp; b&nbsp;&#233;&#x41; &amp;lt;</p>", "a & b éA &lt;"),
        ("<p>un<b>broken</b>\n\t word<br>next<p>open", "unbroken word next open"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->kept',
            "kept",
        ),
        ("<nav>n</nav><header>h</header><p>kept</p><aside>a</aside><footer>f", "kept"),
        (
            '<div class="cookie-notice">c</div><p>kept<div id="comments"><p>c</div>',
            "kept",
        ),
        (
            "<p>outside</p><article><header><h1>Title</h1></header><form>f</form>body",
            "Title body",
        ),
        (
            '<article>kept</article><div class="comments"><article>c</article></div>',
            "kept",
        ),
        ('<div class="with-sidebar"><article><p>kept</p></article></div>', "kept"),
        ('<p>a</p><div class="post"><div class="post-header">b</div>c</div>', "b c"),
        ("<form><div><p>kept</p></div></form>", ""),
        (
            '<ul><li><a href="/">Home</a><li><a>About</a></ul><p>see <a>this</a>',
            "see this",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></p>d", "a b c d"),
        ("<![bogus[ x ]]><p>kept</p><a href='cut", "kept"),
        ("<div>" * 5_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_text_from_markup(markup, text):
    assert extract_without_neighbours(markup) == text


def test_handles_edge_case_rows(spark):
    long_pages = [
        "".join(f"<p>{n}</p><p>{n}{suffix}</p>" for n in range(20_000))
        for suffix in "ab"
    ]
    pages = [
        (1, "http://a/1", None),
        (2, "http://a/2", ""),
        (None, None, "x"),
        (None, None, "y"),
    ]
    pages += [(2**62 + 1, "http://a/3", "<p>twice")] * 2
    pages += [(4, "http://b/1", long_pages[0]), (5, "http://b/2", long_pages[1])]
    texts_df = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (None, "y"),
        (4, "19999a"),
        (5, "19999b"),
    ]
    assert_rows(
        texts_df.selectExpr("page_id", "right(text, 6)"),
        expected + [(2**62 + 1, "twice")] * 2,
    )
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, samples):
    def extract_article(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = query_corpus(samples / "sf0.1", "FROM pages")
    expected = [
        (page_id, url, text := extract_article(markup), len(text))
        for page_id, url, markup in pages
    ]
    assert_rows(
        queries.page_texts(spark, samples / "sf0.1").drop("template_lines"), expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abcde", max_size=90), st.text("bcdef", max_size=90))
def test_alignment_is_a_longest_common_subsequence(first, second):
    lengths = [0] * (len(second) + 1)
    for line in first:
        prev_row = lengths[:]
        for i, other in enumerate(second):
            lengths[i + 1] = (
                prev_row[i] + 1 if line == other else max(lengths[i], prev_row[i + 1])
            )
    lcs_indices = sorted(longest_common_subsequence(first, second))
    remaining = iter(second)
    assert len(lcs_indices) == lengths[-1] and all(
        first[i] in remaining for i in lcs_indices
    )
