"""Tests for boilerplate removal and main text extraction. All pages and hosts are synthetic."""

from __future__ import annotations

import random
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs
from halfstar.llm.page_outline import parse_outline
from halfstar.llm.site_templates import extract_main_text
from halfstar.operators.frames import create_small_df
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import sort_rows, generate_text, read_rows

DISCLAIMER = "Opinions here are those of their authors, who were not paid for them by anyone at all."
STANDALONE_PAGE_CASES = {
    None: "",
    "plain  text\n&amp; more ": "plain text & more",
    "<P>a<B>b</b> c<br>d<p>e</div>f": "ab c\nd\ne\nf",
    "<title>t</title><script>x='</p>'</script ><style>p{}</style><!-- <p>c --><p>a < b": "a < b",
    '<p title="a > b">&#x41;&#66;&eacute;&lt;i&gt;&bogus;&#'
    + "9" * 5000
    + ";": "ABé<i>&bogus;�",
    "<header>Site</header><article><header><h1>T</h1></header>x<footer>By</footer>": "T\nx",
    '<nav>n</nav><div class="top-ad">a</div><article></article><aside>s</aside><form>f</form>': "",
    '<main><p>x</p><div id="readerComments"><article>Nice!</article></div></main>y': "x",
    '<form><nav>n</nav><div class="has-sidebar"><h1>T</h1><p>Text</div></form>': "T\nText",
    '<div>Hi</div><h1>T</h1><div class="post"><p>x<button>Like</button>y</div>': "T\nxy",
    "<ul><li><a>Home</a><li><a>News</a></ul><p>Read <a>it</a>.<p><a>Source</a><p>End": (
        "Read it.\nSource\nEnd"
    ),
    "<table><tr><td>a<td>b<tr><td hidden>c<td>d<svg><text>e</text></svg></table>": "a\nb\nd",
    "<div>" * 20_000 + "deep" + "<p" * 50_000: "deep",
}


def extract_page_texts(spark, pages, **options):
    """Return the main text of each ``(host, html)`` pair, in input order."""
    rows = [
        (n, host and f"https://{host}/{n}", html)
        for n, (host, html) in enumerate(pages)
    ]
    pages_df = create_small_df(spark, rows, "page_id long, url string, html string")
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, **options), "page_id", "text"
        )
    ]


def make_non_semantic_page(paragraphs, page_number):
    """Build a page with no semantic markup and one of three adverts."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    header = f'<div><div class="x{page_number}">Welcome</div><div>Buy thing {page_number % 3}</div></div>'
    return f"{header}<div>{body}<p>{DISCLAIMER}</p></div><p>{DISCLAIMER * 9}</p>"


def generate_articles(count, seed=1):
    rng = random.Random(seed)
    return [
        [" ".join(generate_text(rng, 30).split()) for _ in range(3)]
        for _ in range(count)
    ]


def test_extracts_article_blocks_from_every_page(setting):
    expected = []
    for page_id, url, html in read_rows(setting[1], "pages", "page_id", "url", "html"):
        article = (html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result_df = jobs.page_texts(*setting)
    assert collect_sorted_rows(
        result_df, "page_id", "url", "text", "n_chars"
    ) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("session, broadcast", [("spark", 1000), ("awkward_spark", 0)])
def test_removes_template_by_frequency_but_keeps_duplicate_pages_and_common_phrases(
    request, session, broadcast
):
    articles = generate_articles(12)
    articles = [
        [*article, "Thanks for reading."] if n < 4 else article
        for n, article in enumerate(articles)
    ]
    pages = [
        ("Big.test", make_non_semantic_page(article, n))
        for n, article in enumerate(articles)
    ]
    pages += [("big.test", pages[5][1])] * 40 + [
        ("other.test", pages[6][1]),
        (None, pages[6][1]),
    ]
    spark = request.getfixturevalue(session)
    *cleaned_texts, other_host_text, null_host_text = extract_page_texts(
        spark, pages, broadcast_subtrees=broadcast
    )
    assert cleaned_texts == [
        "\n".join(article) for article in articles + [articles[5]] * 40
    ]
    assert DISCLAIMER in other_host_text and null_host_text == other_host_text


def test_removes_sitewide_notice_from_articles_but_keeps_revisions(spark):
    def make_page(paragraphs, suffix=""):
        return (
            "<article>"
            + "".join(f"<p>{text}" for text in paragraphs)
            + "</article>"
            + suffix
        )

    articles = generate_articles(6)
    teaser = "<article>Read this next</article>"
    revisions = [[*articles[0], f"Revision {n}"] for n in range(6)]
    pages = [
        ("news.test", make_page([*article, DISCLAIMER], teaser)) for article in articles
    ]
    pages += [("wiki.test", make_page(revision)) for revision in revisions]
    assert extract_page_texts(spark, pages) == [
        "\n".join(article) for article in articles + revisions
    ]


def test_single_page_hosts_use_markup_heuristics(spark):
    actual = extract_page_texts(
        spark, [(f"{n}.test", html) for n, html in enumerate(STANDALONE_PAGE_CASES)]
    )
    assert actual == list(STANDALONE_PAGE_CASES.values())


def test_counts_removed_text_and_preserves_other_columns(spark):
    rows = [
        ("http://a.test/", f"<div>Same</div><p>Page {n}", "old", 1, 2) for n in range(3)
    ]
    pages_df = create_small_df(
        spark, rows, "url string, html string, text string, row int, site int"
    )
    actual = collect_sorted_rows(extract_main_text(pages_df).drop("url"))
    assert actual == [(f"Page {n}", 1, 2, 4) for n in range(3)]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' a&#;-!", *"<p <div </div <li <a <svg <script".split()]
        )
    )
)
def test_arbitrary_markup_parses_to_normalized_blocks_under_one_root(fragments):
    outline = parse_outline("".join(fragments))
    assert all(block and block == " ".join(block.split()) for block in outline.blocks)
    spans = [(element.first, element.end) for element in outline.elements[-1:]]
    assert spans == [(0, len(outline.blocks))] * bool(outline.blocks)
