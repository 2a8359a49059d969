"""Tests for main-text extraction. All pages and sites defined here are synthetic."""

import html
import re

import pytest

from floodgauge.llm import reports
from floodgauge.llm.html_lines import FURNITURE, parse_page
from floodgauge.llm.page_diff import extract_main_text
from floodgauge.session import session_settings
from tests.builders import collect_sorted, table
from tests.llm.samples import make_prose, read_recorded_rows

PAGE_SCHEMA = (
    "page_id bigint, url string, html string, text string, host string, range int"
)


def make_unmarked_page(section, *paragraphs):
    """Build a page whose boilerplate cannot be detected from markup alone."""
    lines = [
        f"Welcome to {section}",
        "Opening hours",
        *paragraphs,
        f"All rights {section}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_page_texts(spark, pages, **options):
    extracted_df = extract_main_text(table(spark, PAGE_SCHEMA, pages), **options)
    return dict(collect_sorted(extracted_df, "page_id", "text"))


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("<p>a &amp;\n b&nbsp;&#233;<b>x</b>y<br>c<p>d", ["a & b éxy", "c", "d"]),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            "<nav>m</nav><header>h</header>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<div class="top-ad">x</div><div id="cookieNotice">y</div><div class="lead">a',
            ["a"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar">a<p class="notice">n<p>b',
            ["a", "b"],
        ),
        (
            "x<main>y<article><header><h1>T</h1>by me</header><p>a</article></main>",
            ["T", "a"],
        ),
        (
            '<article>a<section class="comments"><article>c</article></section>b',
            ["a", "b"],
        ),
        ('<div><a href="/">Home</a> | <a href="/b">Shop</a></div><p>a', ["a"]),
        (
            '<article><p>see <a href="/">this</a><span class="ad">x</span> now',
            ["see this", "now"],
        ),
        (
            '<p hidden>x</p><p style="display: none">y</p><ul><li>a<li>b</ul></div>',
            ["a", "b"],
        ),
        ("<![odd]>a &#" + "9" * 5000 + ";" + "<div>" * 5000 + "b", ["a �", "b"]),
    ],
    ids=range(11),
)
def test_parse_page_detects_boilerplate_from_markup(markup, expected):
    lines, kinds, _ = parse_page(markup)
    assert [line for line, kind in zip(lines, kinds) if kind != FURNITURE] == expected


def test_diff_removes_section_templates_without_markup_hints(spark):
    sections = ["news", "news", "news", "shop"]
    pages, expected = [], {}
    for page_id in range(60):
        section = sections[page_id % 4]
        paragraphs = [make_prose(page_id, 30), make_prose(100 + page_id, 9)]
        url = f"https://{'Big' if page_id % 5 else 'small'}.test/{section}/{page_id}?from=/x"
        pages.append((page_id, url, make_unmarked_page(section, *paragraphs)))
        expected[page_id] = " ".join(paragraphs)
    assert extract_page_texts(spark, pages, use_markup=False) == expected


def test_removes_only_aligned_occurrences_of_shared_lines(spark):
    first, second = make_prose(1), make_prose(2)
    pages = [
        (1, "http://a.test/x/1", make_unmarked_page("x", first, "Opening hours")),
        (2, "http://a.test/x/2", make_unmarked_page("x", second)),
    ]
    assert extract_page_texts(spark, pages) == {1: f"{first} Opening hours", 2: second}


def test_removes_article_widgets_but_keeps_shared_paragraphs(spark):
    def make_article(seed):
        return f"<article><p>{make_prose(seed)}<p>A saying.</p><div>Print this</div></article>"

    pages_df = table(
        spark, PAGE_SCHEMA, [(n, f"http://a.test/{n}", make_article(n)) for n in (1, 2)]
    )
    actual = collect_sorted(
        extract_main_text(pages_df), "page_id", "text", "partner_id", "shared_lines"
    )
    assert actual == [(n, f"{make_prose(n)} A saying.", 3 - n, 1) for n in (1, 2)]


def test_removes_unmarked_comments_outside_headline_container(spark):
    def make_page(n):
        article = f"<div><div><h1>Title {n}</h1></div><p>{make_prose(n)}<div>Print this</div></div>"
        return make_unmarked_page(
            "x", f"Offer {n}", article, f"A reader says {make_prose(10 + n, 20)}"
        )

    pages = [(n, f"http://a.test/{n}", make_page(n)) for n in (1, 2)]
    assert extract_page_texts(spark, pages) == {
        n: f"Title {n} {make_prose(n)}" for n in (1, 2)
    }


def test_extracts_short_article_from_long_template_using_both_neighbours(spark):
    pages = [
        (n, f"//a.test/{n}", make_unmarked_page("x", f"Note {n}", make_prose(0)))
        for n in (1, 2, 3)
    ]
    assert extract_page_texts(spark, pages)[2] == "Note 2"


@pytest.mark.parametrize("ranges", [1, 7])
def test_removes_template_from_all_consecutive_duplicates(spark, ranges):
    articles = {n: make_prose(0) for n in range(1, 61)} | {
        0: make_prose(1),
        61: make_prose(2),
    }
    urls = {n: f"http://a.test/news/b?visit={n}" for n in articles}
    urls |= {0: "http://a.test/about", 61: "http://a.test/news/c"}
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(n, urls[n], make_unmarked_page("x", articles[n])) for n in articles],
    )
    partner_ids = dict.fromkeys(articles, 61) | {0: 1, 61: 60}
    with session_settings(spark, {"spark.sql.shuffle.partitions": ranges}):
        actual = collect_sorted(
            extract_main_text(pages_df), "page_id", "text", "partner_id"
        )
    assert actual == sorted((n, articles[n], partner_ids[n]) for n in articles)


def test_skips_empty_neighbour(spark):
    pages = [
        (n, f"http://a.test/{n}/story", make_unmarked_page("x", make_prose(n)))
        for n in (1, 2)
    ]
    actual = extract_page_texts(
        spark, [*pages, (3, "http://a.test/2/story/print", None)]
    )
    assert actual == {1: make_prose(1), 2: make_prose(2), 3: ""}


def test_preserves_text_of_duplicate_unpaired_and_edge_case_pages(spark):
    long_html = "".join(f"<p>line {i}" for i in range(20_000))
    full_text = " ".join(f"line {i}" for i in range(20_000))
    pages = [
        (1, "http://a.test/same", long_html),
        (1, "http://a.test/same", long_html),
        (2, "http://a.test/same?again", long_html + "<p>updated"),
        (3, None, "<p>no address<p>shared"),
        (4, "not a url", "<p>no host at all<p>shared"),
        (5, "http://b.test/", None),
        (6, "http://b.test/", ""),
        (None, "http://b.test/z", "é\U0001f600"),
    ]
    actual_df = extract_main_text(table(spark, PAGE_SCHEMA, pages))
    expected = [
        (None, "é\U0001f600"),
        (1, full_text),
        (1, full_text),
        (2, f"{full_text} updated"),
    ]
    expected += [
        (3, "no address shared"),
        (4, "no host at all shared"),
        (5, ""),
        (6, ""),
    ]
    assert collect_sorted(actual_df, "page_id", "text", "n_chars") == [
        (*e, len(e[1])) for e in expected
    ]
    assert extract_page_texts(spark, []) == {}


def test_extracts_exact_article_text_from_recorded_pages(spark, corpus_dir):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_recorded_rows(corpus_dir, "pages")
    expected = sorted(
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    )
    assert (
        collect_sorted(reports.page_texts(spark, corpus_dir), "page_id", "url", "text")
        == expected
    )
