"""Tests for main text extraction on synthetic and sample pages."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgermill.llm import queries
from ledgermill.llm.markup import Page
from ledgermill.llm.templates import (
    extract_main_text,
    extract_page_text,
    detect_site_templates,
)
from ledgermill.sources import tables
from tests.comparing import assert_rows, read_table_rows
from tests.llm.corpus import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c\n  &#233;&nbsp;</p><p> </p><p>1 < 2<br>d",
            "a &amp; bc é\n1 < 2\nd",
        ),
        (
            '<title>t</title><SCRIPT>var t="</p>"</SCRIPT><!-- <p>x --><style>p{}</style><p title="a>b">kept',
            "kept",
        ),
        (
            "<header>site</header><nav>menu</nav><div>body</div><aside>more</aside><footer>end</footer>",
            "body",
        ),
        (
            "<p>teaser<article><header><h1>T</h1></header><p>a<form>mail</form><p>b</article>",
            "T\na\nb",
        ),
        (
            '<main><p>story<div id="userComments"><article><p>first!</article></div></main>',
            "story",
        ),
        (
            '<h1>T</h1><div class="cookie-notice">ok?</div><article><p>a<div class=ad>buy</div></article>',
            "T\na",
        ),
        (
            '<form class="with-sidebar"><h1>Title</h1><p>a long story</form>',
            "Title\na long story",
        ),
        (
            '<article class="tag-cookies"><h1>T</h1>a</article><aside><article><h1>U</h1></aside>more news',
            "T\na",
        ),
        (
            '<div><div class="c1"><h1>T</h1><p>a story</div><div class="c2"><p>first!</div></div>',
            "T\na story",
        ),
        (
            "<div><h1>A long title</h1>by me</div><div><p>a story</div>",
            "A long title\nby me\na story",
        ),
        (
            "<div><a>one</a> | <a>two</a> | <a>three</a></div><p>see <a>this</a>",
            "see this",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            '<p hidden>a<p style="display: none">b<p title="well hidden">c</i></div>',
            "c",
        ),
        (
            '<article><p id="side-effects">a<p id="related-work">b<p id="social-history">c<p id=cookies>d',
            "a\nb\nc\nd",
        ),
        (
            '<article class="post category-social"><h2>T</h2><p>a<p class="share-buttons">tell</article>',
            "T\na",
        ),
        (
            '<div class="content has-sidebar"><h2>T</h2><p>a</div><div class="x left_sidebar">more</div>',
            "T\na",
        ),
        (
            "<article><header><h2>Title</h2><p>Lead.</p></header><p>Body.</p></article>",
            "Title\nLead.\nBody.",
        ),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>a<script>never closed<p>b", "a"),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "\ufffd A"),
        ("<div>" * 20_000 + "deep" + "<b>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_markup_rules(source, text):
    assert extract_page_text(Page(source)) == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <li> <article> <b> </div> <nav <!-- & &# = \" ' x".split()
            + [" "]
        )
    )
)
@settings(deadline=None, database=None)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_page_text(Page("".join(fragments)))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_detects_template_by_frequency_without_semantic_markup(spark, broadcast_bytes):
    def render_page(article: str) -> str:
        return f"<div><div>Daily Kalo</div><div>{article}</div><div><p>All rights <b>reserved</b></div></div>"

    articles = [
        (
            f"{generate_text(seed, 12)}\nA line that many share."
            if seed % 2
            else generate_text(seed, 12)
        )
        for seed in range(10)
    ]
    articles += [articles[0]] * 30
    expected = [
        (page_id, f"https://WWW.a.example/{page_id}", article)
        for page_id, article in enumerate(articles)
    ]
    rows = [
        (page_id, url, render_page("<p>" + article.replace("\n", "<p>")))
        for page_id, url, article in expected
    ]
    for url in ("http://b.example/", None):
        rows.append((None, url, render_page("alone")))
        expected.append((None, url, "Daily Kalo\nalone\nAll rights reserved"))
    long_text = generate_text(1, 50_000)
    rows += [
        rows[1],
        (50, "http://a.example:80", None),
        (51, "", ""),
        (52, "http://a.example?x", render_page(long_text)),
    ]
    expected += [
        expected[1],
        (50, "http://a.example:80", ""),
        (51, "", ""),
        (52, "http://a.example?x", long_text),
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA, "host text frequent salt count")
    assert_rows(
        extract_main_text(pages_df, detect_site_templates(pages_df), broadcast_bytes),
        expected,
    )


def test_removes_recurring_blocks_by_count_for_host_with_many_layouts(spark):
    def render_page(layout: int, article: str) -> str:
        paragraphs = "<p>" + article.replace("\n", "<p>")
        return f"<div>Section {layout}</div><div>{paragraphs}</div><div><p>Desk {layout}</div>"

    articles = [
        generate_text(seed, 20) + "\nA line that many share." * (seed % 3 == 0)
        for seed in range(200)
    ]
    expected = [
        (i // 2, f"http://a.example/{i}", article) for i, article in enumerate(articles)
    ]
    rows = [
        (page_id, url, render_page(i % 4, article))
        for i, (page_id, url, article) in enumerate(expected)
    ]
    for layout, url in (
        (9, "http://a.example/rare"),
        (0, "http://b.example/"),
        (0, None),
    ):
        rows.append((None, url, render_page(layout, generate_text(777, 20))))
        expected.append(
            (None, url, f"Section {layout}\n{generate_text(777, 20)}\nDesk {layout}")
        )
    rows += [rows[0], (None, "http://a.example/", None)]
    expected += [expected[0], (None, "http://a.example/", "")]
    pages_df = table(spark, rows, PAGES_SCHEMA, "row suspects recurring")
    assert_rows(extract_main_text(pages_df, detect_site_templates(pages_df)), expected)


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, [], PAGES_SCHEMA)
    assert extract_main_text(pages_df, detect_site_templates(pages_df)).collect() == []


def test_subtree_counts_match_python_reference(spark, sample_dir):
    subtrees_by_article = defaultdict(list)
    counts = defaultdict(Counter)
    for row in read_table_rows(sample_dir, "pages"):
        page, host = Page(row["html"]), urlsplit(row["url"]).hostname.removeprefix(
            "www."
        )
        subtrees_by_article[host, extract_page_text(page)].append(
            sorted({element.subtree for element in page.elements if element.is_block})
        )
    for (host, _), subtree_lists in subtrees_by_article.items():
        counts[host].update(min(subtree_lists))
    articles_per_host = Counter(host for host, _ in subtrees_by_article)
    count_rows = [
        (host, subtree, count)
        for host in counts
        for subtree, count in counts[host].items()
    ]
    templates = detect_site_templates(
        tables.read(spark, sample_dir, "pages"), frequent=(2, 0.2), recurring=3
    )
    assert_rows(
        templates.recurring,
        [(host, subtree) for host, subtree, count in count_rows if count >= 3],
    )
    expected_frequent = [
        (host, subtree)
        for host, subtree, count in count_rows
        if count >= max(2, 0.2 * articles_per_host[host])
    ]
    assert expected_frequent
    assert_rows(
        templates.lists.selectExpr("host", "explode(frequent)"), expected_frequent
    )


def get_expected_articles(data_dir) -> list[tuple]:
    expected = []
    for row in read_table_rows(data_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    return expected


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_extracts_exact_article_text_from_sample_pages(spark, data_root, scale):
    assert_rows(
        queries.page_texts(spark, str(data_root / scale)),
        get_expected_articles(data_root / scale),
    )


def test_extracts_sample_articles_without_semantic_tags_or_class_names(
    spark, sample_dir
):
    stripped_html = F.regexp_replace("html", ' (class|id)="[^"]*"', "")
    generic_html = F.regexp_replace(
        stripped_html, r"<(/?)(article|aside|footer|header|main|nav)\b", "<$1div"
    )
    pages_df = tables.read(spark, sample_dir, "pages").withColumn("html", generic_html)
    assert_rows(
        extract_main_text(pages_df, detect_site_templates(pages_df)),
        [row[:3] for row in get_expected_articles(sample_dir)],
    )
