"""Tests for HTML main-text extraction. All pages and hosts are synthetic."""

import html
import re

import pytest

from tests.llm.tables import assert_rows, read_table_rows, with_extra_columns
from tickframe.llm import jobs
from tickframe.llm.html_extraction import extract_main_text
from tickframe.llm.html_page import PageParser
from tickframe.llm.joins import BROADCAST_BYTES_SETTING

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

PAGE_TEMPLATE = """<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style><script>x = "</p>"</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><div id="cookieNotice">We use cookies</div>
<div class="c7"><a href="/">Home</a> | <a href="/more">More stories</a></div><!-- <p>advert</p> -->{}
<aside><p>Elsewhere</p></aside>
<section class="comments"><article><p>A very long reader comment indeed</p></article></section>
<form><p>Sign up</p><button>Go</button></form><footer>&copy; Site"""


def extract_single_page_text(markup):
    parser = PageParser(markup)
    return parser.text_at(parser.choose_path([]))


@pytest.mark.parametrize(
    ("article", "text"),
    [
        (
            "<article><h1>Title</h1><p><b>One<br><p>Two \n\t words</p></article>",
            "Title\nOne\nTwo words",
        ),
        (
            "<article><header><h1>Title</h1></header><div><p>Body text</p></div></article>",
            "Title\nBody text",
        ),
        (
            "<div class=x><p>&lt;b&gt; &amp;amp; &#233;&#x41;</p><div class='ad slot'>Buy</div><p>On</p></div>",
            "<b> &amp; éA\nOn",
        ),
        (
            "<main><p>un<i>broken</i> <a href=x>link</a><p><a href=y>Only a link</a></main>",
            "unbroken link\nOnly a link",
        ),
        (
            "<div>Lead<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>tail</div>",
            "Lead\none\ntwo\na\nb\ntail",
        ),
        (
            "<div><p>Shown<span hidden>not</span></p><p style='display: none'>no</p></div>",
            "Shown",
        ),
        ("<div><pre><span class=comment># kept</span></pre></div>", "# kept"),
        (
            "<form><main><p>Inside a page-wide form</p></main></form>",
            "Inside a page-wide form",
        ),
        ("<article></article>", ""),
    ],
)
def test_removes_boilerplate(article, text):
    assert extract_single_page_text(PAGE_TEMPLATE.format(article)) == text


def test_handles_malformed_html():
    for markup in (
        "<div>" * 20_000 + "text",
        "</p></b>" * 9 + "text",
        "<![odd]>text",
        "text<!-- open",
    ):
        assert extract_single_page_text(markup) == "text"


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_host_consensus_overrides_misdetected_content_path(
    spark, settings, broadcast_bytes
):
    def make_post_html(post_id, body, comments):
        return f"<div class='post-{post_id} wide'><p>{body}</p></div><div class=talk><p>{comments}</p></div>"

    comment_heavy_html = make_post_html(99, "Brief.", "Endless chatter. " * 50)
    long_text = "word " * 200_000 + "end"
    cases = [
        (
            f"https://News.example/{i}",
            make_post_html(i, "A proper story.", "Nice"),
            "A proper story.",
        )
        for i in range(6)
    ]
    cases += [
        (
            "http://news.example/gallery",
            "<section>Other template</section><div class=talk>Hi</div>",
            "Other template",
        )
    ] * 2
    cases += [
        ("http://news.example/99", comment_heavy_html, "Brief."),
        ("http://news.example/98", make_post_html(98, "", "Hello"), ""),
        ("http://news.example/97", make_post_html(97, long_text, ""), long_text),
        (
            "http://other.example/",
            comment_heavy_html,
            extract_single_page_text(comment_heavy_html),
        ),
        (None, "<p>No address</p>", "No address"),
        ("http://news.example/null", None, ""),
        ("http://news.example/empty", "", ""),
    ]
    rows = [(i or None, *case) for i, case in enumerate(cases)]
    rows.append(rows[1])
    pages_df = with_extra_columns(
        spark.createDataFrame([row[:3] for row in rows], PAGE_SCHEMA), "host paths text"
    )
    assert extract_single_page_text(comment_heavy_html).startswith("Endless")
    with settings({BROADCAST_BYTES_SETTING: broadcast_bytes}):
        assert_rows(
            extract_main_text(pages_df).drop("content_path"),
            [(page_id, url, text) for page_id, url, _, text in rows],
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_consensus_applies_to_every_template_of_large_host(
    spark, settings, broadcast_bytes
):
    posts = [("A proper story.", "Nice")] * 4 + [("Brief.", "Endless chatter. " * 50)]
    cases = [
        (
            f"<div class=theme-{first}{second}><p>{body}</p></div><div class=talk><p>{comments}</p></div>",
            body,
        )
        for first in "qrstuvwxyz"
        for second in "qrstuvwxyz"
        for body, comments in posts
    ]
    rows = [
        (page_id, f"http://blogs.example/{page_id}", markup)
        for page_id, (markup, _) in enumerate(cases)
    ]
    with settings({BROADCAST_BYTES_SETTING: broadcast_bytes}):
        texts_df = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)).select(
            "page_id", "text"
        )
        assert_rows(texts_df, enumerate(body for _, body in cases))


def test_empty_input_returns_no_rows(spark):
    assert_rows(extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)), [])


@pytest.mark.usefixtures("sound_plans")
def test_job_extracts_sample_articles(spark, sample):
    expected = []
    for page_id, url, markup in read_table_rows(
        sample, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", markup[markup.index("<article>") : markup.index("</article>")]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.page_texts(spark, sample.folder).drop("content_path"), expected)
