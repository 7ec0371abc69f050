"""Tests for URL filtering. All URLs and pages are synthetic."""

import pytest

from tests.llm.tables import assert_rows, read_table_rows, with_extra_columns
from tickframe.llm import jobs
from tickframe.llm.url_filter import Rule, classify_urls, label_junk_pages

LABELED_URL_SCHEMA = "page_id BIGINT, url STRING, label INT"


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/x" * 5_000
    cases = [
        (
            "https://Blog.EXAMPLE.com/en/A?x=/y#z",
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
        ("x://net/fr/1\n2", "net", "/fr/1\n2", "net/fr/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("http://É.org#/a", "É.org", "", None, "allow"),
        ("http://tie.org/", "tie.org", "/", "tie.org/", "block"),
        (f"http://a.org{deep_path}", "a.org", deep_path, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(i or None, *case) for i, case in enumerate(cases)] * 2
    pages_df = spark.createDataFrame(
        [(*row[:2], None) for row in rows], LABELED_URL_SCHEMA
    )
    rules = [
        *jobs.URL_RULES,
        Rule("allow", "tie.org", "/"),
        Rule("block", "tie.org", "/"),
    ]
    classified_df = classify_urls(
        with_extra_columns(pages_df, "host path rule segments template"), rules
    )
    assert_rows(
        classified_df.drop("template", "purity"), [(row[0], *row[2:]) for row in rows]
    )


def test_templates_are_learned_from_labels(spark):
    names = [first + second for first in "ghjkm" for second in "pqrstu"]
    labeled_urls = [
        (f"http://a.org/{segment}/{i}", int(i % 10 == 0))
        for segment in ("news", "sport")
        for i in range(40)
    ]
    labeled_urls += [
        (f"http://a.org/{segment}/{i}.html", 1)
        for segment in ("bets", "pills")
        for i in range(20)
    ]
    labeled_urls += [
        (f"http://b.org/{name}/{segment}", int(segment == "spam"))
        for name in names
        for segment in ("spam", "posts")
    ]
    labeled_urls += [("http://c.org/only", 1)]
    expected = {
        "http://a.org/news/999": ("/{news +1}/{n}", "allow"),
        "http://a.org/pills/999.html": ("/{bets +1}/{n}.html", "block"),
        "http://b.org/newcomer/spam": ("/*/spam", "block"),
        "http://b.org/newcomer/posts": ("/*/posts", "allow"),
        "http://c.org/pills": ("/*", "allow"),
    }
    rows = [(-1, *labeled_url) for labeled_url in labeled_urls] + [
        (i, url, None) for i, url in enumerate(expected)
    ]
    classified_rows = sorted(
        classify_urls(spark.createDataFrame(rows, LABELED_URL_SCHEMA))
        .where("page_id >= 0")
        .collect()
    )
    assert [(row.template, row.verdict) for row in classified_rows] == list(
        expected.values()
    )
    global_junk_rate = sum(label for _, label in labeled_urls) / (len(labeled_urls) + 1)
    assert classified_rows[-1].purity == pytest.approx(
        (1 + 4 * (1 + 4 * global_junk_rate) / 5) / 5
    )


def test_symbol_heavy_pages_are_labeled_as_junk(spark):
    expected_labels = {
        "<p>Plain words here.</p><script>a&&b||!c</script>": 0,
        "<p>WIN!! BIG$$$ now&amp;&amp;</p>": 1,
        "<p></p>": None,
        None: None,
    }
    labeled_df = label_junk_pages(
        spark.createDataFrame(
            [(markup, "old") for markup in expected_labels], "html STRING, label STRING"
        )
    )
    assert_rows(labeled_df, expected_labels.items())


def test_empty_input_returns_no_rows(spark):
    assert_rows(classify_urls(spark.createDataFrame([], LABELED_URL_SCHEMA)), [])


@pytest.mark.usefixtures("built_in_functions_only")
def test_job_classifies_every_page(spark, sample):
    classified_rows = jobs.url_verdicts(spark, sample.folder).collect()
    urls = dict(read_table_rows(sample, "pages", "page_id", "url"))
    assert sorted(row.page_id for row in classified_rows) == sorted(urls)
    assert all(
        f"://{row.host}{row.path}" in urls[row.page_id]
        and row.verdict in ("allow", "block")
        for row in classified_rows
    )
