"""The longest matching rule applies, and blocks propagate to aliases unless explicitly allowed. All URLs are synthetic."""

from collections import Counter
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support import sample_data_dir, settings
from tunemill.llm import urls
from tunemill.llm.url_filter import (
    RULES,
    apply_url_rules,
    create_rules_df,
    url_verdicts,
)

PAGE_SCHEMA = "page_id long, url string, html string"

# Each case is an input URL followed by its expected host, path, rule and verdict.
URL_CASES = [
    (
        "https://A.Example.COM/en/x?y=/#z",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("x://net/fr/a\nb://c", "net", "/fr/a\nb://c", "net/fr/", "block"),
    ("http://É.net/es", "É.net", "/es", None, "allow"),
    (
        f"http://{'a.' * 20_000}net/es/",
        f"{'a.' * 20_000}net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def canonical_link_tag(url):
    return f'<link href="{url}" rel=canonical>'


def test_applies_rules_to_edge_case_urls(spark):
    rows = [(None, url, None) for url, *_ in URL_CASES] * 2
    pages_df = table(
        spark, PAGE_SCHEMA, rows, clashing="host path rule verdict node location"
    )
    invalid_rules = [(None, "net", "/"), ("block", None, "/"), ("ban", "net", "")]
    result_df = apply_url_rules(
        pages_df, create_rules_df(spark, [*RULES, *invalid_rules])
    )
    assert Counter(row[1:5] for row in result_df.collect()) == Counter(
        tuple(case[1:]) for case in URL_CASES * 2
    )


@pytest.mark.parametrize("broadcast_limit", ["32m", "-1"])
def test_blocks_propagate_bidirectionally_except_to_explicitly_allowed_pages(
    spark, broadcast_limit
):
    rules = [
        ("block", "bad.test", "/"),
        ("allow", "good.test", "/"),
        ("block", "good.test", "/"),
    ]
    blocked = {
        "http://bad.test/1": canonical_link_tag("//mirror.test/1?b=2&amp;a=1"),
        "https://mirror.test:443/1?a=1&utm_source=x&b=2#top": "",
        "http://mirror.test/deep/2": "<META content='0; URL=../1?a=1&b=2' HTTP-EQUIV='Refresh'>",
        "http://other.test/3": "<p>long</p>" * 50_000
        + canonical_link_tag("http://www.bad.test/never-crawled"),
        "http://short.test/0": None,
        "http://beyond.test/": canonical_link_tag("http://good.test/1"),
    }
    allowed = {
        "http://good.test/1": canonical_link_tag("http://bad.test/1"),
        "http://mirror.test/1?a=9": canonical_link_tag("/loop"),
        "http://mirror.test/loop": canonical_link_tag("1?a=9"),
        "http://quoting.test/": f"<!-- {canonical_link_tag('http://bad.test/1')} --><link rel=icon href=http://bad.test/1>",
        "no scheme": canonical_link_tag("http://bad.test/1"),
    }
    redirect_chain = [
        (f"http://short.test/{hop}", f"/{hop + 1}") for hop in range(3)
    ] + [("http://short.test/3", "//bad.test/9")]
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(page_id, *page) for page_id, page in enumerate((blocked | allowed).items())],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        redirects_df = table(
            spark, "url string, location string", [*redirect_chain, (None, None)]
        )
        results = sorted(
            apply_url_rules(
                pages_df, create_rules_df(spark, rules), redirects_df
            ).collect()
        )
    assert [row.verdict for row in results] == ["block"] * len(blocked) + [
        "allow"
    ] * len(allowed)
    assert [row.inherited_rule for row in results] == [None] + ["bad.test/"] * (
        len(blocked) - 1
    ) + [None] * len(allowed)


def test_resolve_url_matches_urljoin(spark):
    references = ["g", "./g", "g/", "/g", "//g/h", "?y", "g?y#s"]
    references += [".", "..", "../g", "../../../g", "g/../h", "ftp://x/y"]
    pairs = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "https://a/")
        for reference in references
    ]
    resolved_df = table(spark, "base string, link string", pairs).select(
        urls.resolve_url(F.col("base"), F.col("link"))
    )
    assert [row[0] for row in resolved_df.collect()] == [
        urljoin(*pair) for pair in pairs
    ]


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(table(spark, PAGE_SCHEMA, []), create_rules_df(spark)).collect()
        == []
    )
    (row,) = apply_url_rules(
        table(spark, PAGE_SCHEMA, [(1, "http://net/es/", "")]),
        create_rules_df(spark, []),
    ).collect()
    assert (row.rule, row.verdict) == (None, "allow")


def test_sample_pages_use_longest_matching_rule(spark):
    results = url_verdicts(spark, sample_data_dir("sf0.01")).collect()
    for row in results:
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, "allow")
        )[1:]
    assert {row.verdict for row in results} == {"allow", "block"}
