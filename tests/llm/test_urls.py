"""URL rules, canonical forms and the block list. All hosts are made up for the tests."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopwarden.llm.bloom import BlockedBloomFilter
from shopwarden.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, filter_urls
from tests.llm.support import with_clashing_columns
from tests.support import columns, get_executed_plan, collect_by_key, tuples

RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def make_urls_df(spark, *urls):
    return columns(spark, url=pa.array(urls, pa.string()))


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://me@WWW.Shop.Example.:443//a//B/?z=1&utm_source=x&a=2&#top": "shop.example/a/B?a=2&z=1",
        "http://shop.example:8080/?gclid=1": "shop.example:8080",
        "http://shop.example#a?b": "shop.example",
        "http://shop.example/?gclids=1": "shop.example?gclids=1",
        "file:///etc": None,
        "shop.example/a": None,
        None: None,
    }
    assert (
        dict(tuples(make_urls_df(spark, *expected).select("url", canonical_url("url"))))
        == expected
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    expected = {
        "http://a.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/listed": ("example.com", "/EN/listed", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
        "x://É.example/a\nb://c": ("É.example", "/a\nb://c", None, ALLOW),
        "https://www.bad.example/page/#part": (
            "www.bad.example",
            "/page/",
            None,
            BLOCK,
        ),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = make_urls_df(
        spark,
        "http://bad.example/page",
        "ftp://bad.example/page",
        "http://example.com/EN/listed",
        "",
        None,
    )
    result_df = filter_urls(make_urls_df(spark, *expected), blocklist_df, RULES)
    assert (
        collect_by_key(result_df, "url", "host", "path", "rule", "verdict") == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", F.col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter.of(
        keys_df.filter("id < 20000"), "key", bits_per_key=16, max_bytes=1 << 20
    )
    hits = dict(
        tuples(
            bloom.probe(keys_df, "key", "hit")
            .filter("hit")
            .groupBy(F.col("id") < 20_000)
            .count()
        )
    )
    assert hits[True] == 20_000 and hits.get(False, 0) < 60


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_bloom_false_positives_do_not_affect_verdicts(spark, max_filter_bytes):
    pages_df = spark.range(3000).select(
        "id", F.format_string("http://h.example/%d", "id").alias("url")
    )
    result_df = filter_urls(
        pages_df, pages_df.filter("id < 1000"), max_filter_bytes=max_filter_bytes
    )
    assert collect_by_key(result_df, "id", "verdict") == {
        n: BLOCK if n < 1000 else ALLOW for n in range(3000)
    }
    assert "ShuffledHashJoin" in get_executed_plan(result_df)


def test_url_filtering_edge_cases(spark):
    long_url = "http://h.example/" + "a/" * 200_000
    pages_df = with_clashing_columns(
        make_urls_df(spark, long_url, long_url, long_url + "b")
    )
    actual = tuples(
        filter_urls(pages_df, make_urls_df(spark, long_url, long_url)),
        "verdict",
        "listed",
        "host",
        "block",
    )
    assert actual == [
        (ALLOW, False, "h.example", "extra"),
        *[(BLOCK, True, "h.example", "extra")] * 2,
    ]
    assert (
        tuples(filter_urls(pages_df, make_urls_df(spark)), "verdict") == [(ALLOW,)] * 3
    )
    assert tuples(filter_urls(make_urls_df(spark), pages_df, RULES)) == []
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "com")
