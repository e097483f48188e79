"""Test URL rules, canonicalization and blocklist matching. All URLs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from firmatlas.llm.url_filter import BlockedBloomFilter, UrlRule, classify_urls
from firmatlas.operators.skew import HOT_KEY_SETTING
from firmatlas.workspace import MAX_BROADCAST_SETTING
from tests.llm.support import get_executed_plan, with_conflicting_columns
from tests.support.rows import assert_same_rows, table

RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "shop.com", "/en/"),
    UrlRule("allow", "www.shop.com", "/en/"),
]


def make_pages(spark, urls):
    return with_conflicting_columns(
        table(spark, "page_id long, url string", enumerate(urls))
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = {
        "https://Shop.COM/en/a?x#y": (
            "shop.com",
            "/en/a",
            "shop.com/en/",
            "block",
            False,
        ),
        "http://m.shop.com/en/": ("m.shop.com", "/en/", "shop.com/en/", "block", False),
        "http://a.www.shop.com/en/b": (
            "a.www.shop.com",
            "/en/b",
            "www.shop.com/en/",
            "allow",
            False,
        ),
        "http://myshop.com/en/": ("myshop.com", "/en/", "com/", "allow", False),
        "http://shop.com/EN/listed": ("shop.com", "/EN/listed", "com/", "allow", True),
        "http://shop.com?/en/": ("shop.com", "", None, "allow", False),
        "http://shop.com:81/en/": ("shop.com:81", "/en/", None, "allow", False),
        "x://ÉA.org/\n?to=http://shop.com/": ("Éa.org", "/\n", None, "allow", False),
        "http://me@WWW.bad.org.:80/p/?b=2&utm_source=x&a=1#f": (
            "me@www.bad.org.:80",
            "/p/",
            None,
            "block",
            True,
        ),
        "http://bad.org/p?a=1": ("bad.org", "/p", None, "allow", False),
        "http://bad.org/"
        + "p" * 100_000: ("bad.org", "/" + "p" * 100_000, None, "allow", False),
        **dict.fromkeys(
            ["shop.com/en/", "", "://", None], ("", "", None, "allow", False)
        ),
    }
    blocklist_df = make_pages(
        spark,
        [
            "https://bad.org/p?a=1&b=2",
            "ftp://shop.com/EN/listed/",
            None,
            "",
            "no scheme",
        ]
        * 2,
    )
    result_df = classify_urls(make_pages(spark, cases), blocklist_df, RULES)
    assert_same_rows(
        result_df,
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )
    assert not re.search("Python|Pandas|MapInArrow", get_executed_plan(result_df))


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_removes_undersized_bloom_filter_false_positives_with_hot_keys(
    spark, set_conf, max_broadcast_bytes
):
    set_conf(MAX_BROADCAST_SETTING, max_broadcast_bytes)
    set_conf(HOT_KEY_SETTING, 100)
    urls = [f"http://a.org/{number}" for number in [*range(2000), *[0, 1] * 500]]
    blocklist = set(urls[:2000:2])
    result_df = classify_urls(
        make_pages(spark, urls), make_pages(spark, blocklist), bits_per_key=2
    )
    assert_same_rows(
        result_df.select("page_id", "listed"),
        [(page_id, url in blocklist) for page_id, url in enumerate(urls)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).withColumn("key", F.col("id").cast("string"))
    candidates_df = (
        BlockedBloomFilter.of(keys_df.where("id < 10000"), "key")
        .probe(keys_df, "key")
        .where("possible")
    )
    assert (
        candidates_df.where("id < 10000").count() == 10_000
        and candidates_df.count() < 10_100
    )


def test_empty_tables_and_duplicate_pages(spark):
    duplicates_df = table(
        spark, "page_id long, url string", [(None, "http://a.org/")] * 2
    )
    assert_same_rows(
        classify_urls(duplicates_df, make_pages(spark, [])).select(
            "page_id", "verdict"
        ),
        [(None, "allow")] * 2,
    )
    assert classify_urls(make_pages(spark, []), duplicates_df, RULES).count() == 0
