"""Classify URLs with manually maintained rules and a blocklist of any size, using only built-in Spark functions."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.scratch import materialize_result
from firmatlas.operators.skew import aggregate_groups
from firmatlas.workspace import max_broadcast_bytes

URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETER = r"^(utm_\w*|gclid|fbclid|msclkid)(=|$)"
WORDS_PER_BLOCK = 8
BROADCAST_BYTES_PER_BLOCK = 8 * WORDS_PER_BLOCK + 32


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as a table of 512-bit blocks (Putze, Sanders and Singler, 2007).

    A key sets one bit in each word of a single block, so a probe is one lookup. The filter is broadcast if its
    known size fits the broadcast limit; otherwise probes use a shuffle hash join on the block ID.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, keys: DataFrame, column: str, bits_per_key: float = 16
    ) -> BlockedBloomFilter:
        block_count = max(
            1, math.ceil(keys.count() * bits_per_key / (64 * WORDS_PER_BLOCK))
        )
        hashed = keys.select(F.xxhash64(column).alias("_hash"))
        words = (
            F.bit_or(cls._bit(word)).alias(f"_word_{word}")
            for word in range(WORDS_PER_BLOCK)
        )
        blocks = hashed.groupBy(
            F.pmod("_hash", F.lit(block_count)).alias("_block")
        ).agg(*words)
        return cls(materialize_result(blocks, "bloom_filter"), block_count)

    @staticmethod
    def _bit(word: int) -> Column:
        return F.expr(f"shiftleft(1L, int(xxhash64(_hash, {word}) & 63))")

    def probe(self, df: DataFrame, column: str) -> DataFrame:
        """Add a ``possible`` column that is false only if the row's key is definitely not in the filter."""
        can_broadcast = (
            self.block_count * BROADCAST_BYTES_PER_BLOCK
            <= max_broadcast_bytes(df.sparkSession)
        )
        hashed = df.withColumn("_hash", F.xxhash64(column))
        hashed = hashed.withColumn("_block", F.pmod("_hash", F.lit(self.block_count)))
        joined = hashed.join(
            self.blocks.hint("broadcast" if can_broadcast else "shuffle_hash"),
            "_block",
            "left",
        )
        is_set = (
            F.col(f"_word_{word}").bitwiseAND(self._bit(word)) != 0
            for word in range(WORDS_PER_BLOCK)
        )
        return joined.select(
            *df.columns, reduce(and_, is_set).eqNullSafe(True).alias("possible")
        )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, group)


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the path, lowercasing ASCII. Empty if there is no ``://``."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or an empty string if there is no ``://``.

    Strips the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and fragment, and
    sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"(?s)^(?=.)", "?"
    )
    return F.concat(host, F.rtrim(url_path(url), F.lit("/")), query)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest match as a struct of ``rule`` and ``verdict``, or null. Block rules take precedence in ties."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule.host,
            ),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule:string,verdict:string>")
    )


def _flag_blocklisted(
    urls: DataFrame, block_list: DataFrame, bits_per_key: float
) -> DataFrame:
    """Add a ``listed`` flag for blocklisted URLs. Only Bloom filter hits are shuffled for the exact join."""
    blocked_urls = block_list.select(
        canonical_url(F.col("url")).alias("canonical")
    ).distinct()
    blocked_urls = materialize_result(blocked_urls, "block_list").filter(
        "canonical <> ''"
    )
    probed = BlockedBloomFilter.of(blocked_urls, "canonical", bits_per_key).probe(
        urls, "canonical"
    )
    hits = materialize_result(probed.filter("possible"), "possible_hits")
    lookup_df = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    verified = (
        aggregate_groups(hits, "canonical")
        .attach(hits, "left", lookup=lookup_df)
        .fillna({"listed": False})
    )
    return verified.unionByName(
        probed.filter("NOT possible").withColumn("listed", F.lit(False))
    )


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_key: float = 16,
) -> DataFrame:
    """Classify each page's ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    The longest matching rule applies. If none matches, ``rule`` is null and the page is blocked if and only if its
    canonical URL matches that of a ``url`` in ``block_list``. Null or malformed URLs have an empty host and path, are
    never listed, and are allowed. Duplicate pages are preserved; duplicates and nulls in the blocklist are ignored.
    """
    url = F.col("url").cast("string")
    parts = {
        "host": url_host(url),
        "path": url_path(url),
        "canonical": canonical_url(url),
    }
    urls = pages.select("page_id", *(part.alias(name) for name, part in parts.items()))
    classified = _flag_blocklisted(urls, block_list, bits_per_key).withColumn(
        "fit", _longest_matching_rule(rules)
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(F.col("listed"), "block").otherwise("allow")
    )
    return classified.select(
        "page_id", "host", "path", "fit.rule", verdict.alias("verdict"), "listed"
    )
