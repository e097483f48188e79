"""Tests for near-duplicate clustering against brute-force pairwise Jaccard similarity."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from firmatlas.llm import components, near_duplicates, queries
from firmatlas.llm.components import assign_component_ids
from firmatlas.llm.group_links import BlockSize, link_within_groups
from firmatlas.llm.minmax_hash import MinMaxHasher, SimilarityConfig
from firmatlas.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from firmatlas.llm.scratch import scratch_space
from firmatlas.operators.skew import HOT_KEY_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    mutate_text,
    generate_text,
    find_connected_components,
)
from tests.support.rows import assert_same_rows, collect_rows, table


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(texts, threshold):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and overlap >= Fraction(threshold) * (len(a) + len(b) - overlap)

    component_ids = find_connected_components(
        shingle_sets,
        (
            (a, b)
            for a, b in itertools.combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in component_ids.items()
    ]


def test_sample_corpus_matches_brute_force(spark, sample):
    texts = dict(
        collect_rows(queries.read_documents(spark, sample.folder), "doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicates(spark, sample.folder),
        brute_force_near_duplicates(texts, "0.85"),
    )


def test_large_clusters_chains_and_edge_cases_with_small_blocks(spark, set_conf):
    set_conf(HOT_KEY_SETTING, 10)
    rng = random.Random(1)
    dense_base = generate_text(rng, 300)
    sparse_base = generate_text(rng, 200)
    passage = generate_text(rng, 120)
    long_text = generate_text(rng, 60_000)
    chain = list(
        itertools.accumulate(
            range(12),
            lambda text, _: mutate_text(rng, text, 3),
            initial=generate_text(rng, 200),
        )
    )
    # An overlap of 80 out of 100 shingles is exactly at the threshold; 79 is just below it.
    at_threshold = generate_text(rng, 104).split()
    below_threshold = generate_text(rng, 104).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[dense_base] * 40,
        *(mutate_text(rng, dense_base, 1) for _ in range(50)),
        *(mutate_text(rng, sparse_base, rng.choice([2, 3, 4])) for _ in range(60)),
        *(f"{passage} {generate_text(rng, rng.randrange(10, 30))}" for _ in range(60)),
        *chain,
        *map(
            " ".join,
            (at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]),
        ),
        *(
            long_text,
            mutate_text(rng, long_text, 500),
            "Five Words In Any Case",
            "five\twords in\nany  CASE",
            "É",
            "é",
        ),
    ]
    rng.shuffle(texts)
    ids = [-(2**63), 2**63 - 1, *range(len(texts) - 2)]
    result = cluster_near_duplicates(
        make_corpus(spark, texts, ids), blocks=BlockSize(rows=6)
    )
    assert_same_rows(result, brute_force_near_duplicates(dict(zip(ids, texts)), "0.8"))


def test_prunes_boilerplate_buckets_without_losing_matches(spark, monkeypatch):
    rng = random.Random(4)
    boilerplate = generate_text(rng, 84)
    # Appending 20 unique words puts a text's similarity to the boilerplate exactly at the threshold.
    texts = [
        boilerplate,
        *(
            f"{boilerplate} {generate_text(rng, num_words, 10**9)}"
            for num_words in [20, 21, *[23] * 400]
        ),
    ]
    texts += [mutate_text(rng, text, 1) for text in texts[-3:]]
    max_group_sizes = []

    def link_within_groups_spy(members, *args):
        max_group_sizes.append(
            max(row["count"] for row in members.groupBy("group").count().collect())
        )
        return link_within_groups(members, *args)

    monkeypatch.setattr(near_duplicates, "BLOCKS_PER_CROWD", 1)
    monkeypatch.setattr(near_duplicates, "link_within_groups", link_within_groups_spy)
    result = cluster_near_duplicates(
        make_corpus(spark, texts), blocks=BlockSize(rows=20)
    )
    assert_same_rows(result, brute_force_near_duplicates(dict(enumerate(texts)), "0.8"))
    max_bucket_size, max_cluster_size = max_group_sizes
    assert max_bucket_size <= 20 and max_cluster_size < len(texts) / 4


def test_keeps_one_row_per_cluster_and_all_null_id_rows(spark):
    docs = make_corpus(
        spark,
        ["a b c", "a b c", "A B C", "a b c", "a b c", None],
        [1, 1, 2, None, None, 3],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "kept"),
        [(doc_id, "clash") for doc_id in (1, None, None, 3)],
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).count() == 0


def test_exact_duplicates_produce_linear_edge_count(spark):
    duplicates = table(
        spark,
        "group long, id long, payload string",
        [(1, i, "same") for i in range(500)],
    )
    with scratch_space(spark) as scratch:
        assert (
            link_within_groups(
                duplicates, SimilarityConfig().alike, scratch, BlockSize(rows=10)
            ).count()
            == 499
        )


def test_join_based_and_single_task_components_match(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(60), rng.randrange(60, 120)) for _ in range(70)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    ).items()
    edges_df = table(spark, "a long, b long", edges)
    with scratch_space(spark) as scratch:
        for links_per_task in (0, 60, 100):
            assert_same_rows(
                assign_component_ids(edges_df, scratch, links_per_task), expected
            )


def test_locally_resolved_components_skip_iterative_joins(spark, set_conf, monkeypatch):
    set_conf(HOT_KEY_SETTING, 100)
    monkeypatch.delattr(components, "connected_components")
    chain_edges = (
        spark.range(0, 2000, 1, 7)
        .filter("id % 100 > 0")
        .selectExpr("id AS a", "id - 1 AS b")
    )
    star_edges = spark.range(2000, 3000, 1, 3).selectExpr("id AS a", "3000L AS b")
    expected = [(node, min(node - node % 100, 2000)) for node in range(3001)]
    with scratch_space(spark) as scratch:
        assert_same_rows(
            assign_component_ids(
                chain_edges.union(star_edges), scratch, links_per_task=20
            ),
            expected,
        )


def test_minmax_hash_is_unbiased_with_half_the_permutations():
    hasher = MinMaxHasher(SimilarityConfig(0.8, shingle_words=1))
    rng = random.Random(3)
    signature_matches = []
    for _ in range(300):
        words = generate_text(rng, 100, vocabulary=10**12).split()
        shingle_sets = hasher.similarity.shingle_sets(
            pa.array([" ".join(words[:90]), " ".join(words[10:])])
        )
        signature_matches.append(np.equal(*map(hasher.signature, shingle_sets)))
    min_matches, max_matches = np.split(np.array(signature_matches), 2, axis=1)
    assert [min_matches.mean(), max_matches.mean()] == pytest.approx(
        [0.8, 0.8], abs=0.01
    )
    assert (
        np.mean(signature_matches, axis=1).var() < 0.65 * min_matches.mean(axis=1).var()
    )
    collisions = np.reshape(
        signature_matches, (-1, hasher.bands, hasher.band_rows)
    ).all(axis=2)
    assert (
        collisions.mean() == pytest.approx(0.8**hasher.band_rows, abs=0.02)
        and collisions.any(axis=1).all()
    )
