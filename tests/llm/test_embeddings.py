"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np

from firmatlas.llm import embedding_duplicates, queries
from firmatlas.llm.embedding_duplicates import GraphSearchConfig, embedding_classes
from firmatlas.llm.hnsw import HnswGraph
from firmatlas.operators.skew import HOT_KEY_SETTING
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support.rows import assert_same_rows, collect_rows, table


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_similarity(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_cosine_dedup(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, root, i == root)
        for i, root in component_ids.items()
    ]


def test_recall_with_dense_clusters_exact_duplicates_and_near_threshold_pairs(
    spark, set_conf
):
    set_conf(HOT_KEY_SETTING, 50)
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(2500, 48)))
    near_threshold = [
        make_vectors_with_similarity(rng, base[:300], 0.95001),
        make_vectors_with_similarity(rng, base[300:600], 0.94999),
    ]
    dense_clusters = [
        make_vectors_with_similarity(rng, base[[600] * 300], 0.999),
        make_vectors_with_similarity(rng, base[[601] * 200], 0.972),
        base[[602] * 200],
    ]
    vectors = rng.permutation(
        np.vstack([base, *near_threshold, *dense_clusters, 3 * base[603:610]])
    )
    result = embedding_classes(make_embeddings(spark, enumerate(vectors.tolist())))
    actual = np.array(sorted(collect_rows(result)))
    expected = np.array(brute_force_cosine_dedup(vectors))
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        expected[actual[:, 2].astype(int), 2] == expected[:, 2]
    ).all()
    assert (actual[:, :4] == expected).all(axis=1)[expected[:, 1] > 0].mean() >= 0.98
    assert actual[:, 4].min() >= GraphSearchConfig().min_recall


def test_edge_case_vectors_and_ids(spark):
    singletons = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    singletons = list(enumerate(singletons[:6] + singletons, start=10))
    duplicates = [
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (-2, [1e300, 1e300]),
        (4, [5e-324, 5e-324]),
    ]
    rows = [*singletons, *duplicates, (None, [1.0, 1.0]), (5, [2.0]), (6, [7.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in singletons]
    expected += [(vec_id, 3, -2, vec_id == -2) for vec_id, _ in duplicates]
    expected += [(None, 0, None, True), (5, 1, 5, True), (6, 1, 5, False)]
    assert_same_rows(
        embedding_classes(make_embeddings(spark, rows)).drop("recall"), expected
    )


def test_low_recall_increases_beam_width():
    vectors = normalize_vectors(np.random.default_rng(2).normal(size=(3000, 64)))
    index_bytes = np.arange(len(vectors)).tobytes()
    row = {
        "shard": 0,
        "ids": index_bytes,
        "copies": index_bytes,
        "vectors": vectors.tobytes(),
    }
    row["links"] = HnswGraph.build(vectors).links.tobytes()
    beam_width, recall = embedding_duplicates._Shard(
        row, GraphSearchConfig(threshold=0.6, beam=2)
    ).audited_beam(vectors)
    assert 2 < beam_width <= 128 and recall >= 0.98


def test_sample_embeddings_match_brute_force(spark, sample):
    rows = sorted(
        collect_rows(
            spark.read.parquet(f"{sample.folder}/embeddings.parquet"),
            "vec_id",
            "embedding",
        )
    )
    ids, vectors = zip(*rows)
    expected = [
        (ids[i], degree, ids[root], is_kept)
        for i, degree, root, is_kept in brute_force_cosine_dedup(np.array(vectors))
    ]
    assert_same_rows(
        queries.embedding_duplicates(spark, sample.folder).drop("recall"), expected
    )


def test_empty_table(spark):
    assert embedding_classes(make_embeddings(spark, [])).count() == 0
