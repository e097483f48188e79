"""Near-duplicate detection for embeddings, using one HNSW index per shard of vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.arrays import iter_sorted_groups
from firmatlas.llm.components import find_local_components, assign_component_ids
from firmatlas.llm.expressions import nested_literal
from firmatlas.llm.hnsw import MAX_DEGREE, HnswGraph
from firmatlas.llm.scratch import salted_join, scratch_space, materialize_result
from firmatlas.operators.skew import salt

GRAPHS_SCHEMA = "shard long, first_shard long, shards long, ids binary, copies binary, vectors binary, links binary"
SEARCH_RESULTS_SCHEMA = "a long, b long, other_shard long, n_links long, recall double"
MIN_SHARDS = 4
MAX_TASKS = 100_000
CELLS_PER_STEP = 1 << 20
FLOAT32_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphSearchConfig:
    """HNSW search settings. Two vectors match when their cosine similarity is at least ``threshold``.

    The beam width starts at ``beam`` and doubles until the measured recall reaches ``min_recall``. Recall is measured
    against brute force on ``audit_size`` real queries and as many synthetic ones placed just inside the threshold of
    a node, the hardest case. ``shard_bytes`` is the target size of a shard, including its graph.
    """

    threshold: float = 0.95
    beam: int = 16
    min_recall: float = 0.98
    audit_size: int = 128
    shard_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or self.beam < 2:
            raise ValueError(
                "the threshold must lie between 0 and 1, and a beam needs at least two places"
            )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, scaling by the largest component first to avoid overflow and underflow."""
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).smallest_subnormal
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


class _Shard:
    def __init__(self, row: dict, config: GraphSearchConfig) -> None:
        self.number, self.search = row["shard"], config
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.copies = np.frombuffer(row["copies"], np.int64)
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1)
        self.graph = row["links"] and HnswGraph(
            self.vectors, np.frombuffer(row["links"], np.int32)
        )

    def scan(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matching (query, node) index pairs by brute force, in batches of bounded size."""
        batch_size = max(1, CELLS_PER_STEP // len(self.ids))
        for start in range(0, len(queries), batch_size):
            query_idx, nodes = np.nonzero(
                queries[start : start + batch_size] @ self.vectors.T
                >= self.search.threshold
            )
            yield start + query_idx, nodes

    def find(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching (query, node) index pairs using graph search.

        A query whose matches fill at least half of the beam may have more, so it falls back to brute force.
        """
        batch_size = max(
            1, CELLS_PER_STEP // (beam_width * queries.shape[1] // 4 + beam_width)
        )
        for start in range(0, len(queries), batch_size):
            cosines, nodes = self.graph.search(
                queries[start : start + batch_size], beam_width
            )
            is_candidate = cosines >= self.search.threshold - FLOAT32_TOLERANCE
            saturated = np.flatnonzero(2 * is_candidate.sum(axis=1) >= beam_width)
            is_candidate[saturated] = False
            query_idx, nodes = start + np.nonzero(is_candidate)[0], nodes[is_candidate]
            is_match = (
                np.einsum("ij,ij->i", queries[query_idx], self.vectors[nodes])
                >= self.search.threshold
            )
            yield query_idx[is_match], nodes[is_match]
            yield from (
                (start + saturated[idx], nodes)
                for idx, nodes in self.scan(queries[start + saturated])
            )

    def _audit_queries(self, queries: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.number)
        size = self.search.audit_size
        anchors = rng.choice(self.vectors, size)
        noise = rng.normal(size=anchors.shape)
        orthogonal = _l2_normalize(
            noise - anchors * np.sum(noise * anchors, axis=1, keepdims=True)
        )
        angle = 0.999 * math.acos(self.search.threshold)
        return np.vstack(
            [
                rng.choice(queries, size),
                _l2_normalize(math.cos(angle) * anchors + math.sin(angle) * orthogonal),
            ]
        )

    def audited_beam(self, queries: np.ndarray) -> tuple[int, float]:
        """Return the first beam width that reaches ``min_recall``, and its mean recall.

        A width of at least the shard size means that brute force should be used instead.
        """
        sample = self._audit_queries(queries)

        def count_matches(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
            return sum(
                np.bincount(query_idx, minlength=len(sample)) for query_idx, _ in pairs
            )

        expected = count_matches(self.scan(sample))
        beam_width = self.search.beam
        while beam_width < len(self.ids):
            recall = np.mean(
                count_matches(self.find(sample, beam_width))[expected > 0]
                / expected[expected > 0]
            )
            if recall >= self.search.min_recall:
                return beam_width, recall
            beam_width *= 2
        return beam_width, 1.0


def _search_shard(source: _Shard, target: _Shard) -> pa.RecordBatch:
    """Search ``target`` for the vectors of ``source``.

    For each vector ``a`` with matches in the other shard, return the match count and a member ``b`` of its
    connected component.
    """
    beam_width, recall = target.audited_beam(source.vectors)
    ids = np.append(source.ids, target.ids)
    copy_counts = np.append(source.copies, target.copies)
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for a, b in (
        target.find(source.vectors, beam_width)
        if beam_width < len(target.ids)
        else target.scan(source.vectors)
    ):
        ids_differ = source.ids[a] != target.ids[b]
        a = a[ids_differ]
        b = len(source.ids) + b[ids_differ]
        np.add.at(n_links, a, copy_counts[b])
        np.add.at(n_links, b, copy_counts[a])
        roots = find_local_components(len(ids), roots[a], roots[b])[roots]
    other_shard = np.repeat(
        [target.number, source.number], [len(source.ids), len(target.ids)]
    )
    columns = {
        "a": ids,
        "b": ids[roots],
        "other_shard": other_shard,
        "n_links": n_links,
    }
    # Always keep the first row so that recall is reported even when nothing matches.
    keep_mask = (n_links > 0) | (np.arange(len(ids)) == 0)
    return pa.record_batch({**columns, "recall": np.full(len(ids), recall)}).filter(
        pa.array(keep_mask)
    )


def _build_graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in iter_sorted_groups(batches, "shard"):
        vectors = _l2_normalize(
            shard["vector"].flatten().to_numpy().reshape(len(shard), -1)
        )
        arrays = {
            "ids": shard["first_id"].to_numpy(),
            "copies": shard["size"].to_numpy(),
            "vectors": vectors,
        }
        blobs = {
            name: [array.tobytes()]
            for name, array in {
                **arrays,
                "links": HnswGraph.build(vectors).links,
            }.items()
        }
        yield pa.record_batch(
            {
                **{
                    name: shard[name][:1] for name in ("shard", "first_shard", "shards")
                },
                **blobs,
            }
        )


def _build_sharded_index(distinct: DataFrame, shard_bytes: int) -> DataFrame:
    """Build the HNSW index, with one row per shard.

    Vectors of the same length are spread over ``shards`` shards, numbered from ``first_shard``.
    """
    layout, total_shards = {}, 0
    for length, count in sorted(distinct.groupBy("length").count().collect()):
        n_shards = max(
            MIN_SHARDS, math.ceil(count * (8 * length + 4 * MAX_DEGREE) / shard_bytes)
        )
        layout[length], total_shards = {
            "first_shard": total_shards,
            "shards": n_shards,
        }, total_shards + n_shards
    shard_range = nested_literal(
        layout, "map<string,struct<first_shard:long,shards:long>>"
    )[F.col("length").cast("string")]
    sharded = distinct.withColumns(
        {"first_shard": shard_range["first_shard"], "shards": shard_range["shards"]}
    )
    sharded = sharded.withColumn(
        "shard", F.col("first_shard") + salt("key", parts=F.col("shards"))
    )
    partitioned = sharded.repartitionById(
        min(max(total_shards, 1), MAX_TASKS), F.col("shard").cast("int")
    )
    return partitioned.sortWithinPartitions("shard", "key").mapInArrow(
        _build_graphs, GRAPHS_SCHEMA
    )


def _query_all_shards(graphs: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Run each shard's vectors as one query batch against every shard with the same vector length."""

    def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_pair in iter_sorted_groups(batches, "meeting"):
            if len(shard_pair) == 2:
                yield _search_shard(
                    *(_Shard(row, config) for row in shard_pair.to_pylist())
                )

    n_shards = graphs.agg(F.max(F.col("first_shard") + F.col("shards"))).first()[0] or 1
    replicated = graphs.withColumn(
        "other", F.explode(F.expr("sequence(first_shard, first_shard + shards - 1)"))
    )
    queries = replicated.withColumns(
        {
            "meeting": F.col("shard") * n_shards + F.col("other"),
            "links": F.lit(None).cast("binary"),
        }
    )
    pairs = queries.union(
        replicated.withColumn("meeting", F.col("other") * n_shards + F.col("shard"))
    )
    partitioned = pairs.repartitionById(
        min(n_shards * n_shards, MAX_TASKS), (F.col("meeting") % MAX_TASKS).cast("int")
    )
    return partitioned.sortWithinPartitions(
        "meeting", F.col("links").isNotNull()
    ).mapInArrow(search_pairs, SEARCH_RESULTS_SCHEMA)


def embedding_classes(
    embeddings: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    For every input row (``vec_id``, ``embedding``), return the id, ``n_links``, ``component_id``, ``kept`` and
    ``recall``. ``n_links`` counts the other rows found within the threshold, checked in double precision.
    ``component_id`` is the smallest id in the component, and that vector is kept. ``recall`` is the lowest recall
    measured for any shard pair.

    Identical vectors are indexed once, and dense clusters are counted and connected within tasks, so no vector pairs
    are shuffled. Every pair is searched in both directions. Cost scales with vector count times shard count.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing, and vectors of
    different lengths never match each other. A row with a null id is kept with a null ``component_id``. Repeated
    rows count as duplicates.
    """
    vector = F.col("vector")
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    digest = F.concat_ws(" ", F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
    df = df.withColumn("key", F.when(is_valid, digest))
    with scratch_space(embeddings.sparkSession) as scratch:
        keyed = scratch.store(df.select("vec_id", "key"), "keys")
        dedup_aggs = (
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("size"),
            F.first(vector).alias("vector"),
        )
        distinct = (
            df.filter("key IS NOT NULL")
            .groupBy("key")
            .agg(*dedup_aggs)
            .withColumn("length", F.size(vector))
        )
        distinct = scratch.store(distinct, "vectors")
        graphs = scratch.store(
            _build_sharded_index(distinct, config.shard_bytes), "graphs"
        )
        matches = scratch.store(_query_all_shards(graphs, config), "findings")

        links_per_shard = matches.groupBy("a", "other_shard").agg(
            F.max("n_links").alias("n_links")
        )
        link_counts = links_per_shard.groupBy(F.col("a").alias("first_id")).agg(
            F.sum("n_links").alias("partners")
        )
        components = assign_component_ids(matches, scratch).withColumnRenamed(
            "id", "first_id"
        )
        groups = (
            distinct.drop("vector")
            .join(link_counts, "first_id", "left")
            .join(components, "first_id", "left")
        )
        clustered = salted_join(
            keyed.filter("key IS NOT NULL"), scratch.store(groups, "classes"), "key"
        ).selectExpr(
            "vec_id",
            "coalesce(partners, 0) + size - 1 AS n_links",
            "coalesce(component_id, first_id) AS component_id",
        )
        result = clustered.union(
            keyed.filter("key IS NULL").select("vec_id", F.lit(0), "vec_id")
        )
        recall = F.lit(matches.agg(F.min("recall")).first()[0]).cast("double")
        result_columns = {"kept": F.expr("vec_id <=> component_id"), "recall": recall}
        return materialize_result(
            result.withColumns(result_columns), "embedding_classes"
        )
