"""Near-duplicate detection using LSH banding of min-max hash signatures, verified against full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.arrays import split_batches_by_size
from firmatlas.llm.components import assign_component_ids
from firmatlas.llm.expressions import sanitized_text
from firmatlas.llm.group_links import BlockSize, link_within_groups
from firmatlas.llm.minmax_hash import MinMaxHasher, SimilarityConfig
from firmatlas.llm.scratch import (
    ScratchDir,
    prevent_broadcast,
    salted_join,
    scratch_space,
    materialize_result,
)

# Once a bucket spans about this many blocks, counting its shingles is cheaper than comparing the blocks.
BLOCKS_PER_CROWD = 64


def _compute_signatures(texts: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            yield pa.record_batch({"id": batch["id"], **hasher.describe(batch["text"])})

    return texts.mapInArrow(hash_batches, f"id long, {hasher.SCHEMA}")


def _find_unmatchable_ids(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ids of texts with too many unshared shingles to reach the threshold with any other text."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingle_sets = list(similarity.shingle_sets(batch["text"]))
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            doc_columns = {
                "id": np.repeat(batch["id"].to_numpy(), sizes),
                "size": np.repeat(sizes, sizes),
            }
            yield pa.record_batch(
                {"shingle": np.concatenate(shingle_sets).view(np.int64), **doc_columns}
            )

    by_shingle = texts.mapInArrow(
        explode_shingles, "shingle long, id long, size long"
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        F.min("id").alias("id"),
        F.max("id").alias("last_id"),
        F.min("size").alias("size"),
    )
    unshared_counts = by_shingle.filter("id = last_id").groupBy("id", "size").count()
    return unshared_counts.filter(
        F.col("count") > F.ceil((1 - similarity.threshold) * F.col("size"))
    ).select("id")


def _find_candidate_buckets(
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    prune_threshold: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``group`` and ``id`` for the members of LSH buckets that hold more than one document.

    Buckets with identical members form one group. Buckets larger than ``prune_threshold`` are often caused by
    shared boilerplate alone, so their unmatchable documents are pruned first.
    """
    entries = signatures.select("id", F.explode("bands").alias("bucket"))
    group_key = F.xxhash64(F.bit_xor(F.xxhash64("id")), F.min("id")).alias("group")
    buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), group_key)
        .filter("size > 1")
    )
    buckets = scratch.store(buckets, "buckets")
    members = scratch.store(
        salted_join(entries, buckets, "bucket").drop("bucket"), "bucket_members"
    )
    is_oversized = F.col("size") > prune_threshold
    if not buckets.filter(is_oversized).isEmpty():
        unmatchable_ids = _find_unmatchable_ids(
            texts.join(
                prevent_broadcast(members.filter(is_oversized)), "id", "left_semi"
            ),
            similarity,
        )
        members = members.filter(~is_oversized).unionByName(
            members.filter(is_oversized).join(unmatchable_ids, "id", "left_anti")
        )
    return members.select("group", "id").distinct()


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    miss_rate: float = 1e-6,
    blocks: BlockSize = BlockSize(),
) -> DataFrame:
    """Cluster documents by ``text``, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in a connected component of near duplicates; the document with that id is
    kept. Documents with identical shingle sets are deduplicated before the search. Band collisions with matching
    sketches form candidate clusters, and each candidate's text is sent only to its own cluster for exact
    verification. There are no false positives, and a pair at the threshold is missed with probability at most
    twice ``miss_rate``.

    Null, empty and blank texts never match. Neither do rows with a null id, which are kept with a null
    ``component_id``. Rows that share an id are linked as one document, but all of them are returned.
    """
    hasher = MinMaxHasher(similarity, miss_rate)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), sanitized_text())
    is_linkable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    with scratch_space(docs.sparkSession) as scratch:
        signatures = scratch.store(_compute_signatures(texts, hasher), "signatures")
        distinct_sets = (
            signatures.filter(is_linkable)
            .groupBy("set_key")
            .agg(F.min("id").alias("first_id"), F.count("*").alias("size"))
        )
        distinct_sets = scratch.store(distinct_sets, "sets")
        representatives = signatures.filter(is_linkable).join(
            distinct_sets.select(F.col("first_id").alias("id")), "id", "left_semi"
        )

        members = _find_candidate_buckets(
            representatives, texts, similarity, BLOCKS_PER_CROWD * blocks.rows, scratch
        )
        sketches = members.join(
            signatures.select("id", F.col("sketch").alias("payload")), "id"
        )
        clusters = assign_component_ids(
            link_within_groups(sketches, hasher.may_be_alike, scratch, blocks), scratch
        )
        candidates = texts.join(prevent_broadcast(clusters), "id").selectExpr(
            "component_id AS group", "id", "text AS payload"
        )
        components = assign_component_ids(
            link_within_groups(candidates, similarity.alike, scratch, blocks), scratch
        )

        distinct_sets = scratch.store(
            distinct_sets.join(
                components.withColumnRenamed("id", "first_id"), "first_id", "left"
            ),
            "classes",
        )
        set_members = salted_join(
            signatures.filter(is_linkable).select("id", "n_shingles", "set_key"),
            distinct_sets,
            "set_key",
        )
        linked = set_members.selectExpr(
            "id AS doc_id",
            "n_shingles",
            "coalesce(component_id, first_id) AS component_id",
        )
        result = linked.union(
            signatures.filter(~is_linkable).select("id", "n_shingles", "id")
        )
        return materialize_result(
            result.withColumn("kept", F.expr("doc_id <=> component_id")),
            "near_duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, plus every row with a null id. All columns are preserved."""
    kept_ids = cluster_near_duplicates(docs, similarity).filter("kept").select("doc_id")
    deduplicated = docs.join(
        prevent_broadcast(kept_ids), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated)
