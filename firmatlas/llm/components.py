"""Cluster duplicates by computing the connected components of an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.scratch import ScratchDir, prevent_broadcast, salted_join
from firmatlas.operators.graphs import connected_components

EDGES_PER_TASK = 1_000_000


def find_local_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node reachable through the edges ``(a, b)``."""
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, parents := labels[labels]):
            labels = parents
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels


def _label_edge_batch(links: list[np.ndarray]) -> pa.RecordBatch:
    ids, nodes = np.unique(np.concatenate(links).ravel(), return_inverse=True)
    return pa.record_batch(
        {
            "id": ids,
            "component_id": ids[
                find_local_components(len(ids), nodes[::2], nodes[1::2])
            ],
        }
    )


def _label_components_locally(links: DataFrame, links_per_task: int) -> DataFrame:
    """Label each ``id`` with the smallest id reachable through the edges that a task buffers together."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(
                np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()], axis=1)
            )
            num_edges += len(batch)
            if num_edges > links_per_task:
                yield _label_edge_batch(buffer)
                buffer, num_edges = [], 0
        if buffer:
            yield _label_edge_batch(buffer)

    return links.mapInArrow(label_partition, "id long, component_id long")


def _label_components_by_joins(links: DataFrame, scratch: ScratchDir) -> DataFrame:
    labels = scratch.store(connected_components(links), "labels")
    sizes = labels.groupBy("component").agg(
        F.min("node").alias("component_id"), F.count("*").alias("size")
    )
    return salted_join(labels, scratch.store(sizes, "sizes"), "component").selectExpr(
        "node AS id", "component_id"
    )


def _merge_partial_components(
    partial_components: DataFrame, scratch: ScratchDir, links_per_task: int
) -> DataFrame:
    """Assign one label per id. An id with several local labels is a bridge between those partial components."""
    nodes = partial_components.groupBy("id").agg(
        F.min("component_id").alias("leader"), F.count("*").alias("size")
    )
    nodes = scratch.store(nodes, "nodes")
    bridges = salted_join(
        partial_components, nodes.filter("size > 1"), "id"
    ).selectExpr("component_id AS a", "leader AS b")
    bridges = scratch.store(bridges.filter("a <> b").distinct(), "bridges")
    if bridges.count() <= links_per_task:
        merged = _label_components_locally(bridges.coalesce(1), links_per_task)
    else:
        merged = _label_components_by_joins(bridges, scratch)
    leaders = nodes.groupBy("leader").agg(F.count("*").alias("size"))
    leaders = leaders.join(
        prevent_broadcast(merged.withColumnRenamed("id", "leader")), "leader", "left"
    )
    labelled = salted_join(
        nodes.drop("size"), scratch.store(leaders, "leaders"), "leader"
    )
    return labelled.select(
        "id", F.coalesce("component_id", "leader").alias("component_id")
    )


def assign_component_ids(
    links: DataFrame, scratch: ScratchDir, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``id`` in the materialized edges ``(a, b)`` with its smallest reachable id, as ``component_id``.

    The edges are counted first. If they do not fit in one task, each task computes components for its own partition.
    This resolves most clusters, because their edges are stored together. Only the bridges between partial
    components remain, and they are contracted with distributed joins if they still do not fit in one task.
    """
    links = links.select("a", "b").filter("a <> b")
    if links.count() <= links_per_task:
        return scratch.store(
            _label_components_locally(links.coalesce(1), links_per_task), "components"
        )
    partial_components = scratch.store(
        _label_components_locally(links, links_per_task), "fragments"
    )
    return scratch.store(
        _merge_partial_components(partial_components, scratch, links_per_task),
        "components",
    )
