"""Link matching members of arbitrarily large groups without materializing all pairs.

Each group is split into blocks, and a task compares one tile of at most two blocks at a time. A tile emits at most
one link per matching member, which is enough to preserve the connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.arrays import iter_sorted_groups
from firmatlas.llm.components import find_local_components
from firmatlas.llm.scratch import ScratchDir
from firmatlas.operators.skew import salt
from firmatlas.workspace import broadcast_if_small

Matcher = Callable[[pa.Array], np.ndarray]
TILES_PER_BATCH = 1024


@dataclass(frozen=True)
class BlockSize:
    """Upper bounds on the average number of rows and bytes per block."""

    rows: int = 256
    bytes: int = 2 << 20

    def load(self, payload_col: str) -> Column:
        return F.least(
            F.greatest(F.octet_length(payload_col), F.lit(self.bytes // self.rows)),
            F.lit(self.bytes),
        )

    def blocks(self, condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)) / self.bytes)


def _match_within_tiles(
    members: DataFrame, tiles: Column, matcher: Matcher
) -> DataFrame:
    """Link each member ``a`` to ``b``, the member with the lowest id hash in its connected component within a tile."""

    def to_record_batch(links: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.concatenate(links, axis=1)), names=["group", "a", "b"]
        )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for tile in iter_sorted_groups(batches, "tile"):
            matches = matcher(tile["payload"])
            ids = tile["id"].to_numpy()
            roots = (
                np.zeros(len(ids), int)
                if matches[0].all()
                else find_local_components(len(ids), *matches.nonzero())
            )
            links.append(
                np.stack([tile["group"].to_numpy(), ids, ids[roots]])[
                    :, ids != ids[roots]
                ]
            )
            if len(links) == TILES_PER_BATCH:
                yield to_record_batch(links)
                links = []
        if links:
            yield to_record_batch(links)

    tiled = members.select("group", "id", "payload", F.explode(tiles).alias("tile"))
    tiled = tiled.withColumn("tile", F.xxhash64("group", "tile")).repartition("tile")
    return tiled.sortWithinPartitions("tile", F.xxhash64("id")).mapInArrow(
        find_links, "group long, a long, b long"
    )


def _match_unlinked_members(
    members: DataFrame, matcher: Matcher, size: BlockSize
) -> DataFrame:
    """Compare each block of members not linked to the pivot (``loose``) with every other block in its group."""
    is_unlinked = F.col("loose")
    counts = members.groupBy("group").agg(
        size.blocks(is_unlinked).alias("n_loose"),
        size.blocks(~is_unlinked).alias("n_tied"),
    )
    members = members.join(broadcast_if_small(counts.filter("n_loose > 0")), "group")
    n_unlinked = F.col("n_loose")
    n_linked = F.col("n_tied")
    block = F.when(is_unlinked, salt("id", parts=n_unlinked)).otherwise(
        n_unlinked + salt("id", parts=n_linked)
    )
    other_blocks = F.array_remove(
        F.sequence(
            F.lit(0),
            F.when(is_unlinked, n_unlinked + n_linked).otherwise(n_unlinked) - 1,
        ),
        block,
    )
    return _match_within_tiles(
        members,
        F.transform(other_blocks, lambda other: F.sort_array(F.array(block, other))),
        matcher,
    )


def link_within_groups(
    members: DataFrame, matcher: Matcher, scratch: ScratchDir, size: BlockSize
) -> DataFrame:
    """Return materialized links ``(a, b)`` with the same connected components as all matching pairs within groups.

    ``members`` has ``group``, ``id`` and ``payload`` columns; ``matcher`` maps payloads to a symmetric boolean matrix.
    The first pass compares each block of a large group with itself and with the group's pivot, a random member.
    Members linked to the pivot need not be compared with each other, so a large set of duplicates takes linear time.
    The second pass compares the remaining unlinked members with the whole group.
    """
    members = scratch.store(
        members.select("group", "id", "payload", size.load("payload").alias("load")),
        "members",
    )
    pivot = F.min_by("id", F.xxhash64("id")).alias("pivot")
    large_groups = (
        members.groupBy("group")
        .agg(size.blocks(F.lit(True)).alias("blocks"), pivot)
        .filter("blocks > 2")
    )
    large_groups = broadcast_if_small(large_groups)

    n_blocks = F.coalesce("blocks", F.lit(1))
    is_pivot = F.col("id") == F.col("pivot")
    tiles = F.when(is_pivot, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(salt("id", parts=n_blocks))
    )
    links = scratch.store(
        _match_within_tiles(
            members.join(large_groups, "group", "left"), tiles, matcher
        ),
        "links",
    )
    if not large_groups.isEmpty():
        pivot_linked = (
            links.join(large_groups, "group")
            .filter("b = pivot")
            .selectExpr("group", "a AS id", "true AS tied")
        )
        flagged = members.join(large_groups, "group").join(
            pivot_linked.distinct(), ["group", "id"], "left"
        )
        flagged = scratch.store(
            flagged.withColumn("loose", F.col("tied").isNull() & ~is_pivot), "marked"
        )
        links = links.union(
            scratch.store(_match_unlinked_members(flagged, matcher, size), "links")
        )
    return links.select("a", "b")
