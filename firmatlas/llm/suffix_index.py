"""An incremental corpus index of sparse suffix arrays, using the logarithmic method (Bentley and Saxe, 1980).

Each batch of documents gets a suffix array, which is joined against the existing levels to find suffixes with a
common prefix and then becomes the newest level. Levels of similar size are merged, so sizes grow geometrically,
there are O(log n) levels, and each suffix is rewritten O(log n) times.

Each level is a table bucketed and sorted by the leading bytes of its suffixes. All levels use the same bucketing, so
matching and merging are shuffle-free sort-merge joins: a suffix is shuffled only once, when its batch is added.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmatlas import storage
from firmatlas.llm.arrays import (
    binary_array,
    get_byte_buffer,
    merge_ranges,
    run_start_mask,
)
from firmatlas.llm.expressions import text_bytes
from firmatlas.llm.scratch import PARQUET_OPTIONS, lean_writes, materialize_to_path
from firmatlas.llm.suffix_sampling import SamplingConfig

SPAN_COLUMNS = ("doc_id", "start", "stop")
SPAN_SCHEMA = "doc_id long, start int, stop int"
LEVEL_SCHEMA = f"prefix binary, {SPAN_SCHEMA}, listed boolean, matched boolean"
MERGE_SIZE_RATIO = 1.5


def _sort_suffixes_locally(docs: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Sort each in-memory chunk of suffixes and deduplicate it by ``prefix``.

    The windows of suffixes that share a prefix are emitted as ranges with a null prefix. This limits skew: however
    frequent a passage is, its bucket receives only one row from each input chunk.
    """

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = get_byte_buffer(batch["text"])
            for suffixes in sampling.sample(data, bounds):
                prefixes = (
                    sliding_window_view(data, sampling.depth)[suffixes.offset]
                    .view(f"S{sampling.depth}")
                    .ravel()
                )
                order = np.argsort(prefixes, kind="stable")
                is_run_start = run_start_mask(prefixes[order])
                first_idx = order[is_run_start]
                duplicate_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
                starts, stops = merge_ranges(
                    suffixes.start[duplicate_idx], suffixes.stop[duplicate_idx]
                )
                keys = binary_array(
                    prefixes[first_idx], np.arange(len(first_idx) + 1) * sampling.depth
                )
                keys = pa.concat_arrays([keys, pa.nulls(len(starts), pa.binary())])
                starts, stops = np.append(suffixes.start[first_idx], starts), np.append(
                    suffixes.stop[first_idx], stops
                )
                rows = np.searchsorted(bounds, starts, "right") - 1
                offsets = [
                    (offset - bounds[rows]).astype(np.int32)
                    for offset in (starts, stops)
                ]
                yield pa.record_batch(
                    [keys, batch["doc_id"].take(rows), *offsets],
                    names=["prefix", *SPAN_COLUMNS],
                )

    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_bytes()
    )
    return texts.mapInArrow(sort_suffixes, f"prefix binary, {SPAN_SCHEMA}")


def _build_suffix_array(
    docs: DataFrame, sampling: SamplingConfig, shards: int
) -> DataFrame:
    """Sort a batch's suffixes, flagging the first per prefix as ``listed`` and any sharing a prefix as ``matched``."""
    suffixes = _sort_suffixes_locally(docs, sampling).withColumns(
        {
            "is_range": F.col("prefix").isNull(),
            # A synthetic key spreads range rows across buckets. It is longer than any prefix, so it cannot collide.
            "prefix": F.coalesce(
                "prefix",
                F.concat_ws(" ", *SPAN_COLUMNS, F.lit(" " * sampling.depth)).cast(
                    "binary"
                ),
            ),
        }
    )
    prefix_window = Window.partitionBy("prefix").orderBy("prefix")
    is_first, is_last = (
        window_fn("doc_id").over(prefix_window).isNull()
        for window_fn in (F.lag, F.lead)
    )
    return suffixes.repartition(shards, "prefix").select(
        "prefix",
        *SPAN_COLUMNS,
        (is_first & ~F.col("is_range")).alias("listed"),
        (F.col("is_range") | ~(is_first & is_last)).alias("matched"),
    )


def _join_levels(older: DataFrame, newer: DataFrame, how: str) -> DataFrame:
    return (
        older.filter("listed")
        .alias("older")
        .join(newer.filter("listed").hint("merge").alias("newer"), "prefix", how)
    )


def _find_cross_level_matches(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Return the spans from both levels for every prefix they have in common."""
    span_structs = (
        F.struct(*(f"{side}.{name}" for name in SPAN_COLUMNS))
        for side in ("older", "newer")
    )
    return _join_levels(older, newer, "inner").select(F.inline(F.array(*span_structs)))


def _merge_levels(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two levels, keeping one suffix per prefix. Matches between them have already been recorded."""
    span_cols = (
        F.coalesce(f"older.{name}", f"newer.{name}").alias(name)
        for name in SPAN_COLUMNS
    )
    flags = F.lit(True).alias("listed"), F.lit(False).alias("matched")
    return _join_levels(older, newer, "full").select("prefix", *span_cols, *flags)


class SuffixIndex:
    """A suffix index stored in ``folder``. An existing index is resumed with its saved sampling and shard count.

    ``shards`` defaults to the session's shuffle partitions. A batch is committed when its manifest is written, so a
    failed batch can be retried. Merged levels are not deleted; the latest manifest lists the active ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sampling: SamplingConfig = SamplingConfig(),
        shards: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.sampling = sampling
        self.shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[str, int] = {}
        self._match_tables: list[str] = []
        if manifests := [
            name
            for name in storage.list_children(spark, folder)
            if name.startswith("manifest_")
        ]:
            state = json.loads(
                spark.read.text(f"{folder}/{manifests[-1]}").first().value
            )
            self.sampling = SamplingConfig(**state["sampling"])
            self.shards = state["shards"]
            self.levels = state["levels"]
            self._match_tables = state["matches"]

    def _write_level(self, suffixes: DataFrame) -> str:
        """Write a level. Bucketing requires a catalog table; it is external, so dropping it keeps the files."""
        name = f"level_{uuid.uuid4().hex}"
        writer = suffixes.write.format("parquet").options(
            **PARQUET_OPTIONS, path=self._uri(name)
        )
        with lean_writes(self.spark):
            writer.bucketBy(self.shards, "prefix").sortBy("prefix").saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")
        return name

    def _read_level(self, name: str) -> DataFrame:
        location = self._uri(name).replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({LEVEL_SCHEMA}) USING parquet "
            f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self.shards} BUCKETS LOCATION '{location}'"
        )
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def _uri(self, name: str) -> str:
        return storage.qualified_path(self.spark, f"{self.folder}/{name}")

    def add(self, docs: DataFrame) -> None:
        """Index a batch of ``doc_id`` and ``text``, recording matches within the batch and against earlier batches.

        Input row order must be deterministic across task retries, as it is when reading a stored table.
        """
        name = self._write_level(_build_suffix_array(docs, self.sampling, self.shards))
        new_level = self._read_level(name)
        cross_matches = (
            _find_cross_level_matches(self._read_level(level), new_level)
            for level in self.levels
        )
        match_tables = [*self._match_tables, f"matches_{uuid.uuid4().hex}"]
        materialize_to_path(
            reduce(
                DataFrame.union,
                cross_matches,
                new_level.filter("matched").select(*SPAN_COLUMNS),
            ),
            self._uri(match_tables[-1]),
        )

        levels = dict(self.levels)
        size = new_level.filter("listed").count()
        while levels and levels[next(reversed(levels))] <= MERGE_SIZE_RATIO * size:
            older, older_size = levels.popitem()
            name = self._write_level(
                _merge_levels(self._read_level(older), self._read_level(name))
            )
            size = size + older_size
        levels[name] = size

        state = {
            "sampling": asdict(self.sampling),
            "shards": self.shards,
            "levels": levels,
            "matches": match_tables,
        }
        storage.create_text_file(
            self.spark,
            f"{self.folder}/manifest_{len(match_tables):09d}",
            json.dumps(state),
        )
        self.levels, self._match_tables = levels, match_tables

    def matches(self) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``stop`` of candidate duplicate window ranges, with no false negatives."""
        if not self._match_tables:
            return self.spark.createDataFrame([], SPAN_SCHEMA)
        return self.spark.read.schema(SPAN_SCHEMA).parquet(
            *map(self._uri, self._match_tables)
        )
