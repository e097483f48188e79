"""Exact substring deduplication: remove long substrings that occur more than once in a corpus (Lee et al., 2022).

The suffix index identifies candidate suffixes that share a prefix. This module fetches the text around each one, its
*context*, and sorts the suffixes to their full depth. It compares bytes rather than hashes, so the result is exact.

Every window of a context contains its *anchor*, initially the indexed prefix, which starts at byte offset ``lead``.
Equal windows have equal anchors, so contexts are partitioned by anchor. Tasks emit the unique windows rather than
the duplicates, which allows identical contexts to be collapsed into one row at any stage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.arrays import (
    split_batches_by_size,
    get_byte_buffer,
    list_array,
    merge_ranges,
    sizes_to_offsets,
)
from firmatlas.llm.expressions import let, text_bytes
from firmatlas.llm.scratch import (
    ScratchDir,
    prevent_broadcast,
    scratch_space,
    materialize_result,
)
from firmatlas.llm.suffix_index import SPAN_COLUMNS, SPAN_SCHEMA, SuffixIndex
from firmatlas.llm.suffix_sampling import SamplingConfig
from firmatlas.workspace import broadcast_if_small

SPANS_TYPE = "array<struct<start:int,stop:int>>"
CONTEXTS_SCHEMA = "doc_id long, start int, lead int, copies long, text binary"
MAX_CONTEXTS_PER_ANCHOR = 2048
ROW_OFFSET_STRIDE = 1 << 32
CONTINUATION_BYTES = (b"\x80", b"\xbf")


def _flatten_ranges(
    ranges: pa.ListArray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-row ranges into start and stop arrays, adding each row's base offset."""
    shift = np.repeat(row_offsets, ranges.value_lengths().to_numpy())
    flat = ranges.flatten()
    return flat.field("start").to_numpy() + shift, flat.field("stop").to_numpy() + shift


def _slice_bytes(data: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]


def _extract_suffix_contexts(
    docs: DataFrame, candidates: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Extract the context of each suffix in the candidate ranges. Its location is meaningless if ``copies`` > 1."""
    tail_bytes = sampling.min_bytes - 1

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, 16 << 20):
            data, bounds = get_byte_buffer(batch["text"])
            starts, stops = _flatten_ranges(batch["suspect"], bounds[:-1])
            # A range can exceed the text length if it comes from a longer document with the same ID.
            stops = np.minimum(
                stops,
                np.repeat(
                    bounds[1:] - tail_bytes, batch["suspect"].value_lengths().to_numpy()
                ),
            )
            starts, stops = merge_ranges(starts[starts < stops], stops[starts < stops])
            rows = np.searchsorted(bounds, starts, "right") - 1
            passages = b"".join(_slice_bytes(data.data, starts, stops + tail_bytes))
            passage_offsets = sizes_to_offsets(stops + tail_bytes - starts)
            for suffixes in sampling.sample(
                np.frombuffer(passages, np.uint8), passage_offsets
            ):
                texts = pa.array(
                    _slice_bytes(passages, suffixes.start, suffixes.stop + tail_bytes)
                ).dictionary_encode()
                _, first_idx, copies = np.unique(
                    texts.indices.to_numpy(), return_index=True, return_counts=True
                )
                passage_idx, offset, start, _ = (
                    column[first_idx] for column in suffixes
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows[passage_idx]),
                        "start": (
                            start
                            - passage_offsets[passage_idx]
                            + starts[passage_idx]
                            - bounds[rows[passage_idx]]
                        ).astype(np.int32),
                        "lead": (offset - start).astype(np.int32),
                        "copies": copies,
                        "text": texts.dictionary,
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    return texts.join(prevent_broadcast(candidates), "doc_id").mapInArrow(
        extract_contexts, CONTEXTS_SCHEMA
    )


def _extend_anchors(contexts: DataFrame, extra_bytes: int, min_bytes: int) -> DataFrame:
    """Split each context, extending the anchor ``extra_bytes`` left for windows with room and right for the rest."""
    lead = F.col("lead")
    num_windows = F.octet_length("text") - (min_bytes - 1)
    left_count = F.least(F.greatest(lead - extra_bytes + 1, F.lit(0)), num_windows)

    def slice_context(offset: Column, count: Column, new_lead: Column) -> Column:
        text = F.substring("text", offset + 1, count + (min_bytes - 1))
        return F.struct(
            (F.col("start") + offset).alias("start"),
            new_lead.alias("lead"),
            text.alias("text"),
        )

    splits = F.array(
        slice_context(F.lit(0), left_count, lead - extra_bytes),
        slice_context(left_count, num_windows - left_count, lead - left_count),
    )
    split_contexts = contexts.select("doc_id", "copies", F.inline(splits)).filter(
        F.octet_length("text") >= min_bytes
    )
    location_aggs = (F.min(name).alias(name) for name in ("doc_id", "start"))
    return split_contexts.groupBy("text", "lead").agg(
        *location_aggs, F.sum("copies").alias("copies")
    )


def _split_skewed_anchors(
    contexts: DataFrame,
    sampling: SamplingConfig,
    max_contexts: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Add the anchor hash as ``core``, splitting hot keys until each has at most ``max_contexts`` rows.

    Each pass extends skewed anchors halfway to the window length. At full length, all contexts of an anchor are equal.
    """
    completed, anchor_bytes = [], sampling.depth
    while True:
        anchor_hash = F.xxhash64(F.substring("text", F.col("lead") + 1, anchor_bytes))
        contexts = scratch.store(contexts.withColumn("core", anchor_hash), "stretches")
        hot_keys = broadcast_if_small(
            contexts.groupBy("core")
            .count()
            .filter(F.col("count") > max_contexts)
            .select("core")
        )
        if hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, completed, contexts)
        completed.append(contexts.join(hot_keys, "core", "left_anti"))
        extra_bytes = (sampling.min_bytes - anchor_bytes + 1) // 2
        contexts = _extend_anchors(
            contexts.join(hot_keys, "core", "left_semi"),
            extra_bytes,
            sampling.min_bytes,
        )
        anchor_bytes += extra_bytes


def _compute_ranks_and_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort rank of each byte row and the longest common prefix (LCP) array, indexed by rank."""
    padded = np.pad(rows, ((0, 0), (0, 1)))
    order = np.argsort(padded.view(f"S{padded.shape[1]}").ravel())
    sorted_rows = padded[order]
    mismatches = sorted_rows != np.roll(sorted_rows, 1, axis=0)
    mismatches[:, -1] = True
    return np.argsort(order), mismatches.argmax(axis=1)


def _find_unique_windows_in_batch(
    contexts: pa.RecordBatch, sampling: SamplingConfig
) -> pa.RecordBatch:
    """Return the ranges of windows that occur exactly once in these contexts.

    Each window is split at the start of its anchor into a reversed prefix and a suffix. It is a duplicate if and
    only if another window falls in the same LCP interval in both sort orders.
    """
    window_size = sampling.min_bytes
    max_lead = sampling.min_bytes - sampling.depth
    data, bounds = get_byte_buffer(contexts["text"])
    lead = contexts["lead"].to_numpy()
    min_lead = lead - (np.diff(bounds) - window_size)
    # Aligned rows can include bytes from adjacent contexts, but a context's own windows never cover them.
    aligned = sliding_window_view(
        np.pad(data, (max_lead, window_size)), max_lead + window_size
    )[bounds[:-1] + lead]
    suffix_rank, suffix_lcp = _compute_ranks_and_lcp(aligned[:, max_lead:])
    prefix_rank, prefix_lcp = _compute_ranks_and_lcp(aligned[:, :max_lead][:, ::-1])

    unique_mask = np.zeros((len(lead), max_lead + 3), np.int8)
    for prefix_len in range(max_lead + 1):
        active_rows = np.flatnonzero((min_lead <= prefix_len) & (prefix_len <= lead))
        suffix_interval = np.cumsum(suffix_lcp < window_size - prefix_len)[
            suffix_rank[active_rows]
        ]
        prefix_interval = np.cumsum(prefix_lcp < prefix_len)[prefix_rank[active_rows]]
        group_ids = (
            pa.array(suffix_interval * ROW_OFFSET_STRIDE + prefix_interval)
            .dictionary_encode()
            .indices.to_numpy()
        )
        unique_mask[active_rows, max_lead - prefix_len + 1] = (
            np.bincount(group_ids)[group_ids] == 1
        )
    unique_mask[contexts["copies"].to_numpy() > 1] = 0

    rows, run_bounds = np.nonzero(np.diff(unique_mask, axis=1))
    offsets = (
        contexts["start"].to_numpy()[rows] + lead[rows] - max_lead + run_bounds
    ).astype(np.int32)
    return pa.record_batch(
        [contexts["doc_id"].take(rows[::2]), offsets[::2], offsets[1::2]],
        names=SPAN_COLUMNS,
    )


def _find_unique_windows(contexts: DataFrame, sampling: SamplingConfig) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_batches_by_size(batches):
            (rows,) = (
                pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
            )
            anchor_hashes = rows["core"].to_numpy()
            last_group_start = int(np.searchsorted(anchor_hashes, anchor_hashes[-1]))
            if last_group_start:
                yield _find_unique_windows_in_batch(
                    rows.slice(0, last_group_start), sampling
                )
            pending = [rows.slice(last_group_start)]
        yield from (_find_unique_windows_in_batch(rows, sampling) for rows in pending)

    return (
        contexts.repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(scan_partition, SPAN_SCHEMA)
    )


def _collect_ranges_by_document(ranges: DataFrame, output_col: str) -> DataFrame:
    return ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias(output_col)
    )


def _compute_duplicate_spans(
    candidates: DataFrame, unique_windows: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the byte ``spans`` covered by candidate windows that are not unique."""

    def subtract_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offsets = np.arange(len(batch) + 1) * ROW_OFFSET_STRIDE
            starts, stops = merge_ranges(
                *_flatten_ranges(batch["suspect"], row_offsets[:-1])
            )
            gap_starts, gap_stops = merge_ranges(
                *_flatten_ranges(batch["unique"], row_offsets[:-1])
            )
            starts, stops = np.sort(np.append(starts, gap_stops)), np.sort(
                np.append(stops, gap_starts)
            )
            starts, stops = merge_ranges(
                starts[starts < stops], stops[starts < stops] + min_bytes - 1
            )
            spans = [
                (offsets % ROW_OFFSET_STRIDE).astype(np.int32)
                for offsets in (starts, stops)
            ]
            spans = list_array(
                pa.StructArray.from_arrays(spans, ["start", "stop"]),
                np.searchsorted(starts, row_offsets),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    joined = candidates.join(
        _collect_ranges_by_document(unique_windows, "unique"), "doc_id", "left"
    )
    joined = joined.withColumn(
        "unique", F.coalesce("unique", F.array().cast(SPANS_TYPE))
    )
    return joined.mapInArrow(
        subtract_ranges, f"doc_id long, spans {SPANS_TYPE}"
    ).filter(F.size("spans") > 0)


def find_duplicate_spans(
    index: SuffixIndex,
    docs: DataFrame,
    stretches_per_core: int = MAX_CONTEXTS_PER_ANCHOR,
) -> DataFrame:
    """Return ``doc_id`` and the sorted, maximal duplicate byte ``spans`` for each indexed document that has any."""
    with scratch_space(docs.sparkSession) as scratch:
        candidates = scratch.store(
            _collect_ranges_by_document(index.matches(), "suspect"), "suspects"
        )
        contexts = _split_skewed_anchors(
            _extract_suffix_contexts(docs, candidates, index.sampling),
            index.sampling,
            stretches_per_core,
            scratch,
        )
        spans = _compute_duplicate_spans(
            candidates,
            _find_unique_windows(contexts, index.sampling),
            index.sampling.min_bytes,
        )
        return materialize_result(spans, "repeated_spans")


def _split_by_id_range(docs: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split documents into ID ranges with similar row counts. Range filters let scans skip unrelated files."""
    doc_id = F.col("doc_id")
    quantiles = [i / batches for i in range(1, batches)]
    split_points = (
        docs.agg(F.approx_percentile(doc_id, quantiles)).first()[0]
        if quantiles
        else None
    ) or []
    for low, high in pairwise([None, *sorted(set(split_points)), None]):
        filtered = docs if low is None else docs.filter(doc_id > low)
        yield filtered if high is None else filtered.filter(doc_id <= high)


def repeated_spans(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig(), batches: int = 4
) -> DataFrame:
    """Build a new index over the corpus in ``batches`` and run :func:`find_duplicate_spans` on it.

    A byte is a duplicate if a window covering it also occurs elsewhere, in the same document or another. Null texts
    and texts shorter than a window have no spans. Rows with a null ID are ignored. Rows that share an ID count as
    separate occurrences but get the same spans; if their texts differ, only spans duplicated in each are returned.
    """
    with scratch_space(docs.sparkSession) as scratch:
        index = SuffixIndex(docs.sparkSession, scratch.folder, sampling)
        for batch in _split_by_id_range(docs.select("doc_id", "text"), batches):
            index.add(batch)
        return find_duplicate_spans(index, docs)


def _text_outside_spans(spans: Column, whole_characters: bool) -> Column:
    """Return ``text`` with the spans removed. Valid UTF-8 is guaranteed only with ``whole_characters``."""

    def remove_spans(data: Column) -> Column:
        def align_offset(offset: Column, step: int) -> Column:
            if not whole_characters:
                return offset
            positions = (offset + distance * step for distance in range(4))
            char_starts = (
                F.when(~F.substring(data, pos + 1, 1).between(*CONTINUATION_BYTES), pos)
                for pos in positions
            )
            return F.coalesce(*char_starts, offset)

        def slice_text(start: Column, stop: Column) -> Column:
            return F.substring(
                data,
                align_offset(start, 1) + 1,
                align_offset(stop, -1) - align_offset(start, 1),
            ).cast("string")

        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.octet_length(data))
        return F.array_join(F.zip_with(starts, stops, slice_text), "")

    return let(text_bytes(), remove_spans)


def remove_byte_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans`` and the ``kept`` bytes for each row. Null text is treated as empty."""
    doc_spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    remaining_bytes = _text_outside_spans(doc_spans, whole_characters=False).cast(
        "binary"
    )
    joined = docs.select("doc_id", "text").join(
        prevent_broadcast(spans), "doc_id", "left"
    )
    n_bytes = F.octet_length(text_bytes()).cast("long")
    return joined.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        doc_spans.alias("spans"),
        remaining_bytes.alias("kept"),
    )


def remove_text_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans, and any characters they split, from ``text``. Drop rows that the removal leaves blank."""
    joined = docs.alias("doc").join(
        prevent_broadcast(spans).alias("repeat"), "doc_id", "left"
    )
    doc_spans = F.col("repeat.spans")
    text = (
        F.when(doc_spans.isNull(), F.col("text"))
        .otherwise(_text_outside_spans(doc_spans, whole_characters=True))
        .alias("text")
    )
    columns = (
        text if name == "text" else F.col(f"doc.`{name}`") for name in docs.columns
    )
    return joined.filter(doc_spans.isNull() | text.rlike(r"\S")).select(*columns)
