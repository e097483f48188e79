"""Exact SentencePiece token counts, with large documents encoded in overlapping chunks across the cluster.

A chunk's first and last tokens can differ from those of the full text. Adjacent chunks are therefore spliced
inside their overlap, at a shared token boundary that is provably stable: no vocabulary piece contains the
character pair around it, so no token can span it in any context.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from firmatlas.llm.arrays import split_batches_by_size, to_python_list
from firmatlas.llm.expressions import sanitized_text
from firmatlas.llm.scratch import scratch_space, materialize_result
from firmatlas.llm.sharing import share

SPACE_MARK = "▁"
BATCH_BYTES = 1 << 20
CHUNK_GROWTH_FACTOR = 8
# Synthetic text that detects any normalization of case, width, accents or whitespace.
PROBE_TEXT = "A  ｆ\té\n ﬁ "
SPLICES_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("row_key", "start", "head", "tail", "n_tokens")]
)


class _TokenizerModel:
    def __init__(self, path: str) -> None:
        self.processor = processor = SentencePieceProcessor(model_file=path)
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        regular_ids = (
            piece_id
            for piece_id in range(processor.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        )
        pieces = map(processor.id_to_piece, regular_ids)
        self.inner_pairs = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }
        self.reads_text_as_is = processor.normalize(PROBE_TEXT).removeprefix(
            SPACE_MARK
        ) == PROBE_TEXT.replace(" ", SPACE_MARK)

    def _stable_token(
        self, text: str, starts: list[int], low: int, high: int
    ) -> int | None:
        """Return the index of the first token starting at a stable boundary strictly between two offsets, or None."""
        token_indices = range(bisect_left(starts, low + 1), bisect_left(starts, high))
        pairs = (
            text[starts[i] - 1 : starts[i] + 1].replace(" ", SPACE_MARK)
            for i in token_indices
        )
        return next(
            (
                i
                for i, pair in zip(token_indices, pairs)
                if pair not in self.inner_pairs
            ),
            None,
        )

    def splice(
        self, row_key: int, start: int, is_last: bool, text: str, overlap: int
    ) -> dict:
        """Return a chunk's splice points as document offsets (``head``, ``tail``) and the token count between them."""
        starts = [
            begin
            for begin, _ in self.processor.encode_as_offset_mapping(text)["offsets"]
        ] + [len(text)]
        head_idx = self._stable_token(text, starts, 0, overlap) if start else 0
        tail_idx = (
            len(starts) - 1
            if is_last
            else self._stable_token(text, starts, len(text) - overlap, len(text))
        )
        if head_idx is None or tail_idx is None:
            return {"row_key": row_key, "start": start}
        head = start + starts[head_idx]
        tail = start + starts[tail_idx]
        return {
            "row_key": row_key,
            "start": start,
            "head": head,
            "tail": tail,
            "n_tokens": tail_idx - head_idx,
        }


def _count_single_chunk_tokens(
    docs: DataFrame, model: Broadcast, max_chars: int
) -> DataFrame:
    """Return each row with its ``n_tokens``, or with its ``text`` if it exceeds ``max_chars`` and can be chunked."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            texts, encode = to_python_list(batch["text"]), model.value.processor.encode
            deferred_texts = [
                text if len(text) > max_chars and model.value.reads_text_as_is else None
                for text in texts
            ]
            counts = [
                None if deferred else len(encode(text))
                for text, deferred in zip(texts, deferred_texts)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "text": pa.array(deferred_texts, pa.string()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long, text string"
    )


def _count_multi_chunk_tokens(
    large_docs: DataFrame, model: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` for each ``row_key``, or null if any two adjacent chunks have no common stable boundary."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            for key, text in zip(
                batch["row_key"].to_pylist(), to_python_list(batch["text"])
            ):
                starts = range(0, max(len(text) - overlap, 1), stride)
                yield pa.record_batch(
                    {
                        "row_key": [key] * len(starts),
                        "start": list(starts),
                        "is_last": [start == starts[-1] for start in starts],
                        "text": [
                            text[start : start + stride + overlap] for start in starts
                        ],
                    }
                )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            splices = [
                model.value.splice(**chunk, overlap=overlap)
                for chunk in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(splices, SPLICES_SCHEMA)

    chunks = large_docs.select("row_key", "text").mapInArrow(
        split_into_chunks, "row_key long, start long, is_last boolean, text string"
    )
    schema = ", ".join(f"{name} long" for name in SPLICES_SCHEMA.names)
    splices = chunks.repartition("row_key", "start").mapInArrow(encode_chunks, schema)
    prev_tail = F.lag("tail", default=0).over(
        Window.partitionBy("row_key").orderBy("start")
    )
    checked = splices.withColumn(
        "aligned", F.coalesce(F.col("head") == prev_tail, F.lit(False))
    )
    return checked.groupBy("row_key").agg(
        F.when(F.bool_and("aligned"), F.sum("n_tokens")).alias("n_tokens")
    )


def count_tokens(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for the ``text`` of each row, excluding special tokens.

    If a document's chunks cannot be aligned, as in a long run of one letter, it is retried with larger overlaps, at
    worst as a single chunk. Boundary stability is not guaranteed for models that normalize text, so chunking is
    disabled for them. Null text is treated as empty and has no tokens. Null and duplicate IDs are preserved.
    """
    if overlap_chars < 2 or chunk_chars < overlap_chars:
        raise ValueError(
            "chunks must overlap by at least two characters, and by no more than their length"
        )
    model = share(docs.sparkSession, _TokenizerModel(model_path))
    with scratch_space(docs.sparkSession) as scratch:
        initial_counts = _count_single_chunk_tokens(
            docs, model, chunk_chars + overlap_chars
        )
        initial_counts = scratch.store(
            initial_counts.withColumn("row_key", F.monotonically_increasing_id()),
            "counts",
        )
        columns = ["doc_id", "n_bytes", "n_tokens"]
        result = initial_counts.filter("n_tokens IS NOT NULL").select(columns)
        pending, overlap = (
            initial_counts.filter("n_tokens IS NULL").drop("n_tokens"),
            overlap_chars,
        )
        while not pending.isEmpty():
            counts = scratch.store(
                _count_multi_chunk_tokens(
                    pending, model, max(chunk_chars, 2 * overlap), overlap
                ),
                "spliced",
            )
            result = result.union(
                pending.join(counts.filter("n_tokens IS NOT NULL"), "row_key").select(
                    columns
                )
            )
            failed = counts.filter("n_tokens IS NULL")
            if failed.isEmpty():
                break
            pending, overlap = (
                scratch.store(pending.join(failed, "row_key", "left_semi"), "huge"),
                overlap * CHUNK_GROWTH_FACTOR,
            )
        return materialize_result(result, "token_counts")
