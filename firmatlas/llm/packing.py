"""Build training sequences using dataset decomposition (Pouransari et al., 2024).

Each document is split into power-of-two chunks following the binary representation of its token count.
Each chunk becomes a sequence, and sequences of equal length form a bucket that batches are sampled from.
No padding is needed, and no sequence crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmatlas.llm.arrays import (
    binary_array,
    split_batches_by_size,
    sizes_to_offsets,
    to_python_list,
)
from firmatlas.llm.expressions import sanitized_text
from firmatlas.llm.lexicon import (
    IDS_TYPE,
    Lexicon,
    split_into_fragments,
    gather_and_flatten,
)
from firmatlas.llm.scratch import materialize_result
from firmatlas.llm.sharing import share
from firmatlas.workspace import broadcast_if_small

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
LEXICON_BYTES = 48 << 20
TEXTS_PER_CALL = 256
SHARD_BITS = 10
# Synthetic text for detecting tokenizers whose output depends on context across word boundaries.
PROBE_TEXT = "It's one of the few,  e.g. in New York.\n\n  Déjà vu: 12,5 $ a day... \n\tof the 日本語, don't.com\nend "


class _CachingTokenizer:
    """A tokenizer that caches token ids per word. Each Python worker has its own copy."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lexicon = Lexicon()
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" ".join([PROBE_TEXT, *added_tokens, PROBE_TEXT])])
        self.splits_words = np.array_equal(
            self._by_word(probe)[0], self._whole(probe).values.to_numpy()
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = [pa.array([], IDS_TYPE)]
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = to_python_list(texts.slice(start, TEXTS_PER_CALL))
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], IDS_TYPE)
            )
        return pa.concat_arrays(encoded_batches)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        fragments, offsets = split_into_fragments(texts)
        cached_ids = self.lexicon.look_up(fragments.dictionary)
        is_cache_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        new_words = fragments.dictionary.filter(is_cache_miss)
        new_ids = self._whole(new_words)
        self.lexicon.add(new_words, new_ids, LEXICON_BYTES)
        indices = np.where(
            is_cache_miss,
            len(cached_ids) + np.cumsum(is_cache_miss) - 1,
            np.arange(len(cached_ids)),
        )
        return gather_and_flatten(
            pa.concat_arrays([cached_ids, new_ids]).take(indices),
            fragments.indices,
            offsets,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if self.splits_words:
            return self._by_word(texts)
        return gather_and_flatten(
            self._whole(texts), np.arange(len(texts)), np.arange(len(texts) + 1)
        )


def split_into_powers_of_two(
    totals: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each total into powers of two, largest first, and return them with the index of their source total."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = totals[:, None] // powers
    counts[:, 1:] %= 2
    return np.repeat(np.tile(powers, len(totals)), counts.ravel()), np.repeat(
        np.arange(len(totals)), counts.sum(1)
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the ids into power-of-two chunks, without a shuffle.

    Each chunk has ``doc_id``, its ``start`` offset in the document, its ``length``, the document's ``doc_tokens``,
    and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one chunk holding only
    ``end_id``. Every row is treated as a separate document, even if its id is null or duplicated.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    shared_tokenizer = share(docs.sparkSession, _CachingTokenizer(tokenizer_path))

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            token_ids, doc_offsets = shared_tokenizer.value.encode(batch["text"])
            doc_lengths = np.diff(doc_offsets) + 1
            chunk_lengths, doc_indices = split_into_powers_of_two(
                doc_lengths, max_length
            )
            chunk_offsets = sizes_to_offsets(chunk_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1]
                    - sizes_to_offsets(doc_lengths)[doc_indices],
                    "length": chunk_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": binary_array(
                        np.insert(token_ids.astype("<u4"), doc_offsets[1:], end_id),
                        4 * chunk_offsets,
                    ),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        chunk_documents, PIECES_SCHEMA
    )


def bucket_sequences(chunks: DataFrame, seed: int = 0) -> DataFrame:
    """Make each chunk a sequence, adding ``sequence_id``, ``offset`` (always 0) and ``bucket`` (log2 of the length).

    Ids are contiguous from 0 and ordered by bucket, so a batch is a range of ids. Order within a bucket is
    randomized by ``seed`` and does not depend on partitioning. Ids are assigned per shard to avoid numbering
    an entire bucket in a single task.
    """
    sort_key = F.xxhash64("doc_id", "start", F.lit(seed))
    shard_keys = {
        "bucket": F.bit_count(F.col("length") - 1),
        "_shard": F.shiftright(sort_key, 64 - SHARD_BITS),
    }
    passthrough_columns = [
        name
        for name in chunks.columns
        if name not in ("sequence_id", "offset", *shard_keys)
    ]
    sharded = materialize_result(chunks, "pieces").withColumns(shard_keys)
    # A single-partition window is safe here: there are few buckets, each with at most 2 ** SHARD_BITS rows.
    preceding_rows = F.sum("count").over(
        Window.partitionBy(F.lit(0)).orderBy(*shard_keys)
    ) - F.col("count")
    shard_offsets = broadcast_if_small(
        sharded.groupBy(*shard_keys)
        .count()
        .select(*shard_keys, preceding_rows.alias("_first_id"))
    )
    position = (
        F.row_number().over(
            Window.partitionBy(*shard_keys).orderBy(sort_key, "doc_id", "start")
        )
        - 1
    )
    return sharded.join(shard_offsets, list(shard_keys)).select(
        *passthrough_columns,
        (F.col("_first_id") + position).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        "bucket",
    )
