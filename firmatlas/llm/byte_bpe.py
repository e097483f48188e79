"""Byte-level BPE with merging and decoding implemented as Spark expressions over a literal vocabulary.

Applying merges is expensive, so words that recur in the corpus are encoded once up front and their ids are
broadcast in a size-limited lookup table. All other words are encoded inline.
The document text is never shuffled.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.arrays import split_batches_by_size, list_array, to_python_list
from firmatlas.llm.expressions import nested_literal, let, sanitized_text
from firmatlas.llm.lexicon import (
    IDS_TYPE,
    Lexicon,
    split_into_fragments,
    gather_and_flatten,
)
from firmatlas.llm.scratch import scratch_space
from firmatlas.llm.sharing import share
from firmatlas.workspace import get_target_parallelism

# The published pre-tokenization regex for GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PLAIN_WORD = r"^ ?\p{L}+$"
BATCH_BYTES = 8 << 20
TOKENS_PER_BUCKET = 4
MAX_LEXICON_WORD_LENGTH = 24
MAX_FOLD_WORD_LENGTH = 512


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to rank. The rank is the token id, and lower ranks merge first."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank every single byte")

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, lines))
                }
            )


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    """Map hex-encoded tokens to ranks. Spark map lookups are linear, so the map is split into small hash buckets."""
    buckets = [{} for _ in range(len(vocabulary.ranks) // TOKENS_PER_BUCKET)]
    for token, rank in vocabulary.ranks.items():
        key = token.hex().upper()
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = rank
    return nested_literal(buckets, "array<map<string,int>>")


def _apply_bpe_merges(hex_word: Column, rank_map: Column) -> Column:
    """Apply BPE merges as a fold whose state holds the token boundaries and the rank of the pair at each boundary."""

    def lookup_rank(token: Column) -> Column:
        return rank_map[(F.crc32(token) % F.size(rank_map)).cast("int")][token]

    def rank_between(start: Column, stop: Column) -> Column:
        return lookup_rank(F.substring(hex_word, start, stop - start))

    def build_state(
        boundaries: Column, resolve_rank: Callable[[Column, Column], Column]
    ) -> Column:
        ranks = F.transform(
            boundaries,
            lambda _, i: resolve_rank(
                i, rank_between(F.get(boundaries, i - 1), F.get(boundaries, i + 1))
            ),
        )
        return F.array(boundaries, ranks)

    def merge_best_pair(state: Column, _: Column) -> Column:
        boundaries, ranks = state[0], state[1]

        def merge_at(best_index: Column) -> Column:
            def update_rank(i: Column, new_rank: Column) -> Column:
                return (
                    F.when(i > best_index, ranks[i + 1])
                    .when(i < best_index - 1, ranks[i])
                    .otherwise(new_rank)
                )

            merged = let(
                F.array_remove(boundaries, boundaries[best_index]),
                lambda remaining: build_state(remaining, update_rank),
            )
            return F.when(best_index.isNull(), state).otherwise(merged)

        return let(
            (F.array_position(ranks, F.array_min(ranks)) - 1).cast("int"), merge_at
        )

    def to_token_ids(final_state: Column) -> Column:
        return F.transform(
            F.array_remove(final_state[0], 1),
            lambda stop, i: rank_between(final_state[0][i], stop),
        )

    def run_merges(boundaries: Column) -> Column:
        return F.aggregate(
            boundaries,
            build_state(boundaries, lambda _, new_rank: new_rank),
            merge_best_pair,
            to_token_ids,
        )

    word_rank = lookup_rank(hex_word)
    byte_boundaries = F.sequence(F.lit(1), F.octet_length(hex_word) + 1, F.lit(2))
    return F.when(word_rank.isNotNull(), F.array(word_rank)).otherwise(
        let(byte_boundaries, run_merges)
    )


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a word as token ids by merging the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
    return let(
        _build_rank_map(vocabulary),
        lambda ranks: let(
            F.hex(word), lambda hex_word: _apply_bpe_merges(hex_word, ranks)
        ),
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null input returns null; a null or unknown id becomes the replacement character."""
    tokens = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    token_table = nested_literal(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], "array<binary>"
    )
    # Only strings can be concatenated in linear time. The casts preserve the bytes even if they are invalid UTF-8.
    decoded_tokens = F.transform(
        ids, lambda token_id: F.get(token_table.cast("array<string>"), token_id)
    )
    return F.array_join(decoded_tokens, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


def encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the merges of :func:`encode_word` using a heap, for words where the quadratic fold would stall a task."""
    size = len(word)
    next_boundary = list(range(1, size + 2))
    prev_boundary = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = next_boundary[start]
        if not middle or next_boundary[middle] != stop:
            continue
        next_boundary[start], next_boundary[middle], prev_boundary[stop] = (
            stop,
            0,
            start,
        )
        for begin, end in ((prev_boundary[start], stop), (start, next_boundary[stop])):
            if (
                begin >= 0
                and end <= size
                and (rank := ranks.get(word[begin:end])) is not None
            ):
                heapq.heappush(heap, (rank, begin, end))
    return [
        ranks[word[start:stop]]
        for start, stop in enumerate(next_boundary[:size])
        if stop
    ]


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct ``SPLIT_PATTERN`` matches, every match as an index into them, and the per-text offsets."""
    fragments, offsets = split_into_fragments(texts)
    distinct = fragments.dictionary
    mixed_indices = np.flatnonzero(
        ~pc.match_substring_regex(distinct, PLAIN_WORD).to_numpy(zero_copy_only=False)
    )
    matches = list(
        map(
            regex.compile(SPLIT_PATTERN).findall,
            to_python_list(distinct.take(mixed_indices)),
        )
    )
    take_indices = np.arange(len(distinct))
    take_indices[mixed_indices] = len(distinct) + np.arange(len(mixed_indices))
    fragment_words = [
        list_array(distinct, np.arange(len(distinct) + 1)),
        pa.array(matches, pa.list_(pa.string())),
    ]
    fragment_words = pa.concat_arrays(fragment_words).take(take_indices)
    words = fragment_words.values.dictionary_encode()
    return words.dictionary, *gather_and_flatten(
        list_array(words.indices, fragment_words.offsets.to_numpy()),
        fragments.indices,
        offsets,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, BATCH_BYTES):
        words, word_indices, _ = pretokenize(batch["text"])
        yield pa.record_batch(
            {"word": words, "n": np.bincount(word_indices, minlength=len(words))}
        )


def _build_frequent_word_lexicon(
    texts: DataFrame, vocabulary: Vocabulary, max_words: int
) -> Lexicon:
    """Pre-encode recurring words, taking as many of the top log2 frequency buckets as fit in ``max_words``."""
    counts = texts.mapInArrow(_count_words, "word string, n long").filter(
        F.octet_length("word") <= MAX_LEXICON_WORD_LENGTH
    )
    recurring = (
        counts.groupBy("word")
        .agg(F.floor(F.log2(F.sum("n"))).alias("octave"))
        .filter("octave > 0")
    )
    with scratch_space(texts.sparkSession) as scratch:
        recurring = scratch.store(recurring, "words")
        bucket_sizes = dict(
            sorted(recurring.groupBy("octave").count().collect(), reverse=True)
        )
        top_buckets = [
            bucket
            for bucket, total in zip(bucket_sizes, accumulate(bucket_sizes.values()))
            if total <= max_words
        ]
        frequent_words = recurring.filter(
            F.col("octave").isin(top_buckets)
        ).repartition(2 * get_target_parallelism(texts.sparkSession))
        table = frequent_words.select(
            "word", encode_word(F.col("word"), vocabulary).alias("ids")
        ).toArrow()
    return Lexicon(
        table["word"].combine_chunks().cast(pa.string()),
        table["ids"].combine_chunks().cast(IDS_TYPE),
    )


def _look_up_words(
    batch: pa.RecordBatch, lexicon: Lexicon, vocabulary: Vocabulary
) -> pa.RecordBatch:
    """Split each text into ``known`` segments of token ids, with one unencoded ``rare`` word between each pair."""
    words, word_indices, offsets = pretokenize(batch["text"])
    ids = lexicon.look_up(words)
    long_words = words.filter(pc.greater(pc.binary_length(words), MAX_FOLD_WORD_LENGTH))
    if len(long_words):
        long_word_ids = [
            encode_long_word(word.encode(), vocabulary.ranks)
            for word in to_python_list(long_words)
        ]
        ids = pc.coalesce(
            ids, Lexicon(long_words, pa.array(long_word_ids, IDS_TYPE)).look_up(words)
        )
    rare_positions = np.flatnonzero(
        ids.is_null().to_numpy(zero_copy_only=False)[word_indices]
    )
    rare_offsets = np.searchsorted(rare_positions, offsets)
    known_segments = list_array(
        *gather_and_flatten(
            ids, word_indices, np.sort(np.concatenate([offsets, rare_positions]))
        )
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "known": list_array(known_segments, rare_offsets + np.arange(len(offsets))),
            "rare": list_array(words.take(word_indices[rare_positions]), rare_offsets),
        }
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_shared_words: int = 2_000_000
) -> DataFrame:
    """Tokenize each row's ``text`` without special tokens, returning ``doc_id`` and ``ids``.

    ``max_shared_words`` limits the broadcast lookup table and affects only performance. Null text is treated as
    empty and yields no tokens. Null and duplicate ``doc_id`` values pass through unchanged.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    lexicon = _build_frequent_word_lexicon(
        texts.select("text"), vocabulary, max_shared_words
    )
    broadcast = share(docs.sparkSession, (lexicon, vocabulary))

    def look_up_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _look_up_words(batch, *broadcast.value)
            for batch in split_batches_by_size(batches, BATCH_BYTES)
        )

    def append_rare_word(known_ids: Column, word: Column) -> Column:
        return F.when(word.isNull(), F.array(known_ids)).otherwise(
            F.array(known_ids, encode_word(word, vocabulary))
        )

    partially_encoded = texts.mapInArrow(
        look_up_batches, "doc_id long, known array<array<int>>, rare array<string>"
    )
    return partially_encoded.select(
        "doc_id",
        F.flatten(F.flatten(F.zip_with("known", "rare", append_rare_word))).alias(
            "ids"
        ),
    )
