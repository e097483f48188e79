"""Test token counting, byte-level BPE and sequence packing against the reference tokenizer libraries."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from firmatlas.llm import byte_bpe, packing, queries
from firmatlas.llm.lexicon import resolve_tokenizer_path
from firmatlas.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_executed_plan,
    generate_text,
)
from tests.support.rows import assert_same_rows, collect_rows, table

ALPHABET = [
    "the",
    "Ing",
    "é",
    "e\u0301",
    "日",
    "😀",
    "7",
    "'s",
    "'",
    ".",
    ",",
    "!",
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "▁",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(ALPHABET, k=rng.randrange(300))) for _ in range(150)
    ]
    long_runs = [
        "a" * 5001,
        " " * 700 + "x",
        "ab" * 255,
        "-" * 3000,
        "".join(rng.choices("etaoin", k=20_000)),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_runs,
        f"{generate_text(rng, 50)} {'z' * 900} {generate_text(rng, 8000)}",
    ]


@pytest.fixture(scope="module")
def sample_texts(spark, sample):
    return collect_rows(queries.read_documents(spark, sample.folder), "doc_id", "text")


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(
        resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
    )


def make_tiktoken_encoder(vocabulary):
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def make_edge_case_ids(texts):
    return [None, None, 5, 5, *range(6, len(texts)), 5, None]


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(16, 2), (200, 40)])
def test_chunked_token_counts_match_full_text_counts(
    spark, texts, chunk_chars, overlap_chars
):
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    encode = SentencePieceProcessor(model_file=path).encode
    doc_ids = make_edge_case_ids(texts)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert_same_rows(
        count_tokens(
            make_corpus(spark, texts, doc_ids), path, chunk_chars, overlap_chars
        ),
        expected,
    )


def test_sample_token_counts(spark, sample, sample_texts):
    encode = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    ).encode
    counts = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in sample_texts
    ]
    assert_same_rows(
        queries.token_counts(spark, sample.folder),
        [(*row, row[2] > 4096) for row in counts],
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(ALPHABET)).map("".join), min_size=1, max_size=4)
)
def test_pretokenize_matches_split_pattern(batch):
    words, word_indices, offsets = byte_bpe.pretokenize(
        pa.array(["unused", *batch]).slice(1)
    )
    actual = [
        words.take(word_indices[start:stop]).to_pylist()
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(byte_bpe.SPLIT_PATTERN, text) for text in batch]


@pytest.mark.parametrize(
    "name, max_shared_words", [("byte_bpe_50k", 0), ("byte_bpe_multi_50k", 200)]
)
def test_byte_bpe_matches_tiktoken_and_round_trips(
    spark, texts, name, max_shared_words
):
    vocabulary = byte_bpe.Vocabulary.read(resolve_tokenizer_path(f"{name}.tiktoken"))
    doc_ids = make_edge_case_ids(texts)
    encoded_df = byte_bpe.encode(
        make_corpus(spark, texts, doc_ids), vocabulary, max_shared_words
    )
    rows = collect_rows(
        encoded_df.withColumn("decoded", byte_bpe.decode(F.col("ids"), vocabulary))
    )
    encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert_same_rows(
        [(doc_id, tuple(tokens), bytes(decoded)) for doc_id, tokens, decoded in rows],
        expected,
    )


def test_decode_preserves_partial_utf8_and_replaces_unknown_ids(spark, vocabulary):
    ids_df = table(
        spark,
        "ids array<int>",
        [([vocabulary.ranks[b"\xc3"]],), ([-1, 10**6, None],), (None,), ([],)],
    )
    decoded_df = ids_df.select(byte_bpe.decode(F.col("ids"), vocabulary))
    assert collect_rows(decoded_df) == [
        (b"\xc3",),
        ("\ufffd".encode() * 3,),
        (None,),
        (b"",),
    ]


def test_sample_round_trips_without_shuffle(spark, sample, sample_texts, vocabulary):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_tiktoken_encoder(vocabulary)
    encoded = [(doc_id, text, encode(text)) for doc_id, text in sample_texts]
    result_df = queries.byte_bpe_round_trip(spark, sample.folder)
    assert "Exchange " not in get_executed_plan(result_df)
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(result_df, expected)


def assert_chunks_round_trip(chunks, texts, tokenizer, max_length):
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        num_full, remainder = divmod(len(token_ids), max_length)
        lengths = [max_length] * num_full + [
            1 << bit
            for bit in reversed(range(remainder.bit_length()))
            if remainder >> bit & 1
        ]
        doc_chunks = chunks_by_doc[doc_id]
        assert [(chunk.start, chunk.length) for chunk in doc_chunks] == list(
            zip(np.cumsum([0, *lengths]), lengths)
        )
        assert (
            np.frombuffer(b"".join(chunk.ids for chunk in doc_chunks), "<u4").tolist()
            == token_ids
        )
        assert {chunk.doc_tokens for chunk in doc_chunks} == {len(token_ids)}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_have_power_of_two_lengths_and_round_trip(spark, texts, name):
    chunks = packing.tokenize_and_chunk(
        make_corpus(spark, texts),
        resolve_tokenizer_path(name),
        end_id=2,
        max_length=256,
    ).collect()
    assert_chunks_round_trip(
        chunks, texts, Tokenizer.from_file(resolve_tokenizer_path(name)), 256
    )


def test_tokenizer_with_cross_word_merges_encodes_full_texts(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 3}, [("e", " ")]))
    tokenizer.save(f"{tmp_path}/across.json")
    chunks = packing.tokenize_and_chunk(
        make_corpus(spark, ["e e e"]), f"{tmp_path}/across.json", end_id=2
    ).collect()
    assert_chunks_round_trip(chunks, ["e e e"], tokenizer, 4096)


def test_sequence_ids_are_contiguous_by_bucket_regardless_of_partitioning(spark, texts):
    docs_df = make_corpus(spark, texts, make_edge_case_ids(texts))
    chunks_df = packing.tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(queries.PACKING_TOKENIZER), end_id=2
    )
    columns = ("sequence_id", "bucket", "length", "offset", "doc_id", "start")
    baseline, repartitioned = (
        sorted(
            collect_rows(
                packing.bucket_sequences(chunks_df.repartition(num_partitions)),
                *columns,
            )
        )
        for num_partitions in (1, 5)
    )
    assert baseline == repartitioned and [row[0] for row in baseline] == list(
        range(chunks_df.count())
    )
    assert [row[1:4] for row in baseline] == sorted(
        (row[1], 2 ** row[1], 0) for row in baseline
    )


def test_sample_packed_sequences(spark, sample, sample_texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in sample_texts
    }
    chunks = queries.packed_sequences(spark, sample.folder).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )


def test_empty_tables(spark, vocabulary):
    empty_df = make_corpus(spark, [])
    assert (
        count_tokens(
            empty_df, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
        ).count()
        == 0
    )
    assert byte_bpe.encode(empty_df, vocabulary).count() == 0
    chunks_df = packing.tokenize_and_chunk(
        empty_df, resolve_tokenizer_path(queries.PACKING_TOKENIZER), end_id=2
    )
    assert packing.bucket_sequences(chunks_df).count() == 0
