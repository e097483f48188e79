"""Tests for exact substring deduplication against brute-force sliding-window counts."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.llm import queries, repeats, suffix_index
from firmatlas.llm.arrays import get_byte_buffer
from firmatlas.llm.suffix_index import SuffixIndex
from firmatlas.llm.suffix_sampling import SamplingConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    mutate_text,
    get_executed_plan,
    generate_text,
)
from tests.support.rows import assert_same_rows, collect_rows, table

SHORT_SAMPLING = SamplingConfig(min_bytes=24, depth=8)


def brute_force_repeated_spans(rows, window_size):
    """Yield each document's ID, byte length, repeated spans and the bytes outside those spans."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + window_size]
        for _, data in encoded_docs
        for i in range(len(data) - window_size + 1)
    )
    for doc_id, data in encoded_docs:
        keep_mask = bytearray(b"\1" * len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                keep_mask[i : i + window_size] = bytes(window_size)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        yield doc_id, len(data), spans, bytes(itertools.compress(data, keep_mask))


def collect_span_removal_results(docs, spans):
    rows = collect_rows(repeats.remove_byte_spans(docs, spans))
    return [
        (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in rows
    ]


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = brute_force_repeated_spans(
        collect_rows(queries.read_documents(spark, sample.folder), "doc_id", "text"),
        200,
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in rows
    ]
    assert_same_rows(queries.repeated_passages(spark, sample.folder), expected)


def test_edge_case_texts_and_passages_at_length_threshold(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, inner_repeat, split_text, long_text = (
        generate_text(rng, 50_000)[:size] for size in (200, 199, 260, 300, 200_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            at_threshold,
            f"<{at_threshold}>",
            f"({below_threshold})",
            f"[{below_threshold}]",
            f"{inner_repeat}|{generate_text(rng, 9)}|{inner_repeat}",
        ),
        *(
            split_text[:150],
            split_text[150:],
            split_text,
            "a" * 200,
            "b" * 201,
            "c" * 150_000,
            "né " * 5000,
            "\0" * 300,
        ),
        *(long_text, mutate_text(rng, long_text, 600)),
    ]
    docs = make_corpus(spark, texts)
    assert_same_rows(
        collect_span_removal_results(docs, repeats.repeated_spans(docs, batches=2)),
        brute_force_repeated_spans(enumerate(texts), 200),
    )


def test_reopened_index_merges_equal_levels_and_splits_skewed_groups(spark, tmp_path):
    rng = random.Random(2)

    def generate_noise(length_limit):
        return "".join(rng.choices("ab", k=rng.randrange(length_limit)))

    frequent_phrases = ["a frequent line", "a passage that is long enough to go"]
    texts = [
        generate_noise(14) + rng.choice(frequent_phrases) + generate_noise(14)
        for _ in range(150)
    ]
    texts += [generate_noise(200) for _ in range(100)]
    rng.shuffle(texts)
    docs, level_counts = make_corpus(spark, texts), []
    for batch_start in range(0, 250, 50):
        index = SuffixIndex(spark, f"{tmp_path}/the index", SHORT_SAMPLING, shards=3)
        index.add(docs.filter(docs.doc_id.between(batch_start, batch_start + 49)))
        level_counts.append(len(index.levels))
    assert level_counts == [1, 1, 2, 1, 2]
    spans = repeats.find_duplicate_spans(index, docs, stretches_per_core=3)
    assert_same_rows(
        collect_span_removal_results(docs, spans),
        brute_force_repeated_spans(enumerate(texts), SHORT_SAMPLING.min_bytes),
    )

    for transform in (
        suffix_index._find_cross_level_matches,
        suffix_index._merge_levels,
    ):
        plan = get_executed_plan(transform(*map(index._read_level, index.levels)))
        assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_duplicate_rows_count_as_repeats_and_null_id_rows_are_unchanged(spark):
    duplicate_text = "This row is in the table two times."
    null_id_text = "This row has no id at all, twice."
    docs = make_corpus(
        spark,
        [duplicate_text, duplicate_text, null_id_text, null_id_text],
        [7, 7, None, None],
    )
    actual = [
        (doc_id, remaining)
        for doc_id, _, _, remaining in collect_span_removal_results(
            docs, repeats.repeated_spans(docs, SHORT_SAMPLING, batches=1)
        )
    ]
    assert_same_rows(actual, [(7, b""), (None, null_id_text.encode())] * 2)


def test_id_collision_does_not_affect_other_documents(spark):
    rng = random.Random(3)
    texts = [
        "ab" * 2000,
        "short",
        *(
            generate_text(rng, 5) + " a common line " + generate_text(rng, 5)
            for _ in range(40)
        ),
    ]
    ids = [0, 0, *range(1, 41)]
    docs = make_corpus(spark, texts, ids)
    unique_id_rows = [
        row
        for row in collect_span_removal_results(
            docs, repeats.repeated_spans(docs, SHORT_SAMPLING, batches=1)
        )
        if row[0]
    ]
    assert_same_rows(
        unique_id_rows,
        [
            row
            for row in brute_force_repeated_spans(
                zip(ids, texts), SHORT_SAMPLING.min_bytes
            )
            if row[0]
        ],
    )


def test_empty_table(spark):
    assert (
        collect_span_removal_results(
            make_corpus(spark, []), repeats.repeated_spans(make_corpus(spark, []))
        )
        == []
    )


def test_span_removal_respects_utf8_boundaries_and_drops_only_emptied_rows(spark):
    docs = make_corpus(spark, ["aé日😀z", "gone ", None, "", "日日日"])
    spans = [(0, [{"start": 2, "stop": 7}]), (1, [{"start": 0, "stop": 4}])]
    spans += [(4, [{"start": 0, "stop": 1}, {"start": 2, "stop": 4}])]
    result = repeats.remove_text_spans(
        docs, table(spark, f"doc_id long, spans {repeats.SPANS_TYPE}", spans)
    )
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "text"), [(0, "az"), (2, None), (3, ""), (4, "日")]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=5))
def test_samples_one_suffix_per_window_at_same_offset_for_identical_windows(texts):
    data, bounds = get_byte_buffer(pa.array(texts * 2))
    offset_by_window, window_starts = {}, []
    for _, offset, start, stop in (
        suffix
        for chunk in SHORT_SAMPLING.sample(data, bounds)
        for suffix in zip(*chunk)
    ):
        window_starts += range(start, stop)
        for i in range(start, stop):
            assert 0 <= offset - i <= SHORT_SAMPLING.min_bytes - SHORT_SAMPLING.depth
            assert (
                offset_by_window.setdefault(
                    data[i : i + SHORT_SAMPLING.min_bytes].tobytes(), offset - i
                )
                == offset - i
            )
    assert window_starts == list(
        itertools.chain(*map(range, bounds, bounds[1:] - SHORT_SAMPLING.min_bytes + 1))
    )
