"""Tests that the block reader round-trips records regardless of block boundaries."""

import csv
import io
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.sources import delimited
from tests.support.dumps import make_member

COLUMN_POSITIONS = {"a": 0, "c": 2, "absent": None}


def read(data, block_bytes, width=3):
    blocks = delimited.iter_record_blocks(io.BytesIO(data), "a.csv", ";", block_bytes)
    tables = delimited.parse_records(blocks, ";", width, COLUMN_POSITIONS)
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


@settings(max_examples=300, deadline=None, database=None)
@given(
    rows=st.lists(
        st.lists(st.text('ab;"\n\r\\ é\N{BYTE ORDER MARK}', max_size=4), max_size=4),
        max_size=8,
    ),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    last_line_ends=st.booleans(),
    block_bytes=st.integers(1, 40),
    width=st.integers(1, 4),
)
def test_round_trip(rows, quoting, last_line_ends, block_bytes, width):
    data = make_member(rows, "utf-8", quoting=quoting, lineterminator="\r\n")
    padded = [(len(row), [*row, "", ""]) for row in rows if row]
    expected = [
        (row_no, size, row[0] or None, row[2] or None, None)
        for row_no, (size, row) in enumerate(padded, start=1)
    ]
    assert read(data if last_line_ends else data[:-2], block_bytes, width) == expected


def test_bare_carriage_return_does_not_terminate_record():
    assert read(b"a\rb;;c\r\nd\re\n", 100) == [
        (1, 3, "a\rb", "c", None),
        (2, 1, "d\re", None, None),
    ]


def test_null_like_strings_are_preserved():
    assert read(b'NA;;"null"\n', 100) == [(1, 3, "NA", "null", None)]


def test_unescaped_quote_does_not_merge_records_or_inflate_blocks():
    data = b'5" pipe;b;c\n' + b'a;b;"two\nlines"\n' * 200
    assert read(data, 16) == [(1, 3, '5" pipe', "c", None)] + [
        (row_no, 3, "a", "two\nlines", None) for row_no in range(2, 202)
    ]
    assert (
        max(map(len, delimited.iter_record_blocks(io.BytesIO(data), "a.csv", ";", 16)))
        < 100
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    text=st.text('a;"\n', max_size=60),
    block_bytes=st.integers(1, 30),
    tail_bytes=st.integers(1, 10),
)
def test_blocks_align_with_record_boundaries_despite_malformed_quoting(
    text, block_bytes, tail_bytes
):
    def parse_csv(data):
        return list(
            filter(
                None, csv.reader(io.StringIO(data.decode(), newline=""), delimiter=";")
            )
        )

    with mock.patch.object(delimited, "FIRST_TAIL_BYTES", tail_bytes):
        blocks = list(
            delimited.iter_record_blocks(
                io.BytesIO(text.encode()), "a.csv", ";", block_bytes
            )
        )
        assert [row for block in blocks for row in parse_csv(block)] == parse_csv(
            text.encode()
        )
        assert read(text.encode(), block_bytes) == read(text.encode(), 1000)


def test_quote_after_bom_opens_quoted_field():
    data = make_member([["a\nb;"], ["c"]], "utf-8-sig")
    for block_bytes in range(1, len(data)):
        first_block, *_ = delimited.iter_record_blocks(
            io.BytesIO(data), "a.csv", ";", block_bytes
        )
        assert first_block.startswith(b"\n" + data[:10])


def test_20_mb_multiline_field_is_not_split():
    value = ("x" * 999 + "\n") * 20_000
    rows = read(
        make_member([["a", "", "b"], ["c", "", value], ["d", "", "e"]]),
        delimited.BLOCK_BYTES,
    )
    assert [row[2:4] for row in rows] == [("a", "b"), ("c", value), ("d", "e")]


def test_oversized_record_raises_with_file_name(monkeypatch):
    monkeypatch.setattr(delimited, "LONGEST_RECORD_BYTES", 64)
    with pytest.raises(delimited.RecordTooLongError, match="a.csv"):
        read(b'"left open;b;c\n' + b"a;b;c\n" * 200, 16)


def test_reads_large_field_in_record_with_missing_columns():
    value = "x\n" * 200_000
    assert read(make_member([[value]]), 4096) == [(1, 1, value, None, None)]
