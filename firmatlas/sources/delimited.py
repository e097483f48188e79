"""Parse a stream of delimited text into Arrow tables in bounded memory.

Spark's CSV reader cannot read ZIP archives, number the records in a file or use a different delimiter
per file. Tasks therefore use these helpers to parse files block by block with Arrow's CSV reader.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import compute as arrow_compute
from pyarrow import csv as arrow_csv

BLOCK_BYTES = 2 * 1024 * 1024
LONGEST_RECORD_BYTES = 512 * 1024 * 1024
FIRST_TAIL_BYTES = 4096

LONE_CARRIAGE_RETURN = re.compile(rb"\r(?!\n)")
QUOTE, LINE_FEED = b'"\n'


class RecordTooLongError(Exception):
    """A record is too large for task memory. The job fails rather than truncating or skipping it."""


def _find_unambiguous_record_ends(
    tail: np.ndarray, delimiter: str, starts_outside: bool
) -> np.ndarray:
    """Return the offsets of line feeds known to be outside quotes. ``tail`` must start with a line feed.

    Only an odd-length run of quotes affects the quoting state. After a delimiter or line feed, it toggles the
    state. Anywhere else it either closes a quoted field or is literal text, so what follows is always unquoted.
    """
    quote_edges = np.flatnonzero(np.diff(tail == QUOTE, append=False))
    before_odd_runs = quote_edges[::2][(quote_edges[1::2] - quote_edges[::2]) % 2 == 1]
    at_field_start = np.isin(tail[before_odd_runs], [ord(delimiter), LINE_FEED])
    toggles = before_odd_runs[at_field_start]
    resets = np.append(-1, before_odd_runs[~at_field_start])

    line_feeds = np.flatnonzero(tail == LINE_FEED)
    last_reset = resets[np.searchsorted(resets, line_feeds) - 1]
    in_quotes = (
        np.searchsorted(toggles, line_feeds) - np.searchsorted(toggles, last_reset)
    ) % 2 == 1
    return line_feeds[~in_quotes & (starts_outside | (last_reset >= 0))]


def _find_last_record_end(data: bytes, delimiter: str) -> int:
    """Return the offset of the last unquoted line feed. ``data`` starts with one, so a match always exists."""
    lookback_bytes = FIRST_TAIL_BYTES
    while True:
        start = data.rfind(b"\n", 0, max(len(data) - lookback_bytes, 1))
        ends = _find_unambiguous_record_ends(
            np.frombuffer(data, np.uint8, offset=start),
            delimiter,
            starts_outside=start == 0,
        )
        if len(ends):
            return start + int(ends[-1])
        lookback_bytes *= 16


def iter_record_blocks(
    stream: BinaryIO, name: str, delimiter: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[bytes]:
    """Split the file ``name`` into blocks at record boundaries. Each block starts with an empty line."""
    buffer, is_first_block = b"\n", True
    # Grow the read size with the buffer so that finding the end of a long record takes linear time.
    while chunk := stream.read(read_size := max(block_bytes, len(buffer))):
        if len(buffer) > LONGEST_RECORD_BYTES:
            raise RecordTooLongError(
                f"{name} has a record of over {LONGEST_RECORD_BYTES} bytes; is a quote left open?"
            )
        buffer += chunk
        if len(chunk) < read_size:
            continue
        # Treat the byte order mark as a delimiter during the search, since a field starts right after it.
        has_bom = is_first_block and buffer.startswith(codecs.BOM_UTF8, 1)
        search_buffer = (
            buffer.replace(codecs.BOM_UTF8, 3 * delimiter.encode(), 1)
            if has_bom
            else buffer
        )
        if end := _find_last_record_end(search_buffer, delimiter):
            yield buffer[: end + 1]
            buffer, is_first_block = buffer[end:], False
    if buffer != b"\n":
        yield buffer


def _mask_carriage_returns(block: bytes) -> tuple[bytes, str | None]:
    """Replace bare carriage returns with an unused placeholder character. Return the block and the placeholder."""
    if b"\r" not in block or not LONE_CARRIAGE_RETURN.search(block):
        return block, None
    placeholder = next(
        char
        for char in map(chr, range(0xF0000, 0x10FFFE))
        if char.encode() not in block
    )
    return LONE_CARRIAGE_RETURN.sub(placeholder.encode(), block), placeholder


def parse_first_record(block: bytes, delimiter: str) -> list[str]:
    """Return the fields of the first record in a UTF-8 block, or an empty list if all lines are empty."""
    block, placeholder = _mask_carriage_returns(block)
    csv.field_size_limit(max(csv.field_size_limit(), len(block)))
    lines = io.TextIOWrapper(
        io.BytesIO(block), encoding="utf-8", errors="replace", newline=""
    )
    fields = next(filter(None, csv.reader(lines, delimiter=delimiter)), [])
    return (
        [field.replace(placeholder, "\r") for field in fields]
        if placeholder
        else fields
    )


def _parse_block(
    block: bytes, delimiter: str, width: int, positions: Mapping[str, int | None]
) -> pa.Table:
    """Parse records with ``width`` fields in bulk and ragged records individually, preserving their order."""
    block, placeholder = _mask_carriage_returns(block)
    # Strip trailing line breaks. In an unterminated quoted field, Arrow would keep the last only for non-ragged rows.
    block = block.rstrip(b"\r\n") or b"\n"
    ragged_rows: dict[int, list[str]] = {}

    def handle_ragged_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows[row.number - 1] = parse_first_record(row.text.encode(), delimiter)
        return "skip"

    names = {position: name for name, position in positions.items()}
    table = arrow_csv.read_csv(
        pa.BufferReader(block),
        arrow_csv.ReadOptions(
            use_threads=False,
            block_size=len(block) + 1,
            column_names=[names.get(i, f"_{i}") for i in range(width)],
        ),
        arrow_csv.ParseOptions(
            delimiter=delimiter,
            newlines_in_values=True,
            invalid_row_handler=handle_ragged_row,
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(positions, pa.string()),
            include_columns=list(positions),
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
            check_utf8=False,
        ),
    )
    field_counts = np.full(len(table) + len(ragged_rows), width, dtype=np.int32)
    if ragged_rows:
        field_counts[list(ragged_rows)] = [
            len(fields) for fields in ragged_rows.values()
        ]
        rows = [
            {names[i]: value or None for i, value in enumerate(row) if i in names}
            for row in ragged_rows.values()
        ]
        row_indices = np.concatenate(
            [np.flatnonzero(field_counts == width), list(ragged_rows)]
        )
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(rows, table.schema)]
        ).take(np.argsort(row_indices))
    if placeholder:
        table = pa.table(
            {
                name: arrow_compute.replace_substring(table[name], placeholder, "\r")
                for name in positions
            }
        )
    return table.add_column(0, "field_count", pa.array(field_counts))


def parse_records(
    blocks: Iterable[bytes],
    delimiter: str,
    width: int,
    positions: Mapping[str, int | None],
    first_record_no: int = 1,
) -> Iterator[pa.Table]:
    """Parse UTF-8 blocks into Arrow tables with ``record_no``, ``field_count`` and the fields in ``positions``.

    Empty lines are skipped. Empty and missing fields are null. ``width`` is the expected
    field count and only affects performance.
    """
    for block in blocks:
        table = _parse_block(block, delimiter, width, positions)
        if len(table):
            yield table.add_column(
                0,
                "record_no",
                pa.array(
                    np.arange(
                        first_record_no, first_record_no + len(table), dtype=np.int64
                    )
                ),
            )
            first_record_no += len(table)
            width = int(np.bincount(table["field_count"].to_numpy()).argmax())
