"""Read exported CSV extracts whose delimiter, byte order mark (BOM) and columns vary by file."""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType

from firmatlas.schemas import EXTRACT_COLUMNS, text_schema
from firmatlas.sources.delimited import (
    LONGEST_RECORD_BYTES,
    parse_first_record,
    parse_records,
    iter_record_blocks,
)
from firmatlas.sources.files import Batches, FileAccess, iter_rows, partition_by_size

LINE_SCHEMA = text_schema(
    *("file_path", "row_no", "has_bom", "delimiter", "header", *EXTRACT_COLUMNS),
    row_no=LongType(),
    has_bom=BooleanType(),
    header=ArrayType(StringType()),
)
LINE_ARROW_SCHEMA = to_arrow_schema(LINE_SCHEMA)

# A byte range aligned to record boundaries. Unsplit files have no start offset.
RANGE_SCHEMA = "root string, file_path string, size_bytes bigint, start bigint"
RANGE_BYTES = 8 * 1024 * 1024

# Placeholder delimiter for single-column files, so each line parses as one field.
NO_DELIMITER = "\x1f"


class _Layout(NamedTuple):
    has_bom: bool
    delimiter: str | None
    header: list[str]
    header_is_record: bool


def _iter_text_blocks(stream: BinaryIO, path: str, delimiter: str) -> Iterator[bytes]:
    return (
        block.decode(errors="replace").encode()
        for block in iter_record_blocks(stream, path, delimiter)
    )


def _skip_bom(stream: BinaryIO) -> int:
    """Seek to the start of the text, past any UTF-8 BOM, and return the offset."""
    stream.seek(0)
    return stream.seek(3 if stream.read(3) == codecs.BOM_UTF8 else 0)


def _read_layout(stream: BinaryIO, path: str) -> _Layout:
    has_bom = _skip_bom(stream) > 0
    first_line = stream.readline(LONGEST_RECORD_BYTES)
    if not first_line.removesuffix(b"\n").removesuffix(b"\r"):
        return _Layout(
            has_bom, None, [""] if first_line else [], header_is_record=False
        )
    semicolons = first_line.count(b";")
    commas = first_line.count(b",")
    delimiter = "," if commas > semicolons else ";" if semicolons else None
    _skip_bom(stream)
    block = next(_iter_text_blocks(stream, path, delimiter or NO_DELIMITER))
    return _Layout(
        has_bom,
        delimiter,
        parse_first_record(block, delimiter or NO_DELIMITER),
        header_is_record=True,
    )


def _read_split(split: dict, stream: BinaryIO) -> Iterator[pa.Table]:
    """Parse a whole file or a byte range, numbering rows from the split's ``lines_before``."""
    path = split["file_path"]
    layout = _read_layout(stream, path)
    is_first_split = split.get("start") in (None, _skip_bom(stream))
    if "start" in split:
        stream.seek(split["start"])
        stream = io.BytesIO(stream.read(split["size_bytes"]))
    first_row_no = split.get("lines_before", 1)
    if is_first_split:
        yield pa.Table.from_pylist(
            [{"file_path": path, "row_no": 0, **layout._asdict()}], LINE_ARROW_SCHEMA
        )
        first_row_no = 0 if layout.header_is_record else 1

    header = layout.header
    delimiter = layout.delimiter or NO_DELIMITER
    positions = {
        name: header.index(name) if name in header else None for name in EXTRACT_COLUMNS
    }
    for table in parse_records(
        _iter_text_blocks(stream, path, delimiter),
        delimiter,
        len(header),
        positions,
        first_row_no,
    ):
        rows = table.slice(1) if table["record_no"][0].as_py() == 0 else table
        nulls = [
            pa.nulls(len(rows), LINE_ARROW_SCHEMA.field(name).type)
            for name in ("has_bom", "delimiter", "header")
        ]
        values = [rows[name] for name in EXTRACT_COLUMNS]
        yield pa.table(
            [pa.repeat(path, len(rows)), rows["record_no"], *nulls, *values],
            schema=LINE_ARROW_SCHEMA,
        )


def _open_splits(pieces: Batches) -> Iterator[tuple[dict, BinaryIO]]:
    file_access = FileAccess()
    for split in iter_rows(pieces):
        with file_access.open(split["root"], split["file_path"]) as stream:
            yield split, stream


def _read_splits(pieces: Batches) -> Batches:
    for split, stream in _open_splits(pieces):
        for table in _read_split(split, stream):
            yield from table.to_batches()


def _find_ranges(files: Batches, range_bytes: int) -> Batches:
    for file, stream in _open_splits(files):
        delimiter = _read_layout(stream, file["file_path"]).delimiter or NO_DELIMITER
        start = _skip_bom(stream)
        blocks = iter_record_blocks(stream, file["file_path"], delimiter, range_bytes)
        # Subtract one byte for the newline prepended to each block.
        for size in [len(block) - 1 for block in blocks] or [0]:
            yield pa.RecordBatch.from_pylist(
                [file | {"size_bytes": size, "start": start}]
            )
            start += size


def _count_lines(ranges: Batches) -> Batches:
    for split, stream in _open_splits(ranges):
        yield pa.RecordBatch.from_pylist(
            [split | {"lines": sum(map(len, _read_split(split, stream)))}]
        )


def scan_extracts(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the listed files, matching columns by header name.

    Every file, even an empty one, has a metadata row numbered 0 with ``has_bom``, ``delimiter`` and
    ``header``. Data rows are numbered from 1, with nulls for missing columns. Files large enough to
    cause straggler tasks are split into byte ranges, which are counted and then parsed in parallel.
    """
    workload = partition_by_size(files.select("root", "file_path", "size_bytes"))
    split_threshold = max(range_bytes, workload.fair_share_bytes)
    needs_split = F.col("size_bytes") > split_threshold
    lines = workload.rows.where(~needs_split).mapInArrow(_read_splits, LINE_SCHEMA)
    if workload.largest_bytes <= split_threshold:
        return lines

    ranges = workload.rows.where(needs_split).mapInArrow(
        partial(_find_ranges, range_bytes=range_bytes), RANGE_SCHEMA
    )
    line_counts = partition_by_size(ranges).rows.mapInArrow(
        _count_lines, f"{RANGE_SCHEMA}, lines bigint"
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("start")
    )
    splits = partition_by_size(
        line_counts.withColumn("lines_before", running_total - F.col("lines"))
    ).rows
    return lines.unionByName(splits.mapInArrow(_read_splits, LINE_SCHEMA))
