"""Executor-side steps of an archive scan. Each takes one input row per archive, member or block."""

from __future__ import annotations

import codecs
import itertools
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import compute as arrow_compute
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType

from firmatlas.schemas import REGISTRY_FIELDS, text_schema
from firmatlas.sources.delimited import (
    BLOCK_BYTES,
    parse_first_record,
    parse_records,
    iter_record_blocks,
)
from firmatlas.sources.files import Batches, FileAccess, iter_rows

LOADED = "loaded"
EMPTY = "empty"
NARROW = "narrow"
UNDECODABLE = "undecodable"
DAMAGED, NO_MEMBERS = "damaged", "no_members"

MEMBER_KEY = ("file_path", "member_no")
MEMBER_SCHEMA = text_schema(
    *(
        "root",
        *MEMBER_KEY,
        "member_name",
        "size_bytes",
        "status",
        "encoding",
        "field_count",
        "line_count",
    ),
    member_no=IntegerType(),
    size_bytes=LongType(),
    field_count=IntegerType(),
    line_count=LongType(),
)
BLOCK_SCHEMA = text_schema(
    *MEMBER_KEY,
    "block_no",
    "block",
    member_no=IntegerType(),
    block_no=LongType(),
    block=BinaryType(),
)
MEMBER_ARROW_SCHEMA = to_arrow_schema(MEMBER_SCHEMA)
BLOCK_ARROW_SCHEMA = to_arrow_schema(BLOCK_SCHEMA)

# Decompression errors caused by bad content: an invalid structure or checksum, a truncated or corrupt
# stream, an unsupported compression method or encryption. Storage failures are not included.
BAD_CONTENT = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Declared member sizes are only used to balance partitions. These caps stop a corrupt size from causing skew.
HIGHEST_DEFLATE_RATIO = 1032
LARGEST_PLANNED_BYTES = 2**40


@dataclass(frozen=True)
class DumpFormat:
    """File format and split settings for the archive members of a dump.

    Each member is read with the first of ``encodings`` that decodes it without errors. ISO-8859-1 accepts
    any bytes, so it comes last. A member whose first record has fewer fields than ``layout`` is skipped.
    Members of up to ``split_above_bytes`` are never split across tasks.
    """

    layout: tuple[str, ...] = REGISTRY_FIELDS
    delimiter: str = ";"
    encodings: tuple[str, ...] = ("UTF-8", "ISO-8859-1")
    block_bytes: int = BLOCK_BYTES
    split_above_bytes: int = 64 * 1024 * 1024


def _members_of(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [entry for entry in archive.infolist() if not entry.filename.endswith("/")]


def _planned_size(entry: zipfile.ZipInfo, archive: dict) -> int:
    is_stored_or_deflated = entry.compress_type in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
    )
    max_bytes = (
        archive["size_bytes"] * HIGHEST_DEFLATE_RATIO
        if is_stored_or_deflated
        else LARGEST_PLANNED_BYTES
    )
    return min(entry.file_size, max_bytes)


def _read_directory(file_access: FileAccess, file: dict) -> list[dict]:
    with file_access.open(file["root"], file["file_path"]) as stream:
        try:
            entries, status = _members_of(zipfile.ZipFile(stream)), NO_MEMBERS
        except BAD_CONTENT:
            entries, status = [], DAMAGED
    members = [
        file
        | {
            "member_no": member_no,
            "member_name": entry.filename,
            "size_bytes": _planned_size(entry, file),
        }
        for member_no, entry in enumerate(entries, start=1)
    ]
    return members or [
        file | {"member_no": 0, "size_bytes": 0, "status": status, "field_count": 0}
    ]


def read_directories(archives: Batches) -> Batches:
    """Yield one row per member with its uncompressed size, or one status row for an empty or corrupt archive."""
    file_access = FileAccess()
    for batch in archives:
        members = [
            member
            for file in batch.to_pylist()
            for member in _read_directory(file_access, file)
        ]
        yield pa.RecordBatch.from_pylist(members, MEMBER_ARROW_SCHEMA)


def _unpacked(
    members: Iterable[dict], dump: DumpFormat
) -> Iterator[tuple[dict, Iterator[tuple[int, bytes]]]]:
    """Yield each member with its numbered, decompressed blocks. A checksum mismatch raises after the last block."""

    def iter_blocks(
        archive: zipfile.ZipFile, path: str, entry: zipfile.ZipInfo
    ) -> Iterator[tuple[int, bytes]]:
        with archive.open(entry) as stream:
            yield from enumerate(
                iter_record_blocks(
                    stream,
                    f"{entry.filename} in {path}",
                    dump.delimiter,
                    dump.block_bytes,
                )
            )

    file_access = FileAccess()
    for location, archive_members in itertools.groupby(
        members, lambda member: (member["root"], member["file_path"])
    ):
        with file_access.open(*location) as stream, zipfile.ZipFile(stream) as archive:
            entries = _members_of(archive)
            for member in archive_members:
                yield member, iter_blocks(
                    archive, member["file_path"], entries[member["member_no"] - 1]
                )


def _as_utf8(block_no: int, block: bytes, encoding: str) -> bytes:
    if codecs.lookup(encoding).name != "utf-8":
        return block.decode(encoding).encode()
    has_bom = block_no == 0 and block.startswith(b"\n" + codecs.BOM_UTF8)
    return block.replace(codecs.BOM_UTF8, b"", 1) if has_bom else block


def _inspect(blocks: Iterator[tuple[int, bytes]], dump: DumpFormat) -> dict:
    field_counts = dict.fromkeys(dump.encodings, 0)
    line_count = 0
    try:
        for block_no, block in blocks:
            line_count += block.count(b"\n", 0, -1)
            for encoding, field_count in list(field_counts.items()):
                try:
                    if codecs.lookup(encoding).name != "iso8859-1":
                        block.decode(encoding)
                    field_counts[encoding] = field_count or len(
                        parse_first_record(
                            _as_utf8(block_no, block, encoding), dump.delimiter
                        )
                    )
                except UnicodeDecodeError:
                    del field_counts[encoding]
    except BAD_CONTENT:
        return {"status": DAMAGED, "field_count": 0}
    if not field_counts:
        return {"status": UNDECODABLE, "field_count": 0}
    encoding, field_count = next(iter(field_counts.items()))
    status = (
        EMPTY
        if not field_count
        else NARROW if field_count < len(dump.layout) else LOADED
    )
    return {
        "status": status,
        "encoding": encoding,
        "field_count": field_count,
        "line_count": line_count,
    }


def inspect_members(members: Batches, dump: DumpFormat) -> Batches:
    """Stream each member to verify its checksum and populate its status, encoding, field count and line count."""
    for batch in members:
        rows = batch.to_pylist()
        for member, blocks in _unpacked(
            (row for row in rows if row["status"] is None), dump
        ):
            member.update(_inspect(blocks, dump))
        yield pa.RecordBatch.from_pylist(rows, MEMBER_ARROW_SCHEMA)


def cut_members(members: Batches, dump: DumpFormat) -> Batches:
    """Decompress members into record-aligned blocks. Corruption is reported by :func:`inspect_members`."""
    for member, blocks in _unpacked(iter_rows(members), dump):
        with suppress(*BAD_CONTENT):
            for block_no, block in blocks:
                yield pa.RecordBatch.from_pylist(
                    [member | {"block_no": block_no, "block": block}],
                    BLOCK_ARROW_SCHEMA,
                )


def _records(
    split: dict,
    blocks: Iterable[tuple[int, bytes]],
    dump: DumpFormat,
    fields: Sequence[str],
) -> Batches:
    utf8_blocks = (
        _as_utf8(block_no, block, split["encoding"]) for block_no, block in blocks
    )
    positions = {name: dump.layout.index(name) for name in fields}
    first_record_no = split.get("records_before", 0) + 1
    for table in parse_records(
        utf8_blocks, dump.delimiter, split["field_count"], positions, first_record_no
    ):
        if "ids_before" in split:
            table = table.append_column(
                "record_id", arrow_compute.add(table["record_no"], split["ids_before"])
            )
        table = table.add_column(
            0,
            "member_no",
            pa.repeat(pa.scalar(split["member_no"], pa.int32()), len(table)),
        )
        yield from table.add_column(
            0, "file_path", pa.repeat(split["file_path"], len(table))
        ).to_batches()


def read_members(members: Batches, dump: DumpFormat, fields: Sequence[str]) -> Batches:
    """Parse inspected members directly from their archives, adding ``record_id`` if they have ``ids_before``."""
    for member, blocks in _unpacked(iter_rows(members), dump):
        yield from _records(member, blocks, dump, fields)


def read_blocks(blocks: Batches, dump: DumpFormat, fields: Sequence[str]) -> Batches:
    """Parse stored blocks, offsetting record numbers by each block's ``records_before``."""
    for row in iter_rows(blocks):
        yield from _records(row, [(row["block_no"], row["block"])], dump, fields)


def count_blocks(blocks: Batches, dump: DumpFormat) -> Batches:
    """Yield the ``records`` count for each stored block."""
    for batch in blocks:
        single_blocks = (iter([batch.slice(i, 1)]) for i in range(len(batch)))
        counts = [
            sum(map(len, read_blocks(block, dump, dump.layout[:1])))
            for block in single_blocks
        ]
        yield batch.select([*MEMBER_KEY, "block_no"]).append_column(
            "records", pa.array(counts, pa.int64())
        )
