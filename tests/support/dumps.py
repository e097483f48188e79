"""Helpers for writing synthetic dump archives, both valid and deliberately corrupted."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

from firmatlas.schemas import REGISTRY_FIELDS
from tests.support.rows import DEFAULT_RECORD


def fields(**overrides: object) -> list[str]:
    """Return the 30 registry field values for the default record with the given overrides."""
    return [{**DEFAULT_RECORD, **overrides}.get(name) or "" for name in REGISTRY_FIELDS]


def make_member(
    rows: Iterable[Sequence[str]], encoding: str = "latin-1", **dialect: object
) -> bytes:
    buffer = io.StringIO()
    csv.writer(
        buffer,
        **{
            "delimiter": ";",
            "quoting": csv.QUOTE_ALL,
            "lineterminator": "\n",
            **dialect,
        },
    ).writerows(rows)
    return buffer.getvalue().encode(encoding, errors="replace")


def make_archive(*members: bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive with a directory entry and members named ``data/1.csv``, ``data/2.csv`` and so on."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.writestr("data/", b"")
        for member_no, content in enumerate(members, start=1):
            archive.writestr(f"data/{member_no}.csv", content)
    return buffer.getvalue()


def make_archive_with_bad_checksum(valid_member: bytes) -> bytes:
    """Build an archive whose first member is valid and whose second fails its CRC check."""
    return make_archive(
        valid_member, b"as packed\n", method=zipfile.ZIP_STORED
    ).replace(b"as packed", b"corrupted")


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def get_file_mtimes(root: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``root``, to verify that a job did not modify them."""
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}
