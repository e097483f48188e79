"""Naive in-memory reference implementations of the file readers and graph algorithms."""

from __future__ import annotations

import codecs
import csv
import io
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Hashable, Iterable
from typing import NamedTuple

import numpy as np


def parse_csv(text: str, delimiter: str = ";") -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if row
    ]


def read_archives(
    files: Iterable[tuple[str, bytes]],
) -> tuple[list[tuple], list[tuple]]:
    """Parse ZIP archives and return their records and a per-member ingestion report."""
    records, report = [], []
    for path, content in sorted(files):
        if not path.endswith(".zip"):
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = [
                (entry.filename, archive.read(entry))
                for entry in archive.infolist()
                if not entry.is_dir()
            ]
        except (zipfile.BadZipFile, zlib.error):
            report.append((path, 0, None, "damaged", None, 0, 0, 0))
            continue
        if not members:
            report.append((path, 0, None, "no_members", None, 0, 0, 0))
        for member_no, (name, data) in enumerate(members, start=1):
            try:
                rows, encoding = parse_csv(data.decode("utf-8-sig")), "UTF-8"
            except UnicodeDecodeError:
                rows, encoding = parse_csv(data.decode("latin-1")), "ISO-8859-1"
            num_columns = len(rows[0]) if rows else 0
            status = "empty" if not rows else "narrow" if num_columns < 30 else "loaded"
            num_ragged_rows = sum(len(row) != num_columns for row in rows)
            report.append(
                (
                    path,
                    member_no,
                    name,
                    status,
                    encoding,
                    num_columns,
                    len(rows),
                    num_ragged_rows,
                )
            )
            for record_no, row in enumerate(
                rows if status == "loaded" else [], start=1
            ):
                records.append(
                    (
                        path,
                        member_no,
                        record_no,
                        *(value or None for value in (row + [""] * 30)[:30]),
                    )
                )
    return records, report


class Extract(NamedTuple):
    has_bom: bool
    delimiter: str | None
    header: list[str]
    rows: list[dict[str, str]]


def read_extract(content: bytes) -> Extract:
    """Parse a CSV extract and trim spaces from its values. Missing columns default to an empty string."""
    text = content.decode("utf-8-sig")
    first_line = text.split("\n")[0]
    delimiter = max(";,", key=first_line.count) if set(first_line) & set(";,") else None
    header, *raw_rows = parse_csv(text, delimiter or "|") or [[]]
    pairs_by_row = (list(zip(header, row)) for row in raw_rows)
    rows = [
        defaultdict(str, {name: value.strip(" ") for name, value in reversed(pairs)})
        for pairs in pairs_by_row
    ]
    return Extract(content.startswith(codecs.BOM_UTF8), delimiter, header, rows)


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    component_by_node: dict[Hashable, frozenset] = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def page_rank(edges: list[tuple[str, str]], damping: float = 0.85) -> dict[str, float]:
    """Compute exact PageRank scores by solving the linear system."""
    node_index = {
        node: i
        for i, node in enumerate(sorted({node for edge in edges for node in edge}))
    }
    if not node_index:
        return {}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), (1 - damping) / len(node_index))
            ),
        )
    )
