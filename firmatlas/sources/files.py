"""List and open raw files on executors.

Spark's ``binaryFile`` source is unsuitable for registry dumps: it loads whole files into memory, has a
2 GiB limit and skips empty files, which must be reported. Instead, files are represented as rows of
``(root, file_path, size_bytes)``, and tasks stream them from local disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import itertools
import math
import posixpath
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType

from firmatlas import storage
from firmatlas.functions.measures import total
from firmatlas.schemas import text_schema
from firmatlas.workspace import checkpoint, observed, get_target_parallelism

Batches = Iterator[pa.RecordBatch]

LISTING_SCHEMA = text_schema("root", "file_path", "size_bytes", size_bytes=LongType())
LISTING_ARROW_SCHEMA = to_arrow_schema(LISTING_SCHEMA)
MAX_WALKED_FOLDERS = 100
FILES_PER_BATCH = 10_000
BYTES_PER_TASK = 256 * 1024 * 1024
OPEN_COST_BYTES = 256 * 1024
READ_BUFFER_BYTES = 256 * 1024

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROWS_PER_PARTITION_ID = 2**33


class Subfolder(NamedTuple):
    """Restricts a listing to one subfolder while keeping file paths relative to ``root``."""

    root: str
    folder: str


Tree = str | Subfolder


class StorageError(Exception):
    """A storage I/O failure, as opposed to corrupt content. The task must fail and retry, not skip the file."""


class StoredFile(io.RawIOBase):
    """A seekable file wrapper that raises :class:`StorageError` on read failures."""

    def __init__(self, handle: pa.NativeFile) -> None:
        self._handle = handle
        self._size = handle.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        if bytes_to_read <= 0:
            return 0
        try:
            data = self._handle.read_at(bytes_to_read, self._position)
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._handle.close()
        super().close()


class FileAccess:
    """Per-task storage client that caches one filesystem connection per root folder."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[arrow_fs.FileSystem, str]] = {}

    def _resolve(
        self, root: str, relative_path: str
    ) -> tuple[arrow_fs.FileSystem, str]:
        if root not in self._roots:
            self._roots[root] = arrow_fs.FileSystem.from_uri(
                re.sub(r"^s3[an]:", "s3:", root)
            )
        filesystem, base_path = self._roots[root]
        return filesystem, posixpath.join(base_path, relative_path)

    def entries(
        self, root: str, folder: str, recursive: bool
    ) -> Iterator[tuple[str, arrow_fs.FileInfo]]:
        """Yield a folder's entries, with paths relative to the root."""
        filesystem, path = self._resolve(root, folder)
        prefix_length = len(self._resolve(root, "")[1])
        for info in filesystem.get_file_info(
            arrow_fs.FileSelector(path, recursive=recursive)
        ):
            yield info.path[prefix_length:], info

    def open(self, root: str, file_path: str) -> BinaryIO:
        """Open a file for buffered random access."""
        filesystem, path = self._resolve(root, file_path)
        return io.BufferedReader(
            StoredFile(filesystem.open_input_file(path)), READ_BUFFER_BYTES
        )

    def write(self, root: str, file_path: str, content: pa.Buffer) -> None:
        """Write a file below the root. A retried task writes the same bytes again."""
        if posixpath.isabs(file_path) or ".." in file_path.split("/"):
            raise ValueError(f"{file_path!r} does not stay below the root folder")
        filesystem, path = self._resolve(root, file_path)
        filesystem.create_dir(posixpath.dirname(path))
        with filesystem.open_output_stream(path, compression=None) as stream:
            stream.write(content)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield a task's input rows as dicts. Intended for inputs with one row per file or archive member."""
    for batch in batches:
        yield from batch.to_pylist()


def _make_listing_row(root: str, path: str, info: arrow_fs.FileInfo) -> dict:
    return {"root": root, "file_path": path, "size_bytes": info.size}


def _walk(
    file_access: FileAccess,
    root: str,
    queue: list[str],
    folder_filter: Callable[[str], bool],
    until: Callable[[int], bool],
) -> Iterator[dict]:
    """Yield files breadth-first, stopping once ``until(num_visited)`` is true. Unvisited folders stay in ``queue``."""
    num_visited = 0
    while queue and not until(num_visited):
        for path, info in file_access.entries(root, queue.pop(0), recursive=False):
            if info.is_file:
                yield _make_listing_row(root, path, info)
            elif info.type == arrow_fs.FileType.Directory and folder_filter(path):
                queue.append(path)
        num_visited += 1


def _to_record_batches(rows: Iterator[dict]) -> Batches:
    while chunk := list(itertools.islice(rows, FILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, LISTING_ARROW_SCHEMA)


def list_files(
    spark: SparkSession, tree: Tree, folder_filter: Callable[[str], bool] | None = None
) -> DataFrame:
    """Recursively list files, including empty and hidden ones, skipping folders rejected by ``folder_filter``.

    A single task walks the top levels until it finds enough subfolders, which are then listed in parallel.
    """
    root, start_folder = (tree, "") if isinstance(tree, str) else tree
    if not storage.exists(spark, posixpath.join(root, start_folder)):
        raise FileNotFoundError(posixpath.join(root, start_folder))
    root, num_tasks = storage.qualified_uri(spark, root), get_target_parallelism(spark)

    def list_top_levels(batches: Batches) -> Iterator[dict]:
        """Yield the files found, then the unvisited folders as rows with no size."""

        def should_stop(num_visited: int) -> bool:
            return len(queue) >= num_tasks or num_visited >= MAX_WALKED_FOLDERS

        queue = [row["folder"] for row in iter_rows(batches)]
        yield from _walk(
            FileAccess(), root, queue, folder_filter or (lambda _: True), should_stop
        )
        yield from ({"root": root, "file_path": folder} for folder in queue)

    def expand_folders(batches: Batches) -> Iterator[dict]:
        file_access = FileAccess()
        for entry in iter_rows(batches):
            if entry["size_bytes"] is not None:
                yield entry
            elif folder_filter:
                yield from _walk(
                    file_access,
                    root,
                    [entry["file_path"]],
                    folder_filter,
                    until=lambda _: False,
                )
            else:
                descendants = file_access.entries(
                    root, entry["file_path"], recursive=True
                )
                yield from (
                    _make_listing_row(root, path, info)
                    for path, info in descendants
                    if info.is_file
                )

    seed_df = spark.range(0, 1, 1, 1).select(F.lit(start_folder).alias("folder"))
    entries = seed_df.mapInArrow(
        lambda batches: _to_record_batches(list_top_levels(batches)), LISTING_SCHEMA
    )
    return entries.repartition(num_tasks, "file_path").mapInArrow(
        lambda batches: _to_record_batches(expand_folders(batches)), LISTING_SCHEMA
    )


class Workload(NamedTuple):
    """Work items, one per row, partitioned into tasks.

    An item larger than ``fair_share_bytes`` (total bytes per core) would cause a straggler task.
    """

    rows: DataFrame
    fair_share_bytes: int
    largest_bytes: int


def partition_by_size(df: DataFrame) -> Workload:
    """Repartition round-robin, largest rows first to limit skew, scaling the partition count with ``size_bytes``."""
    size = F.col("size_bytes")
    observed_df, metrics = observed(
        df,
        rows=F.count("*"),
        bytes=total(size),
        largest=F.coalesce(F.max(size), F.lit(0)),
    )
    index_in_partition = F.monotonically_increasing_id() % ROWS_PER_PARTITION_ID
    helper_cols = {"_dealer": F.spark_partition_id(), "_turn": index_in_partition}
    checkpointed_df = checkpoint(
        observed_df.sortWithinPartitions(size.desc()).withColumns(helper_cols)
    )

    row_count, total_bytes, largest_bytes = (
        metrics.get[name] for name in ("rows", "bytes", "largest")
    )
    num_cores = get_target_parallelism(df.sparkSession)
    target_tasks = max(
        math.ceil((total_bytes + row_count * OPEN_COST_BYTES) / BYTES_PER_TASK),
        num_cores,
    )
    num_tasks = max(min(target_tasks, row_count), 1)
    # Each input partition assigns its rows round-robin, starting from its own offset.
    partition_id = (
        F.col("_dealer") * math.ceil(num_tasks / num_cores) + F.col("_turn")
    ) % num_tasks
    return Workload(
        checkpointed_df.repartitionById(num_tasks, partition_id.cast("int")).drop(
            *helper_cols
        ),
        total_bytes // num_cores,
        largest_bytes,
    )


def restore_files(file_table: DataFrame, root: str) -> str:
    """Write each row of a ``(file_path, content)`` table as a file under ``root``."""
    uri = storage.qualified_uri(file_table.sparkSession, root)
    storage.create_folder(file_table.sparkSession, root)

    def write_files(batches: Batches) -> Batches:
        file_access = FileAccess()
        for batch in batches:
            for file_path, content in zip(
                batch["file_path"].to_pylist(), batch["content"]
            ):
                file_access.write(uri, file_path, content.as_buffer())
            yield batch.select(["file_path"])

    written_paths = file_table.select("file_path", "content").mapInArrow(
        write_files, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()
    return root
