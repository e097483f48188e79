"""File and folder operations through Spark's Hadoop FileSystem API.

Previous output is never deleted. Output replaced by a rerun is kept for rollback in a ``_previous``
folder next to the table, so the table's own folder contains only current files.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

PREVIOUS_FOLDER = "_previous"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, resolved against the session's default filesystem."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme. It is not percent-encoded, so Spark readers and writers accept it."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def make_staging_path(path: str) -> str:
    """Return a unique hidden sibling of ``path`` for staging in-progress output."""
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_incoming_{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary folder under ``parent`` and delete only that folder on exit."""
    path = create_folder(spark, posixpath.join(parent, f"_work_{uuid.uuid4().hex}"))
    try:
        yield path
    finally:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
        filesystem.delete(hadoop_path, True)


def move_to_backup(spark: SparkSession, table_path: str, subfolder: str = "") -> None:
    """Move a table or one of its subfolders, if it exists, to a timestamped backup for rollback."""
    if exists(spark, posixpath.join(table_path, subfolder)):
        parent, name = posixpath.split(table_path.rstrip("/"))
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        move(
            spark,
            posixpath.join(table_path, subfolder),
            posixpath.join(parent, PREVIOUS_FOLDER, f"{name}.{timestamp}", subfolder),
        )


def _is_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether a folder contains a completed Spark write, or only leftovers from an incomplete one."""
    has_success_marker = exists(spark, posixpath.join(path, "_SUCCESS"))
    return has_success_marker or all(
        name.startswith(("_", ".", "part-")) for name in list_children(spark, path)
    )


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Create or replace the folder at ``path`` using ``write_fn``.

    Existing output stays readable until its replacement is fully staged, so a failed run leaves it
    intact and the replacement can be computed from it. A path containing anything other than
    Spark output is rejected, since it is probably a typo.
    """
    if not exists(spark, path):
        write_fn(path)
        return
    if not _is_spark_output(spark, path):
        raise FileExistsError(f"{path} exists and is not a table")
    staging_path = make_staging_path(path)
    write_fn(staging_path)
    move_to_backup(spark, path)
    move(spark, staging_path, path)


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    staging_path = make_staging_path(path)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, staging_path, path)
