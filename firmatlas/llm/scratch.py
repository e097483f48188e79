"""Intermediate tables for operators, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import storage
from firmatlas.operators.skew import (
    DEFAULT_HOT_KEY_ROWS,
    HOT_KEY_SETTING,
    GroupAggregates,
)
from firmatlas.workspace import (
    broadcast_if_small,
    get_target_parallelism,
    scratch_folder,
    get_shared_root,
)

LOW_FOOTPRINT_CONF = {
    # Delete shuffle files as soon as the write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
# Small row groups limit reader and writer memory when rows contain full documents.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Apply session settings that reduce disk and memory use during writes, restoring the originals on exit."""
    original_conf = {
        key: original
        for key, value in LOW_FOOTPRINT_CONF.items()
        if (original := spark.conf.get(key)) != value
    }
    for key in original_conf:
        spark.conf.set(key, LOW_FOOTPRINT_CONF[key])
    try:
        yield
    finally:
        for key, original in original_conf.items():
            spark.conf.set(key, original)


def materialize_to_path(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet path and read it back."""
    with lean_writes(df.sparkSession):
        df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame that must outlive the scratch space it was computed from."""
    return materialize_to_path(df, scratch_folder(df.sparkSession, label))


def ensure_scan_parallelism(df: DataFrame, label: str) -> DataFrame:
    """Repartition a stored table into one file per core if scanning it would leave most cores idle.

    Spark cannot split a row group, so a table with a few large row groups would process all its text in a few
    tasks. The check reads no columns, and a table with enough input partitions is returned unchanged.
    """
    target_partitions = get_target_parallelism(df.sparkSession)
    nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        materialize_result(df.repartition(target_partitions), label)
        if 0 < 2 * nonempty_partitions < target_partitions
        else df
    )


@dataclass(frozen=True)
class ScratchDir:
    """A temporary directory for a single operator run."""

    folder: str

    def store(self, df: DataFrame, label: str) -> DataFrame:
        return materialize_to_path(df, f"{self.folder}/{label}_{uuid.uuid4().hex}")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a new scratch directory and delete it on exit."""
    with storage.temporary_folder(
        spark, f"{get_shared_root(spark)}/firmatlas"
    ) as folder:
        yield ScratchDir(folder)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for input that grows with the corpus; Spark may broadcast it based on compressed size."""
    return df.hint("merge")


def salted_join(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``df`` to a stored table with one row per ``key``, salting hot keys based on that table's ``size``."""
    rows_per_salt = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    hot_keys = groups.select(
        key, F.ceil(F.col("size") / rows_per_salt).alias("_parts")
    ).filter("_parts > 1")
    return GroupAggregates(
        key,
        groups,
        groups.count(),
        None if hot_keys.isEmpty() else broadcast_if_small(hot_keys),
    ).attach(df)
