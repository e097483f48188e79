"""Utilities for persisting intermediate results so that they survive executor loss.

All results are stored under the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmatlas import storage

MAX_BROADCAST_SETTING = "spark.firmatlas.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
BYTES_PER_FIELD = 16
MIN_PARALLELISM = 8

_temporary_parents: list[str] = []


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="firmatlas-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared root."""
    parent = (
        _temporary_parents[-1]
        if _temporary_parents
        else f"{get_shared_root(spark)}/firmatlas"
    )
    return f"{parent}/{label}_{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that any thread of this process created during the block.

    DataFrames backed by those directories become unreadable, so write any output before the block exits.
    """
    with storage.temporary_folder(
        spark, f"{get_shared_root(spark)}/firmatlas"
    ) as parent:
        _temporary_parents.append(parent)
        try:
            yield
        finally:
            _temporary_parents.remove(parent)


def observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action on the returned DataFrame.

    The metrics are exact under task retries as long as there is no shuffle between this point and that action.
    """
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small DataFrame to truncate its lineage."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, label: str, rows_per_file: int | None = None
) -> DataFrame:
    """Write a large DataFrame to Parquet and read it back, enabling column pruning and accurate size statistics.

    ``rows_per_file`` caps the rows in each file, which limits the read batch size for very wide rows.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", rows_per_file or 0).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the library's broadcast size limit in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if its measured size is within the limit.

    Larger tables get a sort-merge join hint, so that adaptive query execution can split skewed partitions.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + BYTES_PER_FIELD * len(
        df.columns
    )
    observed_df, observation = observed(
        df, bytes=F.coalesce(F.sum(row_bytes), F.lit(0))
    )
    lookup_df = checkpoint(observed_df)
    return (
        F.broadcast(lookup_df)
        if observation.get["bytes"] <= max_broadcast_bytes(df.sparkSession)
        else lookup_df.hint("merge")
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target task count, with a lower bound because a cluster may still be scaling up."""
    return max(spark.sparkContext.defaultParallelism, MIN_PARALLELISM)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
