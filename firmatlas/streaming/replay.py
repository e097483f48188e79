"""Replay historical data as a series of deliveries to bootstrap a streaming job or rebuild its tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from firmatlas import storage
from firmatlas.operators.skew import salt
from firmatlas.sources.files import restore_files
from firmatlas.sources.tables import read_parquet
from firmatlas.workspace import scratch_folder


def _split_into_deliveries(df: DataFrame, key: str, num_deliveries: int) -> list[str]:
    """Hash-partition rows by ``key`` into evenly sized delivery folders and return their paths."""
    spark = df.sparkSession
    folder = scratch_folder(spark, "deliveries")
    df.withColumn("delivery", salt(key, parts=num_deliveries)).write.partitionBy(
        "delivery"
    ).parquet(folder)
    return [
        f"{folder}/{name}"
        for name in storage.list_children(spark, folder)
        if name.startswith("delivery=")
    ]


def replay_records(
    records: DataFrame, landing_path: str, num_deliveries: int = 3
) -> Iterator[int]:
    """Write records to a new landing folder as Parquet, yielding after each delivery."""
    for delivery_no, delivery_path in enumerate(
        _split_into_deliveries(records, "record_id", num_deliveries)
    ):
        storage.move(
            records.sparkSession,
            delivery_path,
            f"{landing_path}/delivery_{delivery_no}",
        )
        yield delivery_no


def replay_files(
    file_table: DataFrame, landing_path: str, num_deliveries: int = 3
) -> Iterator[int]:
    """Write the files in a ``(file_path, content)`` table to a landing folder, yielding after each delivery."""
    for delivery_no, delivery_path in enumerate(
        _split_into_deliveries(file_table, "file_path", num_deliveries)
    ):
        restore_files(
            read_parquet(file_table.sparkSession, delivery_path, file_table.schema),
            landing_path,
        )
        yield delivery_no
