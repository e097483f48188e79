"""Queries that replay historical data through the streaming jobs, restarting each job between input batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmatlas.queries.warehouse import Warehouse
from firmatlas.storage import create_folder
from firmatlas.streaming import records
from firmatlas.streaming.archives import ArchiveIngest
from firmatlas.streaming.job import StreamJob
from firmatlas.streaming.replay import replay_files, replay_records
from firmatlas.workspace import scratch_folder


def _replay_stream_job(
    warehouse: Warehouse, job_factory: Callable[..., StreamJob], **stream_options: int
) -> DataFrame:
    folder = scratch_folder(warehouse.spark, "stream")
    landing_dir = create_folder(warehouse.spark, f"{folder}/landing")
    job = job_factory(
        records.read_record_stream(warehouse.spark, landing_dir, **stream_options),
        folder=folder,
    )
    for _ in replay_records(warehouse.records(), landing_dir):
        job.catch_up()
    return job.read()


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each archive exactly once as it arrives and return the resulting Silver table."""
    folder = scratch_folder(spark, "stream")
    ingest = ArchiveIngest(spark, f"{folder}/landing", folder)
    for _ in replay_files(
        Warehouse(spark, data_dir).table("raw_files"), f"{folder}/landing"
    ):
        ingest.catch_up()
    return ingest.silver.read()


def stream_final_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the one-row-per-company table from records that may arrive out of order."""
    warehouse = Warehouse(spark, data_dir)
    return _replay_stream_job(
        warehouse, partial(records.maintain_final_table, crosswalk=warehouse.crosswalk)
    )


def stream_current_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current register of active logistics sites from the record stream."""
    return _replay_stream_job(Warehouse(spark, data_dir), records.maintain_register)


def stream_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of logistics records and distinct companies per month and state."""
    return _replay_stream_job(Warehouse(spark, data_dir), records.count_by_state)


def stream_geography_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily late records and failed municipality matches, with an alert for excessive failures."""
    warehouse = Warehouse(spark, data_dir)
    return _replay_stream_job(
        warehouse,
        partial(records.monitor_geography, crosswalk=warehouse.crosswalk),
        state_partitions=2,
    )
