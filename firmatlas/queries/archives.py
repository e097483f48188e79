"""Queries that inspect and ingest the zipped dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators.type_drift import detect_type_drift
from firmatlas.plans.ingest import load_records, report_archives
from firmatlas.queries.warehouse import Warehouse
from firmatlas.sources.archives import ArchiveScan, discover_archives
from firmatlas.workspace import scratch_folder


def archive_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives in the landing directory with their size and month."""
    return discover_archives(
        spark, Warehouse(spark, data_dir).restore("raw_files")
    ).drop("root")


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from valid archives as 30 raw string fields, with source metadata."""
    return ArchiveScan(
        discover_archives(spark, Warehouse(spark, data_dir).restore("raw_files"))
    ).records()


def archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives into a Bronze table, with record IDs that increase in dump order."""
    raw_root = Warehouse(spark, data_dir).restore("raw_files")
    return load_records(spark, raw_root, scratch_folder(spark, "bronze")).drop(
        "loaded_at", "mes_competencia"
    )


def archive_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive member was loaded or skipped, with the reason and encoding."""
    return report_archives(
        spark,
        Warehouse(spark, data_dir).restore("raw_files"),
        scratch_folder(spark, "ingest"),
    )


def archive_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that drift between numeric and text across members, the reason all fields are read as strings."""
    return detect_type_drift(archive_records(spark, data_dir))
