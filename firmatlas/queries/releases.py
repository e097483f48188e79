"""Queries that build, update and serve the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.months import format_month, list_months, split_month
from firmatlas.operators.cleaning import clean_records, union_batches
from firmatlas.operators.publishing import (
    KEY,
    compare_releases,
    conform_export,
    silver_to_final,
)
from firmatlas.operators.ranking import head_tail, stratified_sample
from firmatlas.plans import maintenance
from firmatlas.plans.ingest import ensure_partitioned_by_month
from firmatlas.plans.release import RUN_REPORT, Release
from firmatlas.plans.stages import write_with_quarantine, write_samples
from firmatlas.queries.warehouse import PRIOR_YEAR, YEAR, Warehouse, union_with_label
from firmatlas.schemas import PUBLISHED_SCHEMA
from firmatlas.sinks.tables import publish_and_query, write_months
from firmatlas.sinks.versioned import VersionedTable
from firmatlas.sources.tables import read_month_tree, read_parquet
from firmatlas.workspace import run_concurrently, scratch_folder

TRIAL_MONTH = format_month(YEAR, 1)
RERUN_MONTH = format_month(YEAR, 3)
BULK_MONTH = format_month(YEAR, 5)
PUBLISHED_NAME = f"gold_{YEAR}"
SINGLE_STATE_SQL = f"SELECT * FROM {PUBLISHED_NAME} WHERE uf = 'SP'"


def _create_release(
    spark: SparkSession, data_dir: str, *period: int, files: str = "raw_files"
) -> Release:
    """Create a release from the files for ``period``: a year, or a year and month."""
    warehouse = Warehouse(spark, data_dir)
    root, _ = run_concurrently(
        spark, lambda: warehouse.restore(files, *period), lambda: warehouse.crosswalk
    )
    return Release(spark, root, warehouse.geography)


def annual_release(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Build, validate and write one row per active logistics company from a year's zipped dumps."""
    return _create_release(spark, data_dir, year).annual(
        year, scratch_folder(spark, "annual")
    )


def release_run_report(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Run an annual release and return its audit report: row counts per stage, geography gaps and exception usage."""
    output = scratch_folder(spark, "annual")
    _create_release(spark, data_dir, year).annual(year, output)
    return read_parquet(spark, f"{output}/{RUN_REPORT}")


def monthly_release(
    spark: SparkSession, data_dir: str, month: str = TRIAL_MONTH
) -> DataFrame:
    """Write one row per company from one month's zipped dumps, as a trial run for the annual release."""
    return _create_release(spark, data_dir, *split_month(month)).monthly(
        month, scratch_folder(spark, "monthly")
    )


def bulk_delivery_release(
    spark: SparkSession, data_dir: str, month: str = BULK_MONTH
) -> DataFrame:
    """Write one row per company from a delivery of a few large archives, parsed in parallel across all tasks."""
    release = _create_release(spark, data_dir, *split_month(month), files="bulk_files")
    return release.monthly(month, scratch_folder(spark, "bulk"))


def release_quarantine(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Publish companies that pass the null and format checks, quarantine the rest, and return both sets."""
    stored = write_with_quarantine(
        Warehouse(spark, data_dir).final(),
        list_months(year),
        scratch_folder(spark, "checked"),
    )
    published = stored["published"].withColumn("broken_rules", F.lit(None))
    outputs = {"published": published, "quarantine": stored["quarantine"]}
    return union_with_label("destination", outputs).select(
        *PUBLISHED_SCHEMA.names, "destination", "broken_rules"
    )


def partitioned_release(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Write one row per company and month from a year's zipped dumps, partitioned by year and month."""
    return _create_release(spark, data_dir, year).partitioned(
        year, scratch_folder(spark, "partitioned")
    )


def month_acceptance_run(
    spark: SparkSession, data_dir: str, month: str = TRIAL_MONTH
) -> DataFrame:
    """Build and write one month without deduplication and report whether it passes the acceptance checks."""
    release = _create_release(spark, data_dir, *split_month(month))
    output = scratch_folder(spark, "acceptance")
    _, report = release.acceptance(month, f"{output}/primary", f"{output}/fallback")
    return report


def month_replacement(
    spark: SparkSession, data_dir: str, month: str = RERUN_MONTH
) -> DataFrame:
    """Publish on-time records by month, reprocess one month with its late and corrected records, and return the table."""
    warehouse = Warehouse(spark, data_dir)
    root = scratch_folder(spark, "months")
    cleaned = clean_records(ensure_partitioned_by_month(warehouse.records()))
    maintenance.publish_on_time_records(cleaned, warehouse.crosswalk, root)
    return maintenance.replace_month(cleaned, warehouse.crosswalk, root, month).drop(
        "ano", "mes"
    )


def published_month_scan(
    spark: SparkSession, data_dir: str, month: str = RERUN_MONTH
) -> DataFrame:
    """Write all companies partitioned by year and month, then read back a single month's partition."""
    warehouse = Warehouse(spark, data_dir)
    root = scratch_folder(spark, "months")
    write_months(
        silver_to_final(warehouse.silver(), warehouse.crosswalk, per_month=True), root
    )
    return read_month_tree(spark, root, PUBLISHED_SCHEMA, *split_month(month))


def combined_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the prior and current releases under the published schema for cross-year analysis."""
    warehouse = Warehouse(spark, data_dir)
    releases = [
        conform_export(warehouse.table("prior_export"), PRIOR_YEAR),
        warehouse.final(),
    ]
    return union_batches(spark, releases, PUBLISHED_SCHEMA)


def release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this year's companies into last year's table and return it with each row's merge action."""
    warehouse = Warehouse(spark, data_dir)
    target = VersionedTable(spark, scratch_folder(spark, "companies"), PUBLISHED_SCHEMA)
    target.replace(conform_export(warehouse.table("prior_export"), PRIOR_YEAR))
    return maintenance.upsert_release(target, warehouse.final())


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile this year's release with last year's, by company."""
    warehouse = Warehouse(spark, data_dir)
    return compare_releases(
        conform_export(warehouse.table("prior_export"), PRIOR_YEAR), warehouse.final()
    )


def published_table_query(
    spark: SparkSession, data_dir: str, statement: str = SINGLE_STATE_SQL
) -> DataFrame:
    """Publish the Final table and run a SQL statement on it. The default selects companies in the state of SP."""
    final = Warehouse(spark, data_dir).final()
    return publish_and_query(
        final, scratch_folder(spark, "published"), PUBLISHED_NAME, statement
    )


def validation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 100 companies as CSV and Parquet, then read back the CSV file."""
    return write_samples(
        Warehouse(spark, data_dir).final(), scratch_folder(spark, "samples")
    )["sample.csv"]


def release_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five companies in Final."""
    return head_tail(Warehouse(spark, data_dir).final(), KEY)


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 companies per state, since the first 100 rows miss the small states."""
    return stratified_sample(Warehouse(spark, data_dir).final(), "uf", KEY)
