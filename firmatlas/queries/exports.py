"""Queries that conform, diagnose and audit exports from prior runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators import extract_audit
from firmatlas.operators.publishing import conform_export, filter_period
from firmatlas.plans.investigation import audit_extracts, diagnose_export
from firmatlas.queries.warehouse import PRIOR_YEAR, Warehouse
from firmatlas.sources.extracts import scan_extracts
from firmatlas.sources.files import list_files
from firmatlas.workspace import scratch_folder


def _read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_extracts(
        list_files(spark, Warehouse(spark, data_dir).restore("audit_files"))
    )


def conform_prior_export(
    spark: SparkSession, data_dir: str, year: int = PRIOR_YEAR
) -> DataFrame:
    """Conform the prior export to the published types and month format, with one row per company."""
    return conform_export(Warehouse(spark, data_dir).table("prior_export"), year)


def export_month_extract(
    spark: SparkSession, data_dir: str, year: int = PRIOR_YEAR, month: int = 1
) -> DataFrame:
    """Filter the prior export to one month, regardless of each row's month format."""
    return filter_period(Warehouse(spark, data_dir).table("prior_export"), year, month)


def export_blank_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing municipality names and official codes in the prior export, by state."""
    export_path = Warehouse(spark, data_dir).path("prior_export")
    return diagnose_export(
        spark, export_path, scratch_folder(spark, "export_diagnosis")
    )["by_state"]


def audit_file_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the byte order mark, delimiter, size and missing columns of each CSV extract."""
    return extract_audit.check_csv_format(_read_extract_lines(spark, data_dir))


def audit_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid official codes and non-numeric areas in the CSV extracts."""
    return extract_audit.check_types(_read_extract_lines(spark, data_dir))


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven-part integrity audit on each CSV extract."""
    root = Warehouse(spark, data_dir).restore("audit_files")
    return audit_extracts(spark, root, scratch_folder(spark, "audit"))["audit"]
