"""Data profiling and quality checks for the raw records, the prior export and the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.months import list_months, utc_month
from firmatlas.operators import dedup, profiling, quality
from firmatlas.operators.cleaning import count_by_month, add_period_from_path
from firmatlas.operators.extract_audit import MIN_ROWS
from firmatlas.queries.warehouse import PRIOR_YEAR, YEAR, Warehouse, union_with_label
from firmatlas.sources.tables import describe_table, read_parquet
from firmatlas.workspace import scratch_folder

DATASETS = ("prior_export", "establishments")


def describe_first_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the schema of the first existing dataset: this run's output, the prior export or the raw records."""
    warehouse = Warehouse(spark, data_dir)
    paths = {name: warehouse.path(name) for name in DATASETS}
    return describe_table(
        spark, {"current_release": scratch_folder(spark, "final"), **paths}
    )


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schemas of the prior export and the raw records with the published schema."""
    warehouse = Warehouse(spark, data_dir)
    return union_with_label(
        "dataset",
        {
            name: quality.check_schema(read_parquet(spark, warehouse.path(name)))
            for name in DATASETS
        },
    )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prior export's violations of the nine release constraints."""
    return quality.check_constraints(
        Warehouse(spark, data_dir).table("prior_export"), list_months(PRIOR_YEAR)
    )


def activity_match_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prior export's rows by activity match type and check that all rows match the activity list."""
    return quality.check_filter_consistency(
        Warehouse(spark, data_dir).table("prior_export")
    )


def coverage_budget_check(
    spark: SparkSession, data_dir: str, max_null_rows: int = quality.MAX_NULL_ROWS
) -> DataFrame:
    """Check the prior export's count of rows with no geography against the ``max_null_rows`` threshold."""
    return quality.check_coverage(
        Warehouse(spark, data_dir).table("prior_export"), max_null_rows
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies duplicated within a month of the prior export."""
    return dedup.duplicate_groups(Warehouse(spark, data_dir).table("prior_export"))


def blank_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap between missing municipality names and missing official codes in the prior export."""
    return profiling.blank_overlap(Warehouse(spark, data_dir).table("prior_export"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and fill rate of each registry field and each prior export column."""
    warehouse = Warehouse(spark, data_dir)
    datasets = {
        name: warehouse.table(name).drop("record_id", "source_path", "loaded_at")
        for name in DATASETS
    }
    return union_with_label(
        "dataset", {name: profiling.profile_nulls(df) for name, df in datasets.items()}
    )


def municipality_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile blank municipality codes and missing leading zeros in the raw records and the registry lookup table."""
    warehouse = Warehouse(spark, data_dir)
    names = ("establishments", "municipalities")
    return union_with_label(
        "dataset",
        {name: profiling.profile_key(warehouse.table(name)) for name in names},
    )


def monthly_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile blank and short raw municipality codes by month to find the delivery that dropped leading zeros."""
    records = add_period_from_path(Warehouse(spark, data_dir).records(), "source_path")
    return profiling.profile_key(records, by=["mes_competencia"])


def load_month_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all records loaded in each UTC month belong to that month's dump."""
    records = (
        Warehouse(spark, data_dir)
        .clean()
        .withColumn("load_month", utc_month("loaded_at"))
    )
    return profiling.check_period_consistency(
        records, F.col("load_month"), by=["load_month"]
    )


def export_volume_check(
    spark: SparkSession, data_dir: str, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Check that the prior export meets the minimum row count for a complete delivery."""
    return quality.check_volume(
        Warehouse(spark, data_dir).table("prior_export"), min_rows
    )


def monthly_volume_check(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compare each month's record count with the median to detect incomplete or duplicated deliveries."""
    return quality.check_monthly_volume(
        count_by_month(Warehouse(spark, data_dir).records()), year
    )


def join_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published companies with no official code, excluding those abroad."""
    return quality.check_join_gaps(Warehouse(spark, data_dir).final())
