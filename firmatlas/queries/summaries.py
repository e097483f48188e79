"""Summary queries that aggregate logistics companies by location and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators import summaries
from firmatlas.operators.selection import get_active_records
from firmatlas.queries.warehouse import Warehouse, union_with_label
from firmatlas.sinks.tables import write_parquet, write_reports
from firmatlas.workspace import scratch_folder


def summary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary of active logistics companies per municipality and read it back."""
    return write_parquet(
        summaries.summary_by_city(Warehouse(spark, data_dir).final()),
        scratch_folder(spark, "cities"),
    )


def summary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write separate company distributions by primary activity, by state and overall, and return their union."""
    tables = summaries.distributions(Warehouse(spark, data_dir).final())
    return union_with_label(
        "summary", write_reports(tables, scratch_folder(spark, "summaries"))
    )


def top_groups_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four primary activities and states, with the rest aggregated into one row each."""
    return union_with_label(
        "summary", summaries.top_with_others(Warehouse(spark, data_dir).final())
    )


def state_activity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies by state and logistics activity group, including secondary activities."""
    return summaries.activity_group_counts(Warehouse(spark, data_dir).final(), "uf")


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows and distinct companies for every combination of month, state and primary activity filters."""
    return summaries.dashboard_totals(Warehouse(spark, data_dir).silver())


def logistics_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every official municipality within its state by logistics companies per unit area."""
    warehouse = Warehouse(spark, data_dir)
    return summaries.company_density(warehouse.final(), warehouse.geography.official)


def activity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activities that co-occur with each logistics code, to inform changes to the code list."""
    return summaries.activity_cooccurrence(
        get_active_records(Warehouse(spark, data_dir).clean())
    )


def company_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logistics company's sites, states, municipalities and months before deduplication."""
    return summaries.company_footprint(Warehouse(spark, data_dir).gold())
