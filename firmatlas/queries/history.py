"""Queries that track changes between monthly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators import history
from firmatlas.operators.selection import is_selected
from firmatlas.queries.warehouse import Warehouse
from firmatlas.schemas import SITE_KEY


def corrected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per site and month, so late-arriving corrections replace the originals."""
    return history.get_latest_snapshots(Warehouse(spark, data_dir).clean()).select(
        *SITE_KEY,
        "mes_competencia",
        "record_id",
        *history.TRACKED_FIELDS,
        is_selected().alias("in_silver"),
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sites added, dropped or changed between consecutive monthly snapshots."""
    return history.detect_snapshot_changes(Warehouse(spark, data_dir).clean())


def establishment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse snapshots into validity periods in which a site's status, activity and location are unchanged."""
    return history.build_site_periods(Warehouse(spark, data_dir).clean())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registration status transitions of logistics sites per month, such as closures and reopenings."""
    return history.count_status_transitions(Warehouse(spark, data_dir).clean())


def relocation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relocation flows of active logistics sites between official municipalities."""
    warehouse = Warehouse(spark, data_dir)
    return history.compute_relocation_flows(warehouse.clean(), warehouse.crosswalk)


def monthly_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly churn: new, retained, returning and exiting logistics companies."""
    return history.compute_monthly_churn(Warehouse(spark, data_dir).silver())
