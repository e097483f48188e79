"""Approximate aggregations, graph analytics and ML models over the registry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators import models, networks, sketches
from firmatlas.operators.history import current_records, get_current_selected_sites
from firmatlas.operators.selection import get_active_records
from firmatlas.operators.summaries import frequent_activities
from firmatlas.queries.warehouse import YEAR, Warehouse
from firmatlas.sinks.tables import write_metrics, write_parquet
from firmatlas.workspace import observed, scratch_folder


def approx_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active companies by state and month, at every aggregation level, from stored sketches."""
    company_sketches = sketches.build_company_sketches(
        get_active_records(Warehouse(spark, data_dir).clean())
    )
    return sketches.estimate_distinct_companies(
        write_parquet(company_sketches, scratch_folder(spark, "sketches"))
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age quantiles of active logistics sites per state, as of year end."""
    sites = get_current_selected_sites(
        Warehouse(spark, data_dir).clean("data_inicio"), ["uf", "data_inicio"]
    )
    return sketches.age_quantiles(sites, date(YEAR, 12, 31))


def approx_frequent_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent secondary activities in the registry. Despite its name, ``approx_count`` is exact."""
    return frequent_activities(Warehouse(spark, data_dir).clean()).withColumnRenamed(
        "occurrences", "approx_count"
    )


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies by shared email addresses and phone numbers to identify related businesses."""
    return networks.group_by_shared_contact(
        Warehouse(spark, data_dir).clean(*networks.CONTACT_FIELDS)
    )


def branch_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities as logistics headquarters hubs using PageRank over branch-to-head-office edges."""
    return networks.rank_branch_network(
        Warehouse(spark, data_dir).clean("matriz_filial")
    )


def municipality_from_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the municipality from the address for sites with an unknown code and for the holdout set."""
    warehouse = Warehouse(spark, data_dir)
    path = scratch_folder(spark, "predicted_municipalities")
    sites = current_records(
        warehouse.clean(*models.ADDRESS_FIELDS), [*models.ADDRESS_FIELDS, "cod_mun_rfb"]
    )
    predictions = models.predict_municipalities(
        sites, warehouse.table("municipalities")
    )
    predictions, observation = observed(
        predictions, held_out_accuracy=models.holdout_accuracy()
    )
    stored = write_parquet(predictions, path)
    write_metrics(spark, path, **observation.get)
    return stored


def logistics_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score active companies by similarity to logistics companies to find those the activity code filter misses."""
    warehouse = Warehouse(spark, data_dir)
    path = scratch_folder(spark, "lookalike_scores")
    sites = current_records(
        warehouse.clean(*models.PROFILE_FIELDS), models.PROFILE_FIELDS
    )
    stored = write_parquet(models.score_lookalikes(sites), path)
    write_metrics(spark, path, held_out_area_under_roc=models.area_under_roc(stored))
    return stored


def municipality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into five segments by their mix of logistics activities."""
    return models.segment_municipalities(Warehouse(spark, data_dir).final())
