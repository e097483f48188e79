"""Queries that diagnose and repair unresolved municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmatlas.functions.months import format_month
from firmatlas.operators import diagnosis
from firmatlas.operators.suggestions import find_nearest_names, suggest_exceptions
from firmatlas.plans.investigation import investigate_unresolved, trace_month_orphans
from firmatlas.plans.repair import repair_geography
from firmatlas.plans.stages import store_gold
from firmatlas.queries.warehouse import YEAR, Warehouse
from firmatlas.schemas import SILVER_COLUMNS
from firmatlas.workspace import checkpoint, materialize, scratch_folder


def unresolved_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold rows missing a municipality name or official code, with the cause."""
    warehouse = Warehouse(spark, data_dir)
    return diagnosis.classify_unresolved(warehouse.gold(), warehouse.crosswalk).select(
        "record_id",
        "cnpj_basico",
        "uf",
        "cod_mun_rfb",
        "mes_competencia",
        "registry_name",
        "causa",
    )


def unresolved_cause_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank causes by unresolved Gold row count, with their share of all Gold rows."""
    warehouse = Warehouse(spark, data_dir)
    return diagnosis.rank_unresolved_causes(
        checkpoint(warehouse.places()), warehouse.crosswalk
    )


def unresolved_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by unresolved Gold row count."""
    warehouse = Warehouse(spark, data_dir)
    return diagnosis.count_unresolved_by_state(warehouse.places(), warehouse.crosswalk)


def top_unresolved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 (municipality code, state) pairs with the most unresolved rows, with the cause."""
    warehouse = Warehouse(spark, data_dir)
    return diagnosis.top_unresolved_codes(warehouse.places(), warehouse.crosswalk)


def top_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent registry municipalities with no official match."""
    warehouse = Warehouse(spark, data_dir)
    return diagnosis.top_unmatched_names(warehouse.places(), warehouse.crosswalk)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver rows whose municipality code is missing or not in the registry lookup table."""
    warehouse = Warehouse(spark, data_dir)
    return diagnosis.filter_orphan_codes(
        warehouse.silver().select("record_id", *SILVER_COLUMNS),
        warehouse.table("municipalities"),
    )


def top_orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent municipality codes missing from the registry lookup table."""
    warehouse = Warehouse(spark, data_dir)
    return diagnosis.top_orphan_codes(
        warehouse.places(), warehouse.table("municipalities")
    )


def unresolved_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 Gold rows with no municipality name for inspection."""
    return diagnosis.sample_unresolved(Warehouse(spark, data_dir).gold())


def unresolved_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the causes of missing geography in the zipped dumps and write the detailed reports."""
    warehouse = Warehouse(spark, data_dir)
    output = scratch_folder(spark, "investigation")
    return investigate_unresolved(
        spark, warehouse.restore("raw_files"), warehouse.geography, output
    )["causes"]


def exception_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest official municipalities whose names equal or contain the prefix of each unmatched registry name."""
    warehouse = Warehouse(spark, data_dir)
    return suggest_exceptions(
        diagnosis.find_unresolved_locations(warehouse.places(), warehouse.crosswalk),
        warehouse.geography.official,
    )


def nearest_official_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmatched registry name to the three closest official names in the same state."""
    warehouse = Warehouse(spark, data_dir)
    nearest = find_nearest_names(
        diagnosis.find_unresolved_locations(warehouse.places(), warehouse.crosswalk),
        warehouse.geography.official,
    )
    return nearest.withColumnRenamed("row_count", "affected_rows").select(
        "cod_mun_rfb",
        "uf",
        "position",
        "registry_name",
        "cd_mun",
        "nm_mun",
        "distance",
        "affected_rows",
    )


def stored_month_orphans(
    spark: SparkSession, data_dir: str, month: str = format_month(YEAR, 1)
) -> DataFrame:
    """Write Gold, read back one month and return its 50 most frequent orphan municipality codes."""
    warehouse = Warehouse(spark, data_dir)
    output = scratch_folder(spark, "month_orphans")
    store_gold(
        warehouse.silver().select("record_id", *SILVER_COLUMNS),
        warehouse.crosswalk,
        f"{output}/gold",
    )
    gold_paths = [f"{output}/gold_{month}", f"{output}/gold"]
    return trace_month_orphans(
        gold_paths, warehouse.table("municipalities"), month, f"{output}/reports"
    )["orphans"]


def reviewed_repair_loop(
    spark: SparkSession, data_dir: str, decisions: DataFrame | None = None
) -> DataFrame:
    """Apply review decisions (default: ``geo_decisions``) and return the outcome per unresolved code and state."""
    warehouse = Warehouse(spark, data_dir)
    output = scratch_folder(spark, "repair")
    decisions = (
        warehouse.optional_table("geo_decisions") if decisions is None else decisions
    )
    silver = materialize(
        warehouse.silver().select("record_id", *SILVER_COLUMNS), "silver"
    )
    return repair_geography(silver, warehouse.geography, output, decisions).outcome
