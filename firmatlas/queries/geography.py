"""Queries that load and match the geographic lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators import geography
from firmatlas.operators.exceptions import audit_exceptions, compute_exception_coverage
from firmatlas.plans.maintenance import apply_exceptions
from firmatlas.plans.stages import store_gold
from firmatlas.queries.warehouse import Warehouse
from firmatlas.schemas import SILVER_COLUMNS
from firmatlas.sinks.tables import write_csv
from firmatlas.sources import lists
from firmatlas.workspace import scratch_folder


def load_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the registry's municipality table through its Latin-1 CSV format and normalise it."""
    path = scratch_folder(spark, "municipalities")
    write_csv(
        Warehouse(spark, data_dir).table("municipalities"),
        path,
        quoteAll=True,
        **lists.MUNICIPALITY_CSV,
    )
    return geography.normalize_municipalities(lists.read_municipalities(spark, path))


def load_official_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the official municipality table through CSV and add the normalised names used for matching."""
    path = scratch_folder(spark, "official_areas")
    write_csv(Warehouse(spark, data_dir).table("official_areas"), path)
    return geography.normalize_official(lists.read_official_geography(spark, path))


def load_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manual exceptions, flag stale or duplicate entries, and count the Silver rows each affects."""
    warehouse = Warehouse(spark, data_dir)
    exceptions = lists.read_exceptions(spark, warehouse.path("geo_exceptions"))
    return audit_exceptions(
        exceptions,
        warehouse.table("municipalities"),
        warehouse.table("official_areas"),
        warehouse.places(),
    )


def municipality_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map registry codes to official codes by name, with manual exceptions taking precedence."""
    lookups = Warehouse(spark, data_dir).geography
    return geography.build_crosswalk(
        lookups.municipalities, lookups.official, lookups.exceptions
    )


def enrich_by_name_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich Silver without exceptions: join the registry name on code, then the official code on name and state."""
    warehouse = Warehouse(spark, data_dir)
    silver = warehouse.silver().select("record_id", "cnpj_basico", "uf", "cod_mun_rfb")
    with_names = geography.join_municipality(silver, warehouse.table("municipalities"))
    return geography.join_official_by_name(
        with_names, warehouse.table("official_areas")
    )


def exception_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose match is recovered, lost or changed by the exceptions, per code, per state and in total."""
    warehouse = Warehouse(spark, data_dir)
    return compute_exception_coverage(
        warehouse.places(),
        warehouse.geography.with_exceptions(None).crosswalk,
        warehouse.crosswalk,
    )


def exception_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the exceptions into a Gold table written without them and return the audit trail."""
    warehouse = Warehouse(spark, data_dir)
    output = scratch_folder(spark, "exception_backfill")
    silver = warehouse.silver().select("record_id", *SILVER_COLUMNS)
    store_gold(
        silver, warehouse.geography.with_exceptions(None).crosswalk, f"{output}/gold"
    )
    return apply_exceptions(
        spark, f"{output}/gold", warehouse.crosswalk, f"{output}/audit_trail"
    ).select(
        *("record_id", "cnpj_basico", "uf", "cod_mun_rfb", "mes_competencia"),
        *("old_name", "new_name", "old_code", "new_code"),
    )
