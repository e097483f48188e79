"""Queries for each pipeline stage, from raw records to one published row per company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators import dedup, selection
from firmatlas.operators.publishing import FULL_KEY_FIELDS, silver_to_final
from firmatlas.plans import stages
from firmatlas.queries.warehouse import Warehouse
from firmatlas.schemas import REGISTRY_FIELDS, SILVER_COLUMNS
from firmatlas.workspace import scratch_folder


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip stray quotes and whitespace, normalise keys and add the month to each record."""
    return (
        Warehouse(spark, data_dir)
        .clean(*REGISTRY_FIELDS)
        .drop("source_path", "loaded_at")
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver: the cleaned records of active sites with a logistics activity."""
    return selection.bronze_to_silver(Warehouse(spark, data_dir).records()).select(
        "record_id", *SILVER_COLUMNS
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records excluded from Silver with their rejection reason, so every record is accounted for."""
    return selection.rejected_records(Warehouse(spark, data_dir).clean()).select(
        "record_id",
        "source_path",
        "cnpj_basico",
        "situacao_cadastral",
        "cnae_principal",
        "mes_competencia",
        "reason",
    )


def strict_activity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records selected by the comma-bounded rule or by the token rule, to show where the two disagree."""
    comparison = selection.compare_activity_rules(Warehouse(spark, data_dir).clean())
    return comparison.select(
        "record_id",
        "cnpj_basico",
        "cnae_principal",
        "cnae_secundario",
        "by_bounds",
        "by_tokens",
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return Gold: Silver enriched with municipality name, official code and area (null if unmatched)."""
    warehouse = Warehouse(spark, data_dir)
    silver = warehouse.silver().select("record_id", *SILVER_COLUMNS)
    return stages.store_gold(silver, warehouse.crosswalk, scratch_folder(spark, "gold"))


def gold_to_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return Final: each company's first Gold row, projected to the seven published columns."""
    gold = (
        Warehouse(spark, data_dir)
        .gold()
        .select("record_id", *SILVER_COLUMNS, "nome_municipio", "codigo_ibge_7")
    )
    return stages.write_final(gold, scratch_folder(spark, "final"))


def latest_company_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Final from each company's latest Gold row instead of its first."""
    warehouse = Warehouse(spark, data_dir)
    return silver_to_final(warehouse.silver(), warehouse.crosswalk, latest=True)


def full_key_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per site, keyed by its 14-digit CNPJ so that branches remain distinct."""
    warehouse = Warehouse(spark, data_dir)
    silver = warehouse.silver(*FULL_KEY_FIELDS).select(
        "record_id", *SILVER_COLUMNS, *FULL_KEY_FIELDS
    )
    return stages.write_sites(
        silver, warehouse.crosswalk, scratch_folder(spark, "sites")
    )


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Silver rows removed when deduplicating by company, per month and overall."""
    return dedup.audit_deduplication(Warehouse(spark, data_dir).silver())


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage, from raw records to Final."""
    warehouse = Warehouse(spark, data_dir)
    return dedup.compute_stage_funnel(warehouse.clean(), warehouse.crosswalk)
