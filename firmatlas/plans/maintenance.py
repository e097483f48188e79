"""Incremental updates to stored tables, without a full rebuild."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.months import is_late_arriving
from firmatlas.operators.exceptions import OLD_COLUMN_NAMES, reenrich_geography
from firmatlas.operators.history import get_latest_snapshots
from firmatlas.operators.publishing import silver_to_final, upsert
from firmatlas.operators.quality import require_schema
from firmatlas.operators.selection import select_silver
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.sinks.tables import write_months, write_parquet
from firmatlas.sinks.versioned import VersionedTable
from firmatlas.sources.tables import read_parquet
from firmatlas.workspace import materialize, observed

log = logging.getLogger(__name__)


def publish_on_time_records(
    cleaned: DataFrame, crosswalk: DataFrame, root: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write one row per company and month to ``ano=/mes=`` partitions, excluding late-arriving records."""
    on_time = select_silver(cleaned, rules).filter(
        F.col("mes_competencia").isNotNull() & ~is_late_arriving()
    )
    return write_months(
        require_schema(silver_to_final(on_time, crosswalk, per_month=True)), root
    )


def replace_month(
    cleaned: DataFrame,
    crosswalk: DataFrame,
    root: str,
    month: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite one month's partition, including late-arriving records and corrections, and return the full table.

    If the records are partitioned by month, no other month is scanned.
    """
    corrected = select_silver(
        get_latest_snapshots(cleaned.filter(F.col("mes_competencia") == month)), rules
    )
    return write_months(
        require_schema(silver_to_final(corrected, crosswalk)), root, months=[month]
    )


def upsert_release(table: VersionedTable, new_rows: DataFrame) -> DataFrame:
    """Upsert a release into the stored table by company, and return the result with each row's ``action``."""
    merged = materialize(
        upsert(table.read(), require_schema(new_rows, table.schema)), "merged_release"
    )
    table.replace(merged.drop("action"))
    return merged


def apply_exceptions(
    spark: SparkSession, gold_path: str, crosswalk: DataFrame, audit_path: str
) -> DataFrame:
    """Re-enrich a stored Gold table with a new crosswalk, without reading the raw records.

    Returns the audit trail: the rows whose name or official code changes, with their old and new values.
    It is written first, so the table never changes without an audit trail.
    """
    gold = read_parquet(spark, gold_path)
    reenriched = reenrich_geography(gold, crosswalk)
    name_diff, code_diff, area_diff = (
        ~F.col(old).eqNullSafe(F.col(new)) for new, old in OLD_COLUMN_NAMES.items()
    )
    observed_df, observation = observed(
        reenriched, changes=F.count_if(name_diff | code_diff | area_diff)
    )
    audit_trail = observed_df.filter(name_diff | code_diff).drop("old_area", "area_km2")
    audit_trail = audit_trail.withColumnsRenamed(
        {"nome_municipio": "new_name", "codigo_ibge_7": "new_code"}
    )
    stored_audit_trail = write_parquet(audit_trail, audit_path)
    log.info(
        "the new crosswalk changes %d rows of %s", observation.get["changes"], gold_path
    )
    if observation.get["changes"]:
        write_parquet(reenriched.select(*gold.columns), gold_path)
    return stored_audit_trail
