"""Ingest zipped dumps into stored tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import storage
from firmatlas.operators.cleaning import clean_records, clean_text, add_period_from_path
from firmatlas.operators.selection import (
    has_company_key,
    is_active,
    select_silver,
    warn_empty_selection,
)
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.schemas import RECORD_SCHEMA, SELECTION_FIELDS
from firmatlas.sinks.tables import write_parquet
from firmatlas.sources.archives import REGISTRY_DUMP, ArchiveScan, discover_archives
from firmatlas.sources.files import Tree
from firmatlas.sources.tables import DELIVERY_FOLDER, read_parquet, read_records
from firmatlas.sources.zip_members import LOADED, DumpFormat
from firmatlas.workspace import materialize, observed, scratch_folder

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """Silver records with their lineage, the skipped inputs, and the row count after each stage."""

    silver: DataFrame
    skipped: DataFrame
    stage_counts: dict[str, int]


def ingest_archives(
    archives: DataFrame,
    rules: Rules = DEFAULT_RULES,
    dump: DumpFormat = REGISTRY_DUMP,
    extra_fields: Sequence[str] = (),
) -> IngestResult:
    """Read, clean and filter the listed archives, skipping invalid ones.

    Silver is a small fraction of the dumps. Materializing it avoids decompressing them again downstream,
    even after an executor is lost.
    """
    scan = ArchiveScan(archives, dump)
    # Observations block predicate pushdown, so clean only the fields the counts need here and defer the rest.
    counted_fields = ["situacao_cadastral", "cnpj_basico"]
    records, bronze_obs = observed(
        clean_text(scan.records([*SELECTION_FIELDS, *extra_fields]), counted_fields),
        bronze=F.count("*"),
        active=F.count_if(is_active(rules)),
        keyed=F.count_if(is_active(rules) & has_company_key()),
    )
    cleaned = clean_records(records, "file_path", already_clean=counted_fields)
    silver, silver_obs = observed(select_silver(cleaned, rules), silver=F.count("*"))
    silver = materialize(silver.drop("situacao_cadastral"), "silver")
    stage_counts = {**bronze_obs.get, **silver_obs.get}
    log.info("rows per stage: %s", stage_counts)
    if not stage_counts["silver"]:
        warn_empty_selection(rules)
    return IngestResult(silver, scan.skipped(), stage_counts)


def _write_by_month(records: DataFrame, path: str) -> DataFrame:
    with_period = add_period_from_path(records, "source_path")
    with_period.write.partitionBy("mes_competencia").parquet(path)
    return read_parquet(records.sparkSession, path, with_period.schema)


def ensure_partitioned_by_month(records: DataFrame) -> DataFrame:
    """Return raw records partitioned by month, rewriting an unpartitioned table once for all downstream jobs."""
    if "mes_competencia" in records.columns:
        return records
    return _write_by_month(
        records, scratch_folder(records.sparkSession, "bronze_months")
    )


def load_records(
    spark: SparkSession,
    raw_root: Tree,
    table_path: str,
    loaded_at: datetime | None = None,
    dump: DumpFormat = REGISTRY_DUMP,
) -> DataFrame:
    """Append the raw records of new archives to a Bronze table and return the full table.

    The histories, models and streams read this table. Each load is staged, partitioned by month, and committed as
    one ``delivery=N`` folder. Reruns are idempotent: no archive is duplicated or lost, even after an interruption.
    Archives are identified by their path relative to the root, so all loads must use the same root.
    """
    deliveries = [
        name
        for name in storage.list_children(spark, table_path)
        if not name.startswith(("_", "."))
    ]
    if not all(name.startswith(DELIVERY_FOLDER) for name in deliveries):
        raise FileExistsError(f"{table_path} holds something other than earlier loads")
    existing = read_records(spark, storage.create_folder(spark, table_path))
    loaded_paths = existing.select(F.col("source_path").alias("file_path")).distinct()
    scan = ArchiveScan(
        discover_archives(spark, raw_root).join(loaded_paths, "file_path", "left_anti"),
        dump,
    )
    records = scan.identified_records(
        after_id=existing.agg(F.max("record_id")).first()[0] or 0
    ).withColumns(
        {
            "source_path": F.col("file_path"),
            "loaded_at": F.lit(loaded_at or datetime.now(timezone.utc)),
        }
    )
    staging_path = storage.make_staging_path(table_path)
    _write_by_month(records.select(*RECORD_SCHEMA.names), staging_path)
    storage.move(
        spark, staging_path, f"{table_path}/{DELIVERY_FOLDER}{len(deliveries) + 1}"
    )
    return read_records(spark, table_path)


def report_archives(
    spark: SparkSession, raw_root: Tree, output: str, dump: DumpFormat = REGISTRY_DUMP
) -> DataFrame:
    """Write the ``members`` report (status of every archive member) and ``skipped`` (those yielding no records)."""
    members = write_parquet(
        ArchiveScan(discover_archives(spark, raw_root), dump).report(),
        f"{output}/members",
    )
    write_parquet(members.filter(F.col("status") != LOADED), f"{output}/skipped")
    return members
