"""Diagnostic reports for missing geography, and audits of earlier exports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import storage
from firmatlas.functions.codes import registry_code
from firmatlas.functions.measures import total
from firmatlas.functions.months import split_month
from firmatlas.operators import diagnosis, extract_audit
from firmatlas.operators.geography import (
    LOCATION_KEY,
    Geography,
    count_by_location,
    enrich_geography,
)
from firmatlas.operators.profiling import (
    blank_conditions,
    blank_overlap,
    count_blanks_by_group,
    row_count_aggregates,
    profile_key,
)
from firmatlas.operators.publishing import filter_period
from firmatlas.operators.ranking import top_rows
from firmatlas.plans.ingest import ingest_archives
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.schemas import ARCHIVE_ORIGIN, text_schema
from firmatlas.sinks.tables import write_reports
from firmatlas.sources.archives import discover_archives
from firmatlas.sources.extracts import scan_extracts
from firmatlas.sources.files import Tree, list_files
from firmatlas.sources.tables import describe_table, empty_table, read_parquet
from firmatlas.workspace import checkpoint, materialize, observed

log = logging.getLogger(__name__)


def investigate_unresolved(
    spark: SparkSession,
    raw_root: Tree,
    geography: Geography,
    output: str,
    rules: Rules = DEFAULT_RULES,
    year: int | None = None,
    month: int | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the enriched records from the dumps, and report which have unresolved geography and why."""
    ingested = ingest_archives(discover_archives(spark, raw_root, year, month), rules)
    crosswalk = geography.crosswalk
    gold = enrich_geography(ingested.silver, crosswalk)
    location_counts = checkpoint(count_by_location(ingested.silver))
    reports = {
        "causes": diagnosis.rank_unresolved_causes(location_counts, crosswalk),
        "blank_overlap": blank_overlap(gold),
        "by_state": diagnosis.count_unresolved_by_state(location_counts, crosswalk),
        "sample": diagnosis.sample_unresolved(gold, ARCHIVE_ORIGIN),
        "code_lengths": profile_key(geography.municipalities),
        "top_codes": diagnosis.top_unresolved_codes(location_counts, crosswalk),
        "top_names": diagnosis.top_unmatched_names(location_counts, crosswalk),
        "skipped": ingested.skipped,
    }
    return write_reports(reports, output)


def diagnose_export(
    spark: SparkSession, export_path: str, output: str, sample_size: int = 25
) -> dict[str, DataFrame]:
    """Report missing municipality names or official codes in a published Parquet table, with sample rows."""
    export = read_parquet(spark, export_path)
    blank_name, blank_code = blank_conditions().values()
    reports = {
        "by_state": count_blanks_by_group(export),
        "totals": export.agg(
            *row_count_aggregates(either_blank=blank_name | blank_code)
        ),
        "sample": top_rows(
            diagnosis.filter_unresolved(export, ["nome_municipio"]),
            export.columns,
            sample_size,
        ),
    }
    return write_reports(reports, output)


def _read_month_locations(
    spark: SparkSession, candidate_paths: Sequence[str], year: int, month: int
) -> DataFrame:
    """Read the month's codes and states from the first existing table. Empty if there is no table or code column."""
    path = next((path for path in candidate_paths if storage.exists(spark, path)), None)
    empty_df = empty_table(spark, text_schema(*LOCATION_KEY))
    if path is None:
        log.warning("none of these tables exists: %s", ", ".join(candidate_paths))
        return empty_df
    df = read_parquet(spark, path)
    log.info("opened %s, with the columns %s", path, ", ".join(df.columns))
    columns = {name.lower() for name in df.columns}
    if "cod_mun_rfb" not in columns:
        log.warning(
            "%s has no column cod_mun_rfb, so its missing geography cannot be traced",
            path,
        )
        return empty_df
    rows = filter_period(df, year, month) if "mes_competencia" in columns else df
    state = F.col("uf") if "uf" in columns else F.lit(None)
    return rows.select(
        F.col("cod_mun_rfb").cast("string"), F.coalesce(state, F.lit(""))
    ).toDF(*LOCATION_KEY)


def trace_month_orphans(
    candidate_paths: Sequence[str],
    municipalities: DataFrame,
    month: str,
    output: str,
    k: int = 50,
) -> dict[str, DataFrame]:
    """Trace a month's missing geography in a stored enriched table to codes absent from the registry lookup.

    Reads the first existing table in ``candidate_paths``, unfiltered if it has no month column. The reports are
    ``table`` (its columns), ``code_lengths`` (the month's rows with short or empty codes) and the top ``orphans``.
    """
    spark = municipalities.sparkSession
    rows = _read_month_locations(spark, candidate_paths, *split_month(month))
    location_counts, month_obs = observed(
        count_by_location(rows.withColumn("cod_mun_rfb", registry_code("cod_mun_rfb"))),
        month_rows=total("row_count"),
    )
    orphans = diagnosis.filter_orphan_codes(checkpoint(location_counts), municipalities)
    orphans, orphan_obs = observed(orphans, orphan_rows=total("row_count"))
    top_orphans = top_rows(checkpoint(orphans), [F.desc("row_count"), *LOCATION_KEY], k)
    totals = {
        name: F.lit(count).cast("bigint")
        for name, count in {**month_obs.get, **orphan_obs.get}.items()
    }
    reports = {
        "table": describe_table(spark, dict(zip(candidate_paths, candidate_paths))),
        "code_lengths": profile_key(rows),
        "orphans": top_orphans.withColumns(totals),
    }
    return write_reports(reports, output)


def audit_extracts(
    spark: SparkSession,
    root: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    min_rows: int = extract_audit.MIN_ROWS,
    suffix: str = "",
) -> dict[str, DataFrame]:
    """Run the seven-part audit on files under ``root`` ending in ``suffix``, and write summary and detail reports."""
    files = list_files(spark, root).filter(F.col("file_path").endswith(suffix))
    lines = materialize(scan_extracts(files), "extract_lines")
    reports = {
        "audit": extract_audit.audit_extracts(lines, rules, min_rows),
        "fill_rates": extract_audit.fill_rates(lines),
        "gap_codes": extract_audit.top_join_gap_codes(lines),
        "first_and_last_rows": extract_audit.first_and_last_rows(lines),
    }
    return write_reports(reports, output)
