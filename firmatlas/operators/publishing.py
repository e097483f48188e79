"""Build the seven-column published table, conform legacy exports to its schema and reconcile releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.codes import COMPANY_KEY_WIDTH, official_code
from firmatlas.functions.measures import changed_fields
from firmatlas.functions.months import normalize_month, format_month
from firmatlas.functions.text import empty_to_null, is_digits
from firmatlas.operators.cleaning import normalize_names
from firmatlas.operators.dedup import (
    COMPANY_KEY,
    COMPANY_MONTH_KEY,
    LOAD_ORDER,
    dedup_first,
    dedup_latest,
)
from firmatlas.operators.geography import enrich_geography
from firmatlas.operators.ranking import first_per_key
from firmatlas.schemas import PUBLISHED_COLUMNS, SILVER_COLUMNS

KEY, *VALUE_COLUMNS = PUBLISHED_COLUMNS
DESCRIPTIVE_COLUMNS = [name for name in VALUE_COLUMNS if name != "mes_competencia"]

# The fields appended to the company key to form the full site key.
FULL_KEY_FIELDS = ("cnpj_ordem", "cnpj_dv")


def project_published(gold: DataFrame) -> DataFrame:
    """Select the published columns from enriched rows."""
    return gold.select(F.col("cnpj_basico").alias(KEY), *VALUE_COLUMNS)


def has_valid_site_key() -> Column:
    """Return whether a record's company, site and check digits form a 14-digit key."""
    return (
        is_digits("cnpj_basico", COMPANY_KEY_WIDTH)
        & is_digits("cnpj_ordem", 4)
        & is_digits("cnpj_dv", 2)
    )


def key_by_site(silver: DataFrame) -> DataFrame:
    """Replace the company key with the 14-digit site key so that deduplication preserves each branch."""
    return silver.filter(has_valid_site_key()).withColumn(
        "cnpj_basico", F.concat("cnpj_basico", *FULL_KEY_FIELDS)
    )


def filter_invalid_site_keys(silver: DataFrame) -> DataFrame:
    """Return the records with an invalid site key, which :func:`key_by_site` drops."""
    return silver.filter(~has_valid_site_key())


def silver_to_final(
    silver: DataFrame,
    crosswalk: DataFrame,
    order_by: Sequence[str] = LOAD_ORDER,
    *,
    per_month: bool = False,
    latest: bool = False,
) -> DataFrame:
    """Build the published table from the first or latest record per company, or per company and month.

    Deduplication does not depend on geography, so it runs first and only the remaining rows are enriched.
    """
    dedup = dedup_latest if latest else dedup_first
    deduplicated = dedup(
        silver.select(*SILVER_COLUMNS, *order_by),
        COMPANY_MONTH_KEY if per_month else COMPANY_KEY,
        order_by,
    )
    return project_published(enrich_geography(deduplicated, crosswalk))


def sample_first_companies(published: DataFrame, n: int = 100) -> DataFrame:
    """Return the first ``n`` rows by key in a single sorted partition, for a human-readable sample file."""
    return published.orderBy(KEY).limit(n).repartition(1).sortWithinPartitions(KEY)


def filter_period(export: DataFrame, year: int, month: int) -> DataFrame:
    """Filter to one month, formatted as ``1``, ``01`` or ``2024-01``, and normalize it to ``YYYY-MM``."""
    period = format_month(year, month)
    in_period = (
        F.col("mes_competencia").cast("string").isin(str(month), f"{month:02d}", period)
    )
    return export.filter(in_period).withColumn("mes_competencia", F.lit(period))


def conform_export(export: DataFrame, year: int) -> DataFrame:
    """Conform a legacy all-string export to the published schema, keeping each company's earliest row.

    These exports have no load order, so the lowest values break ties. Months without a year use ``year``.
    """
    trimmed = export.select(
        [empty_to_null(F.trim(name)).alias(name) for name in PUBLISHED_COLUMNS]
    )
    typed = normalize_names(
        trimmed.filter(F.col(KEY).isNotNull()), "nome_municipio"
    ).withColumns(
        {
            "uf": F.upper("uf"),
            "codigo_ibge_7": official_code("codigo_ibge_7"),
            "mes_competencia": normalize_month("mes_competencia", year),
        }
    )
    return first_per_key(typed, [KEY], ["mes_competencia", *DESCRIPTIVE_COLUMNS])


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join on the key, returning ``old`` and ``new`` structs that are null on the unmatched side."""
    row = F.struct(*VALUE_COLUMNS)
    return old.select(KEY, row.alias("old")).join(
        new.select(KEY, row.alias("new")), KEY, "full"
    )


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each company in two releases as added, removed, changed or same, ignoring the month."""
    before, after = F.col("old"), F.col("new")
    differences = F.when(
        before.isNotNull() & after.isNotNull(),
        changed_fields(before, after, DESCRIPTIVE_COLUMNS),
    )
    outcome = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(differences.isNull(), "same")
    )
    return _join_old_and_new(old, new).select(
        KEY,
        outcome.otherwise("changed").alias("outcome"),
        differences.alias("changed_fields"),
        before["codigo_ibge_7"].alias("old_code"),
        after["codigo_ibge_7"].alias("new_code"),
    )


def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge ``source`` into ``target`` by key, replacing entire rows. ``action`` is inserted, updated or kept."""
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .otherwise("updated")
    )
    merged = _join_old_and_new(target, source).select(
        KEY, F.coalesce("new", "old").alias("row"), action.alias("action")
    )
    return merged.select(KEY, "row.*", "action")
