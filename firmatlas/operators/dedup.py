"""Deduplication, duplicate audits and row counts per pipeline stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.measures import percent, total
from firmatlas.operators.geography import LOCATION_KEY, enrich_geography
from firmatlas.operators.ranking import first_per_key, last_per_key
from firmatlas.operators.selection import INACTIVE, UNLISTED_ACTIVITY, rejection_reason
from firmatlas.rules import DEFAULT_RULES, Rules

COMPANY_KEY = ("cnpj_basico",)
COMPANY_MONTH_KEY = ("cnpj_basico", "mes_competencia")
LOAD_ORDER = ("record_id",)

FUNNEL_STAGES = ("bronze", "active", "keyed", "silver", "gold", "final")


def dedup_first(
    df: DataFrame,
    keys: Sequence[str] = COMPANY_KEY,
    order: Sequence[str] = LOAD_ORDER,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the earliest row per key, ordered by month and then ``order``. Null months rank last."""
    return first_per_key(df, keys, ["mes_competencia", *order], count_as)


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str] = COMPANY_KEY,
    order: Sequence[str] = LOAD_ORDER,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the latest row per key, ordered by month and then ``order``, descending. Null months rank last."""
    return last_per_key(df, keys, ["mes_competencia", *order], count_as)


def audit_deduplication(silver: DataFrame) -> DataFrame:
    """Count rows before and after deduplication by company, per month and over the whole period."""
    key_counts = silver.groupBy(*COMPANY_MONTH_KEY).agg(F.count("*").alias("rows"))
    rows_before = total("rows").alias("rows_before")
    monthly = key_counts.groupBy("mes_competencia").agg(
        rows_before, F.count("*").alias("rows_after")
    )
    overall = key_counts.agg(
        rows_before, F.count_distinct("cnpj_basico").alias("rows_after")
    )
    summary = monthly.withColumn("scope", F.lit("month")).unionByName(
        overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )
    rows_removed = F.col("rows_before") - F.col("rows_after")
    return summary.select(
        *("scope", "mes_competencia", "rows_before", "rows_after"),
        rows_removed.alias("rows_removed"),
        percent(rows_removed, "rows_before").alias("removed_pct"),
    )


def duplicate_groups(
    df: DataFrame, keys: Sequence[str] = ("cnpj_completo", "mes_competencia")
) -> DataFrame:
    """Return keys with more than one row. ``distinct_rows`` is 1 when the rows are exact duplicates."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """Unpivot a single row of counts into one row per stage, with the percentage retained from the previous stage."""
    stages = [
        F.struct(F.lit(name).alias("stage"), F.col(name).alias("row_count"))
        for name in counts.columns
    ]
    funnel = counts.select(F.posexplode(F.array(*stages))).select(
        (F.col("pos") + 1).alias("position"), "col.*"
    )
    previous_count = F.lag("row_count").over(Window.orderBy("position"))
    return funnel.withColumn(
        "kept_pct", percent("row_count", previous_count, if_empty=None)
    )


def compute_stage_funnel(
    clean: DataFrame, crosswalk: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows remaining after each stage, from cleaning to deduplication by company, in a single scan."""
    reason = F.col("reason")
    is_valid = F.col("reason").isNull()
    counts = (
        clean.withColumn("reason", rejection_reason(rules))
        .groupBy(
            "reason",
            *(
                F.when(is_valid, F.col(name)).alias(name)
                for name in (*COMPANY_KEY, *LOCATION_KEY)
            ),
        )
        .agg(F.count("*").alias("rows"))
    )
    # Count Gold rows through the actual join to expose any fan-out from duplicate crosswalk keys.
    counts = (
        enrich_geography(counts, crosswalk)
        .groupBy(*counts.columns)
        .agg(F.count("*").alias("matches"))
    )
    measures = [
        total("rows"),
        total("rows", where=is_valid | (reason != INACTIVE)),
        total("rows", where=is_valid | (reason == UNLISTED_ACTIVITY)),
        total("rows", where=is_valid),
        total(F.col("rows") * F.col("matches"), where=is_valid),
        F.count_distinct("cnpj_basico"),
    ]
    return funnel_from_counts(
        counts.agg(
            *(measure.alias(stage) for stage, measure in zip(FUNNEL_STAGES, measures))
        )
    )
