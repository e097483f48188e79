"""Release audit report: record counts per pipeline stage and per manual exception."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.codes import official_code, registry_code
from firmatlas.functions.measures import total
from firmatlas.operators.geography import (
    LOCATION_KEY,
    enrich_geography,
    is_abroad,
    is_join_gap,
)
from firmatlas.schemas import EXCEPTION_SCHEMA

COUNT_COLUMNS = ("row_count", "published_rows")


def count_dedup_outcomes(silver: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Count records per code and state before (``row_count``) and after (``published_rows``) deduplication."""
    combined = silver.select(*LOCATION_KEY, F.lit(1), F.lit(0)).union(
        deduplicated.select(*LOCATION_KEY, F.lit(0), F.lit(1))
    )
    return (
        combined.toDF(*LOCATION_KEY, *COUNT_COLUMNS)
        .groupBy(*LOCATION_KEY)
        .agg(*(total(name).alias(name) for name in COUNT_COLUMNS))
    )


def summarize_exception_usage(
    dedup_counts: DataFrame, exceptions: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return every exception as stored, including unused ones, with record counts for its matching crosswalk rows.

    A null state or official code in an exception acts as a wildcard among rows with the same registry code.
    """
    matched = dedup_counts.join(
        crosswalk.withColumnRenamed("uf_ibge", "uf"), list(LOCATION_KEY)
    ).select(
        F.col("cod_mun_rfb").alias("code"),
        "uf",
        F.col("codigo_ibge_7").alias("target"),
        *COUNT_COLUMNS,
    )
    state = F.upper("uf_ibge")
    target_code = official_code("codigo_ibge_7")
    is_match = (state.isNull() | (state == F.col("uf"))) & (
        target_code.isNull() | (target_code == F.col("target"))
    )
    distinct_exceptions = exceptions.select(*EXCEPTION_SCHEMA.names).distinct()
    joined = distinct_exceptions.join(
        matched, registry_code("cod_mun_rfb") == F.col("code"), "left"
    )
    return joined.groupBy(*distinct_exceptions.columns).agg(
        *(total(name, where=is_match).alias(name) for name in COUNT_COLUMNS)
    )


def run_report(
    dedup_counts: DataFrame,
    exception_usage: DataFrame,
    crosswalk: DataFrame,
    bronze_rows: int,
    silver_rows: int,
) -> DataFrame:
    """Build the report's ``stage`` section (counts per layer, abroad and unmatched) and ``exception`` section."""

    def build_stage_metrics(
        item: str, row_count: Column, condition: Column | None = None
    ) -> Column:
        published_count = total("published_rows", condition).alias("published_rows")
        return F.struct(
            F.lit(item).alias("item"),
            row_count.cast("bigint").alias("row_count"),
            published_count,
        )

    stage_filters = {"gold": None, "abroad": is_abroad(), "gap": is_join_gap()}
    stages = [
        build_stage_metrics("bronze", F.lit(bronze_rows)),
        build_stage_metrics("silver", F.lit(silver_rows)),
    ]
    stages += [
        build_stage_metrics(item, total("row_count", condition), condition)
        for item, condition in stage_filters.items()
    ]
    by_stage = enrich_geography(dedup_counts, crosswalk).agg(
        F.array(*stages).alias("stages")
    )
    by_stage = by_stage.select(F.lit("stage").alias("section"), F.inline("stages"))
    by_exception = exception_usage.selectExpr(
        "'exception' AS section", "cod_mun_rfb AS item", "uf_rfb", *COUNT_COLUMNS
    )
    return by_exception.unionByName(by_stage, allowMissingColumns=True)
