"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.text import is_digits

# 2^15 registers take 16 KiB and give a standard error of 0.6%.
HLL_LOG_REGISTERS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
MIN_OPENING_DATE = date(1900, 1, 1)


def build_company_sketches(active_records: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and a HyperLogLog ``sketch`` of company keys per state and month."""
    return (
        active_records.filter(
            F.col("uf").isNotNull() & F.col("mes_competencia").isNotNull()
        )
        .groupBy("uf", "mes_competencia")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("cnpj_basico", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_distinct_companies(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct companies per state and month, per state, per month and overall."""
    return sketches.cube("uf", "mes_competencia").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_companies"),
    )


def age_quantiles(
    sites: DataFrame, as_of: date, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate per-state percentiles of site age in days at ``as_of``, excluding invalid or out-of-range dates."""
    date_parts = [
        F.substring("data_inicio", start, length)
        for start, length in ((1, 4), (5, 2), (7, 2))
    ]
    opening_date = F.when(
        is_digits("data_inicio", 8), F.concat_ws("-", *date_parts).try_cast("date")
    )
    ages = sites.filter(opening_date.between(MIN_OPENING_DATE, as_of)).withColumn(
        "age", F.datediff(F.lit(as_of), opening_date)
    )
    quantiles = F.percentile_approx(
        "age", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    by_state = ages.groupBy("uf").agg(
        F.count("*").alias("site_count"), quantiles.alias("age_days")
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "age_days")
    return by_state.select("uf", "site_count", F.inline(pairs)).select(
        "uf", "percentile", "site_count", "age_days"
    )
