"""Audit the manually maintained crosswalk exceptions and measure their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.codes import official_code, registry_code
from firmatlas.functions.measures import total
from firmatlas.operators.geography import enrich_geography, registry_names
from firmatlas.schemas import GEOGRAPHY_COLUMNS

OLD_COLUMN_NAMES = dict(zip(GEOGRAPHY_COLUMNS, ("old_name", "old_code", "old_area")))


def audit_exceptions(
    exceptions: DataFrame,
    municipalities: DataFrame,
    official: DataFrame,
    location_counts: DataFrame,
) -> DataFrame:
    """Flag stale and duplicate exceptions, and add each code's row count from ``location_counts``."""
    entries = exceptions.withColumn("cod_mun_rfb", registry_code("cod_mun_rfb"))
    known_codes = registry_names(municipalities).select(
        "cod_mun_rfb", F.lit(True).alias("known_code")
    )
    known_targets = official.select(
        F.col("cd_mun").alias("codigo_ibge_7"), F.lit(True).alias("known_target")
    )
    entry_counts = entries.groupBy("cod_mun_rfb").agg(F.count("*").alias("entries"))
    silver_counts = location_counts.groupBy("cod_mun_rfb").agg(
        F.sum("row_count").alias("silver_rows")
    )
    return (
        entries.join(known_codes, "cod_mun_rfb", "left")
        .join(entry_counts, "cod_mun_rfb", "left")
        .join(silver_counts, "cod_mun_rfb", "left")
        .join(known_targets.distinct(), "codigo_ibge_7", "left")
        .select(
            "cod_mun_rfb",
            F.upper("uf_rfb").alias("uf_rfb"),
            official_code("codigo_ibge_7").alias("codigo_ibge_7"),
            F.upper("uf_ibge").alias("uf_ibge"),
            F.col("known_code").isNull().alias("unknown_code"),
            (F.col("codigo_ibge_7").isNotNull() & F.col("known_target").isNull()).alias(
                "unknown_target"
            ),
            (F.coalesce("entries", F.lit(1)) > 1).alias("repeated_code"),
            F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        )
    )


def reenrich_geography(gold: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Re-enrich rows with another crosswalk, keeping prior values as ``old_name``, ``old_code`` and ``old_area``."""
    return enrich_geography(gold.withColumnsRenamed(OLD_COLUMN_NAMES), crosswalk)


def compute_exception_coverage(
    location_counts: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Count rows that gain, lose, change or still lack an official code between two crosswalks.

    Counts are rolled up by code, state and grand total, as indicated by ``level``.
    """
    old = F.col("old_code")
    new = F.col("codigo_ibge_7")
    conditions = {
        "recovered": old.isNull() & new.isNotNull(),
        "lost": old.isNotNull() & new.isNull(),
        "changed": old != new,
        "remaining": old.isNull() & new.isNull(),
    }
    affected = reenrich_geography(
        enrich_geography(location_counts, before), after
    ).filter(F.coalesce(old != new, F.lit(True)))
    level = (
        F.when(F.grouping("uf") == 1, "total")
        .when(F.grouping("cod_mun_rfb") == 1, "state")
        .otherwise("code")
    )
    rollup_counts = affected.rollup("uf", "cod_mun_rfb").agg(
        level.alias("level"),
        *(
            total("row_count", where=cond).alias(name)
            for name, cond in conditions.items()
        ),
    )
    # A rollup of empty input has no grand total row, so always union a placeholder that contributes zero.
    zero_total = location_counts.sparkSession.range(0, 1, 1, 1).select(
        F.lit("total").alias("level")
    )
    return (
        rollup_counts.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "uf", "cod_mun_rfb")
        .agg(*(total(name).alias(name) for name in conditions))
    )
