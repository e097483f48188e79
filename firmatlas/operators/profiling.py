"""Data profiling metrics, each computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.activities import primary_is_listed, secondary_is_listed
from firmatlas.functions.codes import REGISTRY_CODE_WIDTH
from firmatlas.functions.measures import percent
from firmatlas.functions.text import is_blank
from firmatlas.operators.ranking import with_row_number
from firmatlas.rules import DEFAULT_RULES, Rules


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return each column's null count, count of empty or space-only values, and fill rate."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("present"),
            F.count_if(F.trim(name) == "").alias("empty_rows"),
        )
        for name in df.columns
    ]
    counts = df.agg(
        F.count("*").alias("total_rows"), F.array(*column_stats).alias("columns")
    )
    return counts.select("total_rows", F.inline("columns")).select(
        "column_name",
        "total_rows",
        (F.col("total_rows") - F.col("present")).alias("null_rows"),
        "empty_rows",
        percent(
            F.col("present") - F.col("empty_rows"), "total_rows", if_empty=None
        ).alias("filled_pct"),
    )


def profile_key(
    df: DataFrame,
    column: str = "cod_mun_rfb",
    width: int = REGISTRY_CODE_WIDTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count unpadded codes that are null, empty or shorter than ``width``, optionally grouped by ``by``.

    Short codes indicate lost leading zeros. Empty codes count as short; nulls do not.
    """
    length = F.length(F.trim(column))
    return df.groupBy(*by).agg(
        F.count("*").alias("total_rows"),
        F.count_if(length.isNull()).alias("null_codes"),
        F.count_if(length == 0).alias("empty_codes"),
        F.count_if(length < width).alias("short_codes"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def blank_conditions() -> dict[str, Column]:
    """Return predicates for a missing municipality name and a missing official code."""
    return {
        "blank_names": is_blank("nome_municipio"),
        "blank_codes": is_blank("codigo_ibge_7"),
    }


def match_conditions(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return predicates for a listed primary activity, a listed secondary activity, and both."""
    primary = primary_is_listed(rules.activity_codes)
    secondary = secondary_is_listed(rules.activity_codes)
    return {
        "primary_rows": primary,
        "secondary_rows": secondary,
        "both_rows": primary & secondary,
    }


def row_count_aggregates(**conditions: Column) -> list[Column]:
    """Return aggregate expressions for ``total_rows`` and the row count of each named condition."""
    return [
        F.count("*").alias("total_rows"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    ]


def blank_overlap(df: DataFrame) -> DataFrame:
    """Count rows missing the name, the official code or both. ``impact_pct`` is the percentage missing both."""
    conditions = blank_conditions()
    name_blank, code_blank = conditions.values()
    counts = df.agg(
        *row_count_aggregates(
            **conditions,
            both_blank=name_blank & code_blank,
            only_name=name_blank & ~code_blank,
            only_code=code_blank & ~name_blank,
        )
    )
    return counts.withColumn("impact_pct", percent("both_blank", "total_rows"))


def count_blanks_by_group(df: DataFrame, group_column: str = "uf") -> DataFrame:
    """Return the groups with missing names or official codes, ranked by the sum of the two counts."""
    blank_count = F.col("blank_names") + F.col("blank_codes")
    counts = (
        df.groupBy(group_column)
        .agg(*row_count_aggregates(**blank_conditions()))
        .filter(blank_count > 0)
    )
    return with_row_number(counts, [blank_count.desc(), group_column])


def count_activity_matches(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count rows with a listed primary activity, a listed secondary activity, and both."""
    return df.agg(*row_count_aggregates(**match_conditions(rules)))


def check_period_consistency(
    df: DataFrame, expected_month: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Check that the table, or each group, is non-empty and contains only rows for ``expected_month``."""
    counts = df.groupBy(*by).agg(
        *row_count_aggregates(expected_rows=F.col("mes_competencia") == expected_month),
        F.count_distinct("mes_competencia").alias("distinct_months"),
    )
    return counts.withColumn(
        "pure",
        (F.col("total_rows") > 0) & (F.col("expected_rows") == F.col("total_rows")),
    )
