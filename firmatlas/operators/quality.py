"""Pass/fail data quality checks. Each returns its results as a DataFrame so they can be persisted."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from firmatlas.functions.activities import has_listed_activity
from firmatlas.functions.codes import COMPANY_KEY_WIDTH, OFFICIAL_CODE_WIDTH
from firmatlas.functions.measures import percent, total
from firmatlas.functions.months import list_months
from firmatlas.functions.text import is_blank, is_digits
from firmatlas.operators.geography import is_abroad, is_join_gap
from firmatlas.operators.profiling import (
    blank_conditions,
    row_count_aggregates,
    count_activity_matches,
    match_conditions,
)
from firmatlas.rules import DEFAULT_RULES, STATES, Rules
from firmatlas.schemas import PUBLISHED_COLUMNS, PUBLISHED_SCHEMA, text_schema
from firmatlas.sources.tables import constant_table

ACTIVITY_CODE_WIDTH = 7
CHECKLIST = (
    *("key_present", "key_format", "key_unique", "primary_format", "activity_listed"),
    *("state_valid", "name_present", "code_format", "month_valid"),
)

# Maximum number of rows without any geography allowed in a release.
MAX_NULL_ROWS = 184

# Acceptance check verdicts: approved, or needs revision.
APPROVED, REVISE = "APROVADO", "REVISAR"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the expected schema."""


class ColumnComparison(NamedTuple):
    """A column's expected and actual position and type. Both are None for a schema that lacks the column."""

    column_name: str
    expected_position: int | None
    actual_position: int | None
    expected_type: str | None
    actual_type: str | None

    @property
    def status(self) -> str:
        """The most severe mismatch, or ``ok``."""
        if self.actual_position is None:
            return "missing"
        if self.expected_position is None:
            return "unexpected"
        if self.actual_type != self.expected_type:
            return "wrong_type"
        return (
            "ok" if self.actual_position == self.expected_position else "wrong_position"
        )


def _compare_schemas(
    actual: StructType, expected: StructType
) -> list[ColumnComparison]:
    expected_fields = {
        field.name.lower(): (index, field.dataType.simpleString())
        for index, field in enumerate(expected, start=1)
    }
    comparisons = []
    for index, field in enumerate(actual, start=1):
        expected_position, expected_type = expected_fields.pop(
            field.name.lower(), (None, None)
        )
        comparisons.append(
            ColumnComparison(
                field.name.lower(),
                expected_position,
                index,
                expected_type,
                field.dataType.simpleString(),
            )
        )
    return comparisons + [
        ColumnComparison(name, index, None, expected_type, None)
        for name, (index, expected_type) in expected_fields.items()
    ]


def require_schema(df: DataFrame, expected: StructType = PUBLISHED_SCHEMA) -> DataFrame:
    """Return ``df`` if its column names, order and types match, otherwise raise :class:`SchemaMismatchError`."""
    mismatches = [
        comparison
        for comparison in _compare_schemas(df.schema, expected)
        if comparison.status != "ok"
    ]
    if mismatches:
        raise SchemaMismatchError(
            ", ".join(
                f"{mismatch.column_name}: {mismatch.status}" for mismatch in mismatches
            )
        )
    return df


def check_schema(
    df: DataFrame, expected: StructType = PUBLISHED_SCHEMA, strict: bool = False
) -> DataFrame:
    """Return one comparison row per expected or actual column. With ``strict``, raise on any mismatch."""
    if strict:
        require_schema(df, expected)
    schema = text_schema(
        *ColumnComparison._fields,
        "status",
        expected_position=IntegerType(),
        actual_position=IntegerType(),
    )
    rows = [
        (*comparison, comparison.status)
        for comparison in _compare_schemas(df.schema, expected)
    ]
    return constant_table(df.sparkSession, rows, schema)


def _is_null_or_not_in(column: str, allowed: Sequence[str]) -> Column:
    return F.col(column).isNull() | ~F.col(column).isin(*allowed)


def row_violation_conditions(
    months: Sequence[str], key_width: int = COMPANY_KEY_WIDTH
) -> dict[str, Column]:
    """Return violation predicates for the published table's null and format rules, given the valid ``months``."""
    return {
        "key_format": ~is_blank("cnpj_completo")
        & ~is_digits("cnpj_completo", key_width),
        "primary_format": ~is_digits("cnae_principal", ACTIVITY_CODE_WIDTH),
        "state_valid": _is_null_or_not_in("uf", STATES),
        "name_present": is_blank("nome_municipio"),
        "code_format": ~is_blank("codigo_ibge_7")
        & ~is_digits("codigo_ibge_7", OFFICIAL_CODE_WIDTH),
        "month_valid": _is_null_or_not_in("mes_competencia", months),
    }


def count_violations(
    months: Sequence[str],
    rules: Rules = DEFAULT_RULES,
    key_width: int = COMPANY_KEY_WIDTH,
    unique_within: Sequence[str] = (),
) -> list[Column]:
    """Return a violation count aggregate per checklist rule. ``unique_within`` optionally scopes key uniqueness."""
    key = F.col("cnpj_completo")
    key_missing = is_blank("cnpj_completo")
    violations = {
        "key_present": F.count_if(key_missing),
        "key_unique": F.count_if(~key_missing)
        - F.count_distinct(F.when(~key_missing, F.struct(key, *unique_within))),
        "activity_listed": F.count_if(~has_listed_activity(rules.activity_codes)),
        **{
            rule: F.count_if(condition)
            for rule, condition in row_violation_conditions(months, key_width).items()
        },
    }
    return [violations[rule].alias(rule) for rule in CHECKLIST]


def constraints_from_counts(counts: DataFrame) -> DataFrame:
    """Unpivot the single row of :func:`count_violations` results into one row per rule."""
    return counts.unpivot([], list(CHECKLIST), "rule", "violations").withColumn(
        "passed", F.col("violations") == 0
    )


def check_constraints(
    df: DataFrame,
    months: Sequence[str],
    rules: Rules = DEFAULT_RULES,
    **key_options: object,
) -> DataFrame:
    """Count violations of each release checklist rule. ``key_options`` are passed to :func:`count_violations`."""
    return constraints_from_counts(
        df.agg(*count_violations(months, rules, **key_options))
    )


def _unlisted_row_count() -> Column:
    return (
        F.col("total_rows")
        - F.col("primary_rows")
        - F.col("secondary_rows")
        + F.col("both_rows")
    )


def check_filter_consistency(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Check that every row has a listed primary or secondary activity."""
    return count_activity_matches(df, rules).withColumns(
        {"unlisted_rows": _unlisted_row_count(), "passed": _unlisted_row_count() == 0}
    )


def check_coverage(df: DataFrame, max_null_rows: int = MAX_NULL_ROWS) -> DataFrame:
    """Check that at most ``max_null_rows`` rows have a null name and official code. Empty strings do not count."""
    counts = df.agg(
        *row_count_aggregates(
            null_rows=F.col("nome_municipio").isNull() & F.col("codigo_ibge_7").isNull()
        )
    )
    null_count = F.col("null_rows")
    matched_count = F.col("total_rows") - F.col("null_rows")
    return counts.select(
        "total_rows",
        matched_count.alias("matched_rows"),
        "null_rows",
        percent(matched_count, "total_rows").alias("matched_pct"),
        percent(null_count, "total_rows").alias("null_pct"),
        F.greatest(null_count - max_null_rows, F.lit(0)).alias("excess_rows"),
        (null_count <= max_null_rows).alias("passed"),
    )


def count_join_gaps() -> list[Column]:
    """Aggregates for all rows, those abroad, and the others that have no official code."""
    return row_count_aggregates(abroad_rows=is_abroad(), gap_rows=is_join_gap())


def join_gaps_from_counts(counts: DataFrame) -> DataFrame:
    """Add the gap percentage to the :func:`count_join_gaps` results, and a warning flag set if any gaps exist."""
    gap_pct = percent("gap_rows", F.col("total_rows") - F.col("abroad_rows")).alias(
        "gap_pct"
    )
    return counts.select(
        "total_rows",
        "abroad_rows",
        "gap_rows",
        gap_pct,
        (F.col("gap_rows") > 0).alias("warning"),
    )


def check_join_gaps(df: DataFrame) -> DataFrame:
    """Count rows missing an official code, excluding rows abroad, for which no code exists."""
    return join_gaps_from_counts(df.agg(*count_join_gaps()))


def check_volume(
    df: DataFrame, min_rows: int, max_rows: int | None = None
) -> DataFrame:
    """Check that the row count is at least ``min_rows`` and, if given, at most ``max_rows``."""
    row_count = F.count("*")
    return df.agg(
        row_count.alias("row_count"),
        (
            row_count >= min_rows
            if max_rows is None
            else row_count.between(min_rows, max_rows)
        ).alias("passed"),
    )


def check_monthly_volume(
    monthly: DataFrame, year: int, min_ratio: float = 0.9, max_ratio: float = 1.1
) -> DataFrame:
    """Check that each month's ``row_count`` is nonzero and ``min_ratio`` to ``max_ratio`` times the year's median."""
    month = F.col("mes_competencia")
    counts = monthly.agg(
        *(
            total("row_count", where=month == period).alias(period)
            for period in list_months(year)
        )
    )
    counts_by_month = counts.unpivot([], counts.columns, "mes_competencia", "row_count")
    median = F.median("row_count").over(Window.partitionBy())
    row_count = F.col("row_count")
    with_bounds = counts_by_month.withColumns(
        {"low_bound": median * min_ratio, "high_bound": median * max_ratio}
    )
    return with_bounds.withColumn(
        "passed",
        (row_count > 0) & row_count.between(F.col("low_bound"), F.col("high_bound")),
    )


def check_monthly_acceptance(
    df: DataFrame,
    month: str,
    rules: Rules = DEFAULT_RULES,
    *,
    allow_abroad: bool = False,
    require_unique: bool = False,
) -> DataFrame:
    """Run the schema, month, activity and geography acceptance checks on a monthly release.

    Rows abroad have no official code, so they fail the geography check unless ``allow_abroad`` is set.
    Duplicates are always counted but only cause a failure when ``require_unique`` is set.
    """
    blank_predicates = blank_conditions()
    if allow_abroad:
        blank_predicates = {
            name: predicate & ~is_abroad()
            for name, predicate in blank_predicates.items()
        }
    conditions = {
        **match_conditions(rules),
        **blank_predicates,
        "month_rows": F.col("mes_competencia") == month,
    }
    counts_by_key = df.groupBy("cnpj_completo", "mes_competencia").agg(
        *row_count_aggregates(**conditions)
    )
    counts = counts_by_key.agg(
        *(total(name).alias(name) for name in ("total_rows", *conditions)),
        F.count_if(F.col("total_rows") > 1).alias("duplicate_groups"),
    )
    checks = {
        "schema_ok": F.lit(
            tuple(name.lower() for name in df.columns) == PUBLISHED_COLUMNS
        ),
        "month_ok": (F.col("total_rows") > 0)
        & (F.col("month_rows") == F.col("total_rows")),
        "activity_ok": _unlisted_row_count() == 0,
        "geography_ok": F.col("blank_names") + F.col("blank_codes") == 0,
    }
    uniqueness_ok = (F.col("duplicate_groups") == 0) | F.lit(not require_unique)
    verdict = F.when(F.least(*checks.values(), uniqueness_ok), APPROVED).otherwise(
        REVISE
    )
    return counts.withColumns({**checks, "verdict": verdict}).drop("month_rows")
