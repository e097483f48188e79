"""Data quality checks for exported CSV extracts.

``lines`` is the output of :func:`firmatlas.sources.extracts.scan_extracts`. Columns missing from a file
are null in that output, so they never count as populated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.activities import has_listed_activity
from firmatlas.functions.codes import OFFICIAL_CODE_WIDTH
from firmatlas.functions.measures import percent
from firmatlas.functions.text import (
    empty_to_null,
    is_blank,
    is_decimal_number,
    is_digits,
)
from firmatlas.operators.ranking import top_per_group
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.schemas import EXTRACT_COLUMNS, REQUIRED_EXTRACT_COLUMNS

NAME = "NOME_MUN_RFB_OFICIAL"
CODE = "COD_IBGE_7"
AREA = "AREA_KM2"

# A valid extract is semicolon-delimited and has at least MIN_ROWS data rows.
EXPECTED_DELIMITER = ";"
MIN_ROWS = 500


def _is_data_row() -> Column:
    return F.col("row_no") > 0


def _count_data_rows(condition: Column | None = None) -> Column:
    return F.count_if(
        _is_data_row() if condition is None else _is_data_row() & condition
    )


def _missing_columns() -> Column:
    return F.array_except(F.lit(list(REQUIRED_EXTRACT_COLUMNS)), "header")


def _lacks_official_data() -> Column:
    return is_blank(CODE) | is_blank(AREA)


def _type_violation_conditions() -> dict[str, Column]:
    type_checks = {
        CODE: is_digits(F.trim(CODE), OFFICIAL_CODE_WIDTH),
        AREA: is_decimal_number(F.trim(AREA)),
    }
    return {name: ~is_blank(name) & ~is_valid for name, is_valid in type_checks.items()}


def check_csv_format(lines: DataFrame) -> DataFrame:
    """Report each file's byte order mark, delimiter, column and row counts, and missing required columns."""
    return lines.groupBy("file_path").agg(
        F.max("has_bom").alias("has_bom"),
        F.max("delimiter").alias("delimiter"),
        F.max(F.array_size("header")).alias("column_count"),
        _count_data_rows().alias("data_rows"),
        F.max(F.array_join(_missing_columns(), ",")).alias("missing_columns"),
    )


def check_types(lines: DataFrame) -> DataFrame:
    """Return official codes that are not seven digits and areas that are not plain numbers, ignoring blanks."""
    violations = [
        F.when(cond, F.trim(name)).alias(name)
        for name, cond in _type_violation_conditions().items()
    ]
    invalid_values = lines.select("file_path", "row_no", *violations)
    return invalid_values.unpivot(
        ["file_path", "row_no"], [CODE, AREA], "column_name", "invalid_value"
    ).dropna()


def audit_extracts(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Run seven checks per file. ``observed`` is the violation count, or the row count for the volume check."""
    format_errors = (~F.col("has_bom")).cast("int") + (
        ~F.col("delimiter").eqNullSafe(EXPECTED_DELIMITER)
    ).cast("int")
    code_errors, area_errors = map(
        _count_data_rows, _type_violation_conditions().values()
    )
    has_activity = has_listed_activity(
        rules.activity_codes, F.trim("CNAE_PRINCIPAL"), "CNAE_SECUNDARIO"
    )
    checks = {
        "columns": F.sum(F.array_size(_missing_columns())),
        "activity": _count_data_rows(~has_activity),
        "municipality": _count_data_rows(is_blank(NAME)),
        "official": _count_data_rows(_lacks_official_data()),
        "structure": F.sum(format_errors),
        "types": code_errors + area_errors,
        "volume": _count_data_rows(),
    }
    file_metrics = lines.groupBy("file_path").agg(
        *(metric.alias(name) for name, metric in checks.items())
    )
    passed = F.when(
        F.col("check_name") == "volume", F.col("observed") >= min_rows
    ).otherwise(F.col("observed") == 0)
    return file_metrics.unpivot(
        "file_path", list(checks), "check_name", "observed"
    ).withColumn("passed", passed)


def fill_rates(lines: DataFrame) -> DataFrame:
    """Return each file's name, official code and area fill rates as percentages, or null if it has no data rows."""
    columns = {"name_pct": NAME, "code_pct": CODE, "area_pct": AREA}
    rates = [
        percent(_count_data_rows(~is_blank(name)), _count_data_rows(), None).alias(rate)
        for rate, name in columns.items()
    ]
    return lines.groupBy("file_path").agg(_count_data_rows().alias("data_rows"), *rates)


def top_join_gap_codes(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return each file's top ``k`` municipality codes by number of rows missing an official code or area."""
    missing_counts = (
        lines.filter(_is_data_row() & _lacks_official_data())
        .groupBy("file_path", empty_to_null(F.trim("COD_MUN_RFB")).alias("cod_mun_rfb"))
        .agg(F.count("*").alias("gap_rows"))
    )
    return top_per_group(
        missing_counts, ["file_path"], [F.desc("gap_rows"), "cod_mun_rfb"], k
    )


def first_and_last_rows(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return each file's first and last ``n`` data rows, labelled head or tail in ``side``."""
    rows = lines.filter(_is_data_row()).select("file_path", "row_no", *EXTRACT_COLUMNS)
    head, tail = (
        top_per_group(rows, ["file_path"], [order], n).select(
            F.lit(side).alias("side"), *rows.columns
        )
        for side, order in (("head", F.asc("row_no")), ("tail", F.desc("row_no")))
    )
    return head.unionByName(tail)
