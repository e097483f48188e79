"""The business filter that reduces cleaned records to Silver: active sites with a listed activity."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.activities import has_bounded_activity, has_listed_activity
from firmatlas.operators.cleaning import clean_records
from firmatlas.rules import DEFAULT_RULES, Rules

log = logging.getLogger(__name__)

INACTIVE = "inactive"
MISSING_KEY = "missing_key"
UNLISTED_ACTIVITY = "unlisted_activity"


def is_active(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a cleaned record has the active status. Never null."""
    return F.col("situacao_cadastral").eqNullSafe(rules.active_status)


def has_company_key() -> Column:
    """Return whether a cleaned record has a non-null company key."""
    return F.col("cnpj_basico").isNotNull()


def has_activity(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a cleaned record has a listed activity under the configured matching rule. Never null."""
    return (has_bounded_activity if rules.comma_bounded else has_listed_activity)(
        rules.activity_codes
    )


def is_selected(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a cleaned record passes the business filter for Silver. Never null."""
    return is_active(rules) & has_company_key() & has_activity(rules)


def rejection_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the first business filter condition that a cleaned record fails, or null if it passes."""
    return (
        F.when(~is_active(rules), INACTIVE)
        .when(~has_company_key(), MISSING_KEY)
        .when(~has_activity(rules), UNLISTED_ACTIVITY)
    )


def filter_active(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the records with the active status."""
    return clean.filter(is_active(rules))


def filter_key_present(clean: DataFrame) -> DataFrame:
    """Keep the records with a non-null company key."""
    return clean.filter(has_company_key())


def filter_codes_tokens(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the records with a listed primary activity or secondary activity token."""
    return clean.filter(has_listed_activity(rules.activity_codes))


def filter_codes_regex(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the records with a listed code delimited strictly by commas. Codes after ``", "`` are not matched."""
    return clean.filter(has_bounded_activity(rules.activity_codes))


def get_active_records(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the active records with a company key, regardless of activity code."""
    return filter_key_present(filter_active(clean, rules))


def select_silver(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply the full business filter to cleaned records."""
    filter_codes = filter_codes_regex if rules.comma_bounded else filter_codes_tokens
    return filter_codes(get_active_records(clean, rules), rules)


def warn_empty_selection(rules: Rules) -> None:
    """Log a warning that no records passed the filter, which usually means a wrong folder, month or code list."""
    log.warning(
        "no record has status %s and one of the activities %s",
        rules.active_status,
        rules.activity_codes,
    )


def bronze_to_silver(
    records: DataFrame, rules: Rules = DEFAULT_RULES, path_column: str = "source_path"
) -> DataFrame:
    """Clean and filter raw records, warning if the result is empty. The check stops at the first matching record."""
    silver = select_silver(clean_records(records, path_column), rules)
    if silver.isEmpty():
        warn_empty_selection(rules)
    return silver


def rejected_records(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the records excluded from Silver, each with its rejection ``reason``."""
    return clean.filter(~is_selected(rules)).withColumn(
        "reason", rejection_reason(rules)
    )


def compare_activity_rules(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the active records matching either activity rule, with ``by_bounds`` and ``by_tokens`` flags."""
    codes = rules.activity_codes
    flags = {
        "by_bounds": has_bounded_activity(codes),
        "by_tokens": has_listed_activity(codes),
    }
    return (
        get_active_records(clean, rules)
        .withColumns(flags)
        .filter(F.col("by_tokens") | F.col("by_bounds"))
    )
