"""Edge-case tests for column expressions."""

import re
import unicodedata
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmatlas.functions import activities, codes, months, text
from firmatlas.rules import LOGISTICS_CODES, Rules
from tests.support.rows import collect_rows, table


def evaluate(spark, expression, values, data_type="string"):
    input_df = table(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_rows(input_df.select("value", expression(F.col("value")))))


def assert_expression_results(spark, expression, expected, data_type="string"):
    assert evaluate(spark, expression, expected, data_type) == expected


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text(text.WHITESPACE + '"""aaa0~!é\x1f\x7f\N{ZERO WIDTH SPACE}', max_size=5),
        min_size=60,
    )
)
def test_clean_value_removes_quotes_then_trims_and_is_idempotent(spark, values):
    expected = {
        value: value.replace('"', "").strip(text.WHITESPACE) or None for value in values
    }
    assert_expression_results(spark, text.clean_value, expected)
    assert_expression_results(
        spark, lambda value: text.clean_value(text.clean_value(value)), expected
    )


def test_clean_value_converts_blank_strings_to_null(spark):
    assert_expression_results(
        spark, text.clean_value, dict.fromkeys([*text.WHITESPACE, "", '""', None])
    )


def test_registry_code_zero_pads_without_truncating(spark):
    assert_expression_results(
        spark,
        codes.registry_code,
        {"529": "0529", " 7\t": "0007", "12345": "12345", " ": None, None: None},
    )


def test_official_code_requires_exactly_seven_ascii_digits(spark):
    invalid = [
        "3550308.0",
        "355030",
        " 3550308",
        "3550308\n",
        "-355030",
        "355030\N{ARABIC-INDIC DIGIT ONE}",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        codes.official_code,
        {"3550308": 3550308, "0000013": 13, **dict.fromkeys(invalid)},
    )


def test_fold_name_strips_precomposed_and_combining_accents(spark):
    composed = {
        " São Paulo ": "SAO PAULO",
        "Pingo-d'Água": "PINGO-D'AGUA",
        "Iguaçu  Ñ ệ": "IGUACU  N E",
        "Ø": "Ø",
    }
    decomposed = {
        unicodedata.normalize("NFD", name): folded for name, folded in composed.items()
    }
    assert_expression_results(
        spark, text.fold_name, {**composed, **decomposed, " ": None, None: None}
    )


def test_month_from_path(spark):
    expected = {
        "raw/ano=2025/mes=3/a.zip": "2025-03",
        "raw/ano=2025/mes=03/a.zip": "2025-03",
        "inbox/a_2025-12.zip": "2025-12",
        "2025-01-15/a.zip": "2025-01",
        "2024-01/ano=2025/mes=2/a.zip": "2025-02",
        "ano=2025/mes=123/2024-05.zip": "2024-05",
        "12025-01/2025-011/0001-07": "0001-07",
        "ano=2025/mes=13/2025-01.zip": None,
        "ano=2025/mes=0/a.zip": None,
        "2025-13/2025-01.zip": None,
        "ano=2025/mes=3": None,
        "2025-1/a.zip": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, months.month_from_path, expected)


def test_normalize_month(spark):
    invalid = dict.fromkeys(
        ["0", "00", "13", "001", "2024-20", "2024-1", "03/2024", "", None]
    )
    expected = {
        "1": "2024-01",
        "01": "2024-01",
        "12": "2024-12",
        "2023-12": "2023-12",
        **invalid,
    }
    assert_expression_results(
        spark, lambda value: months.normalize_month(value, 2024), expected
    )


def test_month_arithmetic_handles_year_rollover(spark):
    expected = {
        "2024-12": "2025-01",
        "2025-09": "2025-10",
        "0999-12": "1000-01",
        None: None,
    }
    assert_expression_results(
        spark,
        lambda value: months.month_from_index(months.month_index(value) + 1),
        expected,
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 2, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=timezone.utc),
    ]
    dates = evaluate(spark, months.utc_date, timestamps, "timestamp").values()
    assert list(dates) == [date(2025, 2, 1), date(1969, 12, 31)]


@pytest.mark.parametrize("month", ["2025-13", "2025-1", "202501", "../2025-01"])
def test_split_month_rejects_malformed_input(month):
    with pytest.raises(ValueError, match=re.escape(month)):
        months.split_month(month)


def test_secondary_tokens(spark):
    expected = {"1, 2,,2,": ["1", "2", "2"], "52 11701": ["5211701"], " ": [], None: []}
    assert_expression_results(spark, activities.secondary_tokens, expected)


def test_secondary_is_listed_matches_whole_tokens_only(spark):
    expected = {
        "1, 5320201": True,
        "5320201,": True,
        "15320201": False,
        "1,\t5320201": False,
        None: False,
    }
    assert_expression_results(
        spark,
        lambda value: activities.secondary_is_listed(LOGISTICS_CODES, value),
        expected,
    )


@pytest.mark.parametrize("activity_codes", [(), "5211701", ("",), ("1,2",), ("1 2",)])
def test_rules_reject_invalid_activity_codes(activity_codes):
    with pytest.raises(ValueError):
        Rules(activity_codes=activity_codes)
