"""Tests for data quality checks, covering both passing and failing cases."""

import pytest
from pyspark.sql import functions as F

from firmatlas.operators import profiling, quality
from firmatlas.plans.investigation import diagnose_export
from firmatlas.queries.quality import describe_first_dataset, schema_check
from firmatlas.schemas import PUBLISHED_COLUMNS, PUBLISHED_SCHEMA
from firmatlas.sources.tables import describe_table
from tests.support.rows import assert_same_rows, collect_rows, table

VALID_ROW = ("00000001", "5211701", None, "SP", "SAO BENTO", 3500001, "2025-01")
FOREIGN_ROW = ("00000002", "4781400", "5320201", "EX", "EXTERIOR", None, "2025-01")
UNMATCHED_ROW = ("00000003", "5211701", None, "SP", None, None, "2025-01")
UNLISTED_CNAE_ROW = ("00000004", "4781400", *VALID_ROW[2:])
FEBRUARY_ROW = (*VALID_ROW[:6], "2025-02")


def published(spark, *rows):
    return table(spark, PUBLISHED_SCHEMA, rows)


def test_schema_check_reports_each_mismatch_type(spark):
    drifted_df = published(spark).select(
        F.col("cnpj_completo").alias("CNPJ_COMPLETO"),
        *("cnae_secundario", "cnae_principal", "uf", F.lit(1).alias("extra")),
        F.col("codigo_ibge_7").cast("bigint"),
        "mes_competencia",
    )
    mismatches_df = quality.check_schema(drifted_df).filter("status <> 'ok'")
    expected = [
        ("cnae_secundario", 3, 2, "string", "string", "wrong_position"),
        ("cnae_principal", 2, 3, "string", "string", "wrong_position"),
        ("extra", None, 5, None, "int", "unexpected"),
        ("codigo_ibge_7", 6, 6, "int", "bigint", "wrong_type"),
        ("nome_municipio", 5, None, "string", None, "missing"),
    ]
    assert_same_rows(mismatches_df, expected)
    with pytest.raises(quality.SchemaMismatchError, match="nome_municipio: missing"):
        quality.check_schema(drifted_df, strict=True)
    assert quality.check_schema(published(spark), strict=True).count() == 7


def test_schema_check_on_stored_tables(spark, sample):
    status = {
        row[:2]: row.status for row in schema_check(spark, sample.folder).collect()
    }
    assert len(status) == 7 + 33 + 4
    assert [status["prior_export", name] for name in PUBLISHED_COLUMNS] == [
        "ok"
    ] * 5 + ["wrong_type", "ok"]
    assert (status["establishments", "uf"], status["establishments", "loaded_at"]) == (
        "wrong_position",
        "unexpected",
    )


def test_describes_first_existing_dataset_even_if_empty(spark, data):
    expected = [
        ("prior_export", position, name, "string")
        for position, name in enumerate(PUBLISHED_COLUMNS, start=1)
    ]
    assert collect_rows(describe_first_dataset(spark, data.folder)) == expected


def test_describe_table_returns_empty_df_when_no_dataset_exists(spark, tmp_path):
    assert describe_table(spark, {"absent": f"{tmp_path}/absent"}).count() == 0


def test_key_uniqueness_can_be_scoped_to_month(spark):
    df = published(spark, VALID_ROW, FEBRUARY_ROW, FOREIGN_ROW)
    months = ["2025-01", "2025-02"]
    assert collect_rows(quality.check_constraints(df, months).filter("NOT passed")) == [
        ("key_unique", 1, False)
    ]
    assert (
        quality.check_constraints(df, months, unique_within=["mes_competencia"])
        .filter("NOT passed")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("nulls", "excess", "passed"), [(184, 0, True), (185, 1, False)]
)
def test_coverage_null_threshold(spark, nulls, excess, passed):
    result_df = quality.check_coverage(
        published(spark, VALID_ROW, FOREIGN_ROW, *[UNMATCHED_ROW] * nulls)
    )
    assert collect_rows(result_df, "null_rows", "excess_rows", "passed") == [
        (nulls, excess, passed)
    ]


@pytest.mark.parametrize(
    ("low", "high", "passed"), [(2, 2, True), (3, None, False), (0, 1, False)]
)
def test_volume_bounds_are_inclusive(spark, low, high, passed):
    assert collect_rows(
        quality.check_volume(published(spark, VALID_ROW, VALID_ROW), low, high)
    ) == [(2, passed)]


def test_period_consistency(spark):
    assert collect_rows(
        profiling.check_period_consistency(published(spark, VALID_ROW), "2025-01")
    ) == [(1, 1, 1, True)]
    assert collect_rows(
        profiling.check_period_consistency(
            published(spark, VALID_ROW, FEBRUARY_ROW), "2025-01"
        )
    ) == [(2, 1, 2, False)]
    assert collect_rows(
        profiling.check_period_consistency(published(spark), "2025-01")
    ) == [(0, 0, 0, False)]


@pytest.mark.parametrize(
    ("rows", "options", "verdict"),
    [
        ([VALID_ROW, VALID_ROW], {}, "APROVADO"),
        ([VALID_ROW, VALID_ROW], {"require_unique": True}, "REVISAR"),
        ([VALID_ROW, FOREIGN_ROW], {}, "REVISAR"),
        ([VALID_ROW, FOREIGN_ROW], {"allow_abroad": True}, "APROVADO"),
        ([VALID_ROW, UNMATCHED_ROW], {"allow_abroad": True}, "REVISAR"),
        ([VALID_ROW, UNLISTED_CNAE_ROW], {}, "REVISAR"),
        ([VALID_ROW, FEBRUARY_ROW], {}, "REVISAR"),
        ([], {}, "REVISAR"),
    ],
)
def test_monthly_acceptance(spark, rows, options, verdict):
    assert (
        quality.check_monthly_acceptance(published(spark, *rows), "2025-01", **options)
        .first()
        .verdict
        == verdict
    )


def test_monthly_acceptance_detects_extra_column(spark):
    result_df = quality.check_monthly_acceptance(
        published(spark, VALID_ROW).withColumn("extra", F.lit(1)), "2025-01"
    )
    assert collect_rows(result_df, "schema_ok", "verdict") == [(False, "REVISAR")]


def test_diagnose_export_reports_totals_and_sample_rows(spark, tmp_path):
    published(spark, VALID_ROW, FOREIGN_ROW, *[UNMATCHED_ROW] * 30).write.parquet(
        f"{tmp_path}/export"
    )
    reports = diagnose_export(spark, f"{tmp_path}/export", f"{tmp_path}/out")
    assert collect_rows(reports["totals"]) == [(32, 31)]
    assert_same_rows(reports["sample"].drop("position"), [UNMATCHED_ROW] * 25)
