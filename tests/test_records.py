"""Tests for record cleaning, selection and deduplication."""

import json

import pytest

from firmatlas.operators import cleaning, dedup, ranking, selection
from firmatlas.plans import stages
from firmatlas.rules import Rules
from firmatlas.schemas import text_schema
from tests.support.rows import (
    assert_same_rows,
    make_cleaned_df,
    make_record,
    records,
    collect_rows,
    table,
)


def test_project_layout_names_columns_by_position(spark):
    headerless_df = table(spark, "_c0 int, _c1 string, _c2 string", [(7, "x", "02")])
    projected_df = cleaning.project_layout(headerless_df, {"status": 2, "key": 0})
    assert (projected_df.columns, collect_rows(projected_df)) == (
        ["status", "key"],
        [("02", "7")],
    )
    with pytest.raises(ValueError, match="state"):
        cleaning.project_layout(headerless_df, {"state": 3})


def test_union_batches_handles_type_and_column_order_drift(spark):
    schema = text_schema("key", "numero")
    numeric_df = table(spark, "key string, numero bigint", [("a", 12), ("a", 12)])
    string_df = table(spark, "numero string, key string", [("S/N", "b")])
    assert_same_rows(
        cleaning.union_batches(spark, [numeric_df, string_df], schema),
        [("a", "12")] * 2 + [("b", "S/N")],
    )
    assert cleaning.union_batches(spark, [], schema).dtypes == [
        ("key", "string"),
        ("numero", "string"),
    ]


def test_clean_text_defaults_to_string_columns(spark):
    mixed_types_df = table(spark, "n int, a string, b string", [(1, ' "02" ', 'a"b')])
    assert collect_rows(cleaning.clean_text(mixed_types_df)) == [(1, "02", "ab")]


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (Rules(), {1, 2}),
        (Rules(comma_bounded=True), {1}),
        (Rules("08", ("47.1",)), {3}),
    ],
    ids=["default", "comma-bounded", "other status and codes"],
)
def test_selection_applies_rules_and_reports_rejection_reasons(spark, rules, kept):
    cleaned_df = make_cleaned_df(
        spark,
        make_record(),
        make_record(cnae_principal="4781400", cnae_secundario="4781400, 5320201"),
        make_record(situacao_cadastral="08", cnae_principal="47.1"),
        make_record(situacao_cadastral="08", cnae_principal="4711"),
        make_record(situacao_cadastral=None),
        make_record(cnpj_basico=' "" '),
    )
    assert {
        row.record_id for row in selection.select_silver(cleaned_df, rules).collect()
    } == kept
    rejected = dict(
        collect_rows(
            selection.rejected_records(cleaned_df, rules), "record_id", "reason"
        )
    )
    assert rejected.keys() == set(range(1, 7)) - kept and None not in rejected.values()


def test_empty_selection_logs_warning_and_preserves_schema(spark, caplog):
    silver_df = selection.bronze_to_silver(
        records(spark, make_record(situacao_cadastral="2"))
    )
    assert (
        silver_df.count() == 0 and dict(silver_df.dtypes)["mes_competencia"] == "string"
    )
    assert "no record has status 02" in caplog.text


def test_dedup_first_and_latest_keep_whole_rows_and_sort_null_months_last(spark):
    cleaned_df = make_cleaned_df(
        spark,
        make_record(None, uf="AC"),
        make_record("2025-03", uf="RJ"),
        make_record("2025-01", uf=None),
        make_record("2025-01", uf="MG"),
        make_record(None, cnpj_basico="2", uf="BA"),
    )
    assert_same_rows(
        dedup.dedup_first(cleaned_df).select("record_id", "uf"), [(3, None), (5, "BA")]
    )
    assert_same_rows(
        dedup.dedup_latest(cleaned_df).select("record_id", "uf"), [(2, "RJ"), (5, "BA")]
    )
    assert_same_rows(
        dedup.dedup_first(dedup.dedup_first(cleaned_df.repartition(5))),
        dedup.dedup_first(cleaned_df),
    )


def test_stage_funnel_shows_join_fanout_from_duplicate_crosswalk_rows(
    spark, small_geography
):
    duplicated_crosswalk = small_geography.crosswalk.union(small_geography.crosswalk)
    counts = dict(
        collect_rows(
            dedup.compute_stage_funnel(
                make_cleaned_df(spark, make_record(), make_record()),
                duplicated_crosswalk,
            ),
            "stage",
            "row_count",
        )
    )
    assert (counts["silver"], counts["gold"], counts["final"]) == (2, 4, 1)


def test_stage_writes_report_row_counts(spark, small_geography, tmp_path, caplog):
    silver_df = make_cleaned_df(
        spark,
        make_record(),
        make_record(uf="EX", cod_mun_rfb="9707"),
        make_record(cnpj_basico="2", cod_mun_rfb="4"),
    )
    gold_df = stages.store_gold(
        silver_df, small_geography.crosswalk, f"{tmp_path}/gold"
    )
    stages.write_final(gold_df, f"{tmp_path}/final")
    stages.write_sites(silver_df, small_geography.crosswalk, f"{tmp_path}/sites")

    metrics = {
        name: json.loads((tmp_path / name / "_figures.json").read_text())
        for name in ("gold", "final")
    }
    assert metrics["gold"] == {"rows": 3, "abroad_rows": 1, "gap_rows": 1}
    assert metrics["final"] == {"rows_before": 3, "rows_after": 2}
    assert (
        "1 of 3 enriched rows are not abroad but have no official code" in caplog.text
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/sites/invalid_keys"), "record_id"
    ) == [(3,)]


def test_top_per_group_is_unaffected_by_salting(spark, set_conf):
    df = table(spark, "g int, v int", [(None if v % 3 else 1, v) for v in range(200)])
    set_conf("spark.sql.optimizer.windowGroupLimitThreshold", 1)
    expected = [(1, 0, 1), (1, 3, 2), (None, 1, 1), (None, 2, 2)]
    assert_same_rows(ranking.top_per_group(df, ["g"], ["v"], 2), expected)


def test_exclusive_cumsum_spans_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    cumsum_df = ranking.with_exclusive_cumsum(
        spark.range(100).repartition(3), ["id"], "id", "before"
    )
    assert_same_rows(cumsum_df, [(n, sum(range(n))) for n in range(100)])
