"""Tests for updating stored tables and resuming interrupted backfills."""

import pytest

from firmatlas.operators.cleaning import clean_records
from firmatlas.operators.quality import SchemaMismatchError
from firmatlas.plans import maintenance
from firmatlas.plans.backfill import Backfill
from firmatlas.plans.ingest import load_records
from firmatlas.plans.stages import store_gold
from firmatlas.queries.warehouse import Warehouse
from firmatlas.schemas import EXPORT_SCHEMA, PUBLISHED_SCHEMA
from firmatlas.sinks.versioned import VersionedTable
from tests.support.dumps import (
    make_archive,
    fields,
    get_file_mtimes,
    make_member,
    write_tree,
)
from tests.support.rows import (
    assert_same_rows,
    make_cleaned_df,
    make_record,
    collect_rows,
    table,
)


def test_replace_month_clears_partition_after_late_closure_and_is_idempotent(
    spark, small_geography, tmp_path
):
    cleaned_df = make_cleaned_df(
        spark,
        make_record("2025-02"),
        make_record("2025-02", loaded="2025-03-01", cnpj_basico="00000002"),
        make_record("2025-03"),
        make_record("2025-03", loaded="2025-05-01", situacao_cadastral="08"),
    )
    crosswalk = small_geography.crosswalk
    root = str(tmp_path)
    assert maintenance.publish_on_time_records(cleaned_df, crosswalk, root).count() == 2
    february_mtimes = get_file_mtimes(tmp_path / "ano=2025" / "mes=2")
    for _ in range(2):
        replaced_df = maintenance.replace_month(cleaned_df, crosswalk, root, "2025-03")
        assert collect_rows(replaced_df, "cnpj_completo", "mes_competencia") == [
            ("00000001", "2025-02")
        ]
    assert get_file_mtimes(tmp_path / "ano=2025" / "mes=2") == february_mtimes


def test_upsert_is_idempotent_and_rejects_schema_mismatch(spark, tmp_path):
    def make_row(key, state):
        return key, "5211701", None, state, None, None, "2025-01"

    target = VersionedTable(spark, str(tmp_path), PUBLISHED_SCHEMA)
    target.replace(
        table(spark, PUBLISHED_SCHEMA, [make_row("1", "SP"), make_row("2", "SP")])
    )
    for _ in range(2):
        maintenance.upsert_release(
            target,
            table(spark, PUBLISHED_SCHEMA, [make_row("2", None), make_row("3", "RJ")]),
        )
        assert_same_rows(
            target.read(),
            [make_row("1", "SP"), make_row("2", None), make_row("3", "RJ")],
        )
    with pytest.raises(SchemaMismatchError):
        maintenance.upsert_release(target, table(spark, EXPORT_SCHEMA, []))
    assert target.version() == 2


def test_apply_exceptions_matches_full_recompute_and_is_idempotent(
    spark, odd, tmp_path
):
    warehouse = Warehouse(spark, odd.folder)
    path = f"{tmp_path}/gold"
    store_gold(
        warehouse.silver(), warehouse.geography.with_exceptions(None).crosswalk, path
    )
    assert (
        maintenance.apply_exceptions(
            spark, path, warehouse.crosswalk, f"{tmp_path}/first"
        ).count()
        > 0
    )
    assert_same_rows(spark.read.parquet(path), warehouse.gold())

    updated_mtimes = get_file_mtimes(tmp_path / "gold")
    assert (
        maintenance.apply_exceptions(
            spark, path, warehouse.crosswalk, f"{tmp_path}/second"
        ).count()
        == 0
    )
    assert get_file_mtimes(tmp_path / "gold") == updated_mtimes


def test_resumed_backfill_skips_completed_months_and_ignores_uncommitted_output(
    spark, odd, tmp_path
):
    warehouse = Warehouse(spark, odd.folder)
    backfill = Backfill(spark, str(tmp_path))
    pending_months = backfill.run(
        warehouse.records(), warehouse.crosswalk, until="2025-02"
    )
    assert backfill.completed_months() == ["2024-12", "2025-01", "2025-02"]
    first_run_mtimes = get_file_mtimes(tmp_path)
    # Simulate output from a run that was interrupted before marking the month as complete.
    uncommitted_df = table(
        spark,
        PUBLISHED_SCHEMA,
        [("leftover", None, None, None, None, None, pending_months[0])],
    )
    uncommitted_df.write.parquet(backfill.month_path(pending_months[0]))

    assert backfill.run(warehouse.records(), warehouse.crosswalk) == []
    assert first_run_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert_same_rows(
        backfill.merge(),
        odd.expected("gold_to_final", where="mes_competencia IS NOT NULL"),
    )
    run_by_month = dict(collect_rows(backfill.summary(), "mes_competencia", "run_no"))
    assert run_by_month == {
        month: 1 if month <= "2025-02" else 2 for month in backfill.completed_months()
    }

    final_mtimes = get_file_mtimes(tmp_path)
    assert (
        backfill.run(warehouse.records(), warehouse.crosswalk) == []
        and get_file_mtimes(tmp_path) == final_mtimes
    )


def test_reruns_prune_unrelated_bronze_partitions(spark, small_geography, tmp_path):
    dumps = {
        f"{month}/a.zip": make_archive(make_member([fields()]))
        for month in ("2025-01", "ano=2025/mes=2", "undated")
    }
    bronze_df = load_records(
        spark, write_tree(tmp_path / "raw", dumps), f"{tmp_path}/bronze"
    )
    backfill = Backfill(spark, f"{tmp_path}/year")
    crosswalk = small_geography.crosswalk
    assert backfill.run(bronze_df, crosswalk, until="2025-01") == ["2025-02"]

    # Corrupt all other month partitions so that reading any of them fails the test.
    other_files = [
        path
        for path in (tmp_path / "bronze").rglob("part-*")
        if path.parent.name != "mes_competencia=2025-02"
    ]
    assert len([path.write_bytes(b"corrupted") for path in other_files]) == 2
    assert backfill.run(bronze_df, crosswalk) == [] and backfill.completed_months() == [
        "2025-01",
        "2025-02",
    ]
    assert (
        maintenance.replace_month(
            clean_records(bronze_df), crosswalk, f"{tmp_path}/tree", "2025-02"
        ).count()
        == 1
    )
