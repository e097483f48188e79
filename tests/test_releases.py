"""Test the jobs that read zipped dumps against reference SQL over the same records extracted in memory."""

import csv
import re
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from firmatlas.operators.geography import Geography
from firmatlas.operators.quality import SchemaMismatchError
from firmatlas.plans.investigation import investigate_unresolved, trace_month_orphans
from firmatlas.plans.release import Release
from firmatlas.plans.stages import write_with_quarantine
from firmatlas.queries import diagnosis, releases
from firmatlas.queries.warehouse import Warehouse
from firmatlas.rules import LOGISTICS_CODES
from firmatlas.schemas import EXPORT_SCHEMA, PUBLISHED_COLUMNS, PUBLISHED_SCHEMA
from firmatlas.sources import zip_members
from firmatlas.sources.files import Subfolder, list_files
from tests.support.dataset import Dataset
from tests.support.dumps import (
    make_archive,
    fields,
    get_file_mtimes,
    make_member,
    write_tree,
)
from tests.support.rows import assert_same_rows, collect_rows, table

JANUARY_ROWS = [
    fields(cnpj_basico="00000002", cnae_secundario="4781400, 5320201"),
    fields(cnpj_basico="00000002", cnpj_ordem="0002", cod_mun_rfb="3", uf="rj"),
    fields(cnpj_basico="00000001", cod_mun_rfb="4", uf="MG"),
    fields(cnpj_basico="3", cod_mun_rfb="9707", uf="EX"),
    fields(cnae_principal="4781400"),
    fields(cnpj_basico=""),
    fields(situacao_cadastral="08"),
]
DUMPS = {
    "ano=2025/mes=1/a.zip": make_archive(make_member(JANUARY_ROWS), b"too;narrow\n"),
    "2025-01/broken.zip": b"PK",
    "2025-02/a.zip": make_archive(
        make_member([fields(), fields(cnpj_basico="00000004")])
    ),
    "2024-12/a.zip": make_archive(make_member([fields(cnpj_basico="00000009")])),
}


@pytest.fixture
def release(spark, small_geography, tmp_path):
    return Release(spark, write_tree(tmp_path / "raw", DUMPS), small_geography)


def test_annual_release(spark, data):
    assert_same_rows(
        releases.annual_release(spark, data.folder),
        data.unpacked("2025-%").expected("gold_to_final"),
    )


def test_monthly_release(spark, data):
    assert_same_rows(
        releases.monthly_release(spark, data.folder),
        data.unpacked("2025-01").expected("gold_to_final"),
    )


def test_monthly_release_restores_only_target_month_files(spark, odd):
    restored = collect_rows(
        list_files(spark, Warehouse(spark, odd.folder).restore("raw_files", 2025, 1)),
        "file_path",
    )
    january = odd.unpacked("2025-01").fetch(
        "SELECT DISTINCT source_path FROM establishments"
    )
    other_months = set(
        odd.unpacked().fetch("SELECT source_path FROM establishments")
    ) - set(january)
    assert (
        january
        and other_months
        and set(january) <= set(restored)
        and other_months.isdisjoint(restored)
    )


def test_bulk_delivery_release(spark, data):
    expected = (
        Dataset(data.folder, dumps="bulk_files")
        .unpacked("2025-05")
        .expected("gold_to_final")
    )
    assert_same_rows(releases.bulk_delivery_release(spark, data.folder), expected)


def test_release_run_report(spark, data):
    year_data = data.unpacked("2025-%")
    columns = "mes_competencia, record_id, cnpj_basico, cod_mun_rfb, uf, codigo_ibge_7"
    gold = sorted(year_data.expected("silver_to_gold", columns))
    published = set({row[2]: row for row in reversed(gold)}.values())
    crosswalk = set(
        data.expected(
            "municipality_crosswalk", "cod_mun_rfb, uf_ibge", "uf_ibge IS NOT NULL"
        )
    )

    def count_total_and_published(rows):
        return len(rows), len(published.intersection(rows))

    stages = {
        "silver": gold,
        "gold": gold,
        "abroad": [row for row in gold if row[4] == "EX"],
    }
    stages["gap"] = [row for row in gold if row[4] != "EX" and row[5] is None]
    expected = [
        (
            "stage",
            "bronze",
            None,
            *year_data.fetch("SELECT count(*) FROM establishments")[0],
            len(published),
        )
    ]
    expected += [
        ("stage", stage, None, *count_total_and_published(rows))
        for stage, rows in stages.items()
    ]
    for code, listed_state, target_code, state, _ in data.fetch("FROM geo_exceptions"):
        rows = [
            row
            for row in gold
            if row[3:5] in crosswalk
            and code.strip()
            and row[3] == code.strip().zfill(4)
        ]
        rows = [row for row in rows if state is None or row[4] == state.upper()]
        rows = [
            row
            for row in rows
            if not re.fullmatch(r"\d{7}", target_code or "")
            or row[5] == int(target_code)
        ]
        expected.append(
            ("exception", code, listed_state, *count_total_and_published(rows))
        )
    assert_same_rows(releases.release_run_report(spark, data.folder), expected)


def test_partitioned_release(spark, data):
    expected = data.unpacked("2025-%").expected("company_months")
    assert_same_rows(releases.partitioned_release(spark, data.folder), expected)


def test_investigation(spark, data):
    expected = data.unpacked().expected("unresolved_cause_counts")
    assert_same_rows(diagnosis.unresolved_investigation(spark, data.folder), expected)


def test_acceptance_run(spark, data):
    columns = (
        "cnpj_basico, cnae_principal, cnae_secundario, nome_municipio, codigo_ibge_7"
    )
    rows = data.unpacked("2025-01").expected("silver_to_gold", columns)
    keys, primaries, secondaries, names, codes = zip(*rows) if rows else [()] * 5
    primary_mask = [code in LOGISTICS_CODES for code in primaries]
    secondary_mask = [
        not set((s or "").replace(" ", "").split(",")).isdisjoint(LOGISTICS_CODES)
        for s in secondaries
    ]
    counts = [
        len(rows),
        sum(primary_mask),
        sum(secondary_mask),
        sum(map(all, zip(primary_mask, secondary_mask))),
    ]
    counts += [
        names.count(None),
        codes.count(None),
        sum(keys.count(key) > 1 for key in set(keys)),
    ]
    checks = [True, bool(rows), True, None not in names + codes]
    expected = (*counts, *checks, "APROVADO" if all(checks) else "REVISAR")
    assert collect_rows(releases.month_acceptance_run(spark, data.folder)) == [expected]


def test_annual_outputs_and_idempotent_rerun(spark, release, tmp_path, caplog):
    output_dir = tmp_path / "out"
    first_run_rows = collect_rows(release.annual(2025, str(output_dir)))
    assert_same_rows(release.annual(2025, str(output_dir)), first_run_rows)

    def read_output(name):
        return spark.read.parquet(str(output_dir / name))

    assert list((output_dir / "companies").glob("*.snappy.parquet"))
    stage_counts = {
        "bronze": 9,
        "active": 8,
        "keyed": 7,
        "silver": 6,
        "gold": 6,
        "final": 4,
    }
    assert (
        dict(collect_rows(read_output("stage_counts"), "stage", "row_count"))
        == stage_counts
    )
    assert_same_rows(
        read_output("skipped").select("status"), [("narrow",), ("damaged",)]
    )
    violations = read_output("constraints").filter("NOT passed")
    assert dict(collect_rows(violations, "rule", "violations")) == {
        "key_format": 1,
        "name_present": 1,
    }
    assert collect_rows(read_output("join_gaps"), "abroad_rows", "gap_rows") == [(1, 1)]
    assert (
        sum(row.company_count for row in read_output("summary_by_city").collect()) == 4
    )
    assert collect_rows(read_output("exceptions")) == [
        ("3", "RJ", "3300003", "RJ", "Paraty", 1, 0)
    ]
    report = {
        "bronze": (9, 4),
        "silver": (6, 4),
        "gold": (6, 4),
        "abroad": (1, 1),
        "gap": (1, 1),
        "3": (1, 0),
    }
    assert {
        row.item: (row.row_count, row.published_rows)
        for row in read_output("run_report").collect()
    } == report
    assert collect_rows(read_output("sample")) == sorted(first_run_rows)
    assert (
        "skipped as damaged: 1" in caplog.text
        and "violations of key_format: 1" in caplog.text
    )


def test_read_task_retries_preserve_release_rows_and_counts(
    spark, release, tmp_path, monkeypatch
):
    expected = collect_rows(release.annual(2025, f"{tmp_path}/calm"))

    def fail_first_attempt(func):
        def wrapper(*args, **kwargs):
            yield from func(*args, **kwargs)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError(
                    "made-up loss of a task that has already sent its rows"
                )

        return wrapper

    for name in (
        "read_directories",
        "inspect_members",
        "cut_members",
        "read_members",
        "read_blocks",
    ):
        monkeypatch.setattr(
            zip_members, name, fail_first_attempt(getattr(zip_members, name))
        )
    chunked_release = replace(
        release, dump=zip_members.DumpFormat(block_bytes=200, split_above_bytes=0)
    )
    assert_same_rows(chunked_release.annual(2025, f"{tmp_path}/rough"), expected)
    assert_same_rows(
        *(
            spark.read.parquet(f"{tmp_path}/{run}/stage_counts")
            for run in ("rough", "calm")
        )
    )


def test_monthly_outputs(spark, release, tmp_path):
    release.monthly("2025-01", f"{tmp_path}/out")
    (sample_path,) = (tmp_path / "out" / "sample.csv").glob("*.csv")
    assert list(csv.reader(sample_path.read_text(encoding="utf-8").splitlines())) == [
        list(PUBLISHED_COLUMNS),
        ["00000001", "5211701", "", "MG", "", "", "2025-01"],
        [
            "00000002",
            "5211701",
            "4781400, 5320201",
            "SP",
            "SAO BENTO",
            "3500001",
            "2025-01",
        ],
        ["3", "5211701", "", "EX", "EXTERIOR", "", "2025-01"],
    ]
    state_summary = spark.read.parquet(f"{tmp_path}/out/summary_state")
    assert_same_rows(
        state_summary, [(state, 1, 100 / 3) for state in ("SP", "MG", "EX")]
    )


def test_empty_month_logs_warning(release, tmp_path, caplog):
    assert release.monthly("2025-07", f"{tmp_path}/out").count() == 0
    assert "no record has status" in caplog.text


def test_per_site_release_returns_one_row_per_branch(spark, release, tmp_path):
    sites = replace(release, per_site=True).monthly("2025-01", f"{tmp_path}/out")
    assert {row.cnpj_completo for row in sites.collect()} == {
        "00000001000191",
        "00000002000191",
        "00000002000291",
    }
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/invalid_keys"), "cnpj_basico"
    ) == [("3",)]


def test_single_month_rerun_does_not_rewrite_other_partitions(release, tmp_path):
    table_dir = tmp_path / "out" / "companies"
    first_run_rows = collect_rows(release.partitioned(2025, f"{tmp_path}/out"))
    january_mtimes = get_file_mtimes(table_dir / "ano=2025" / "mes=1")
    assert_same_rows(
        release.partitioned(2025, f"{tmp_path}/out", month=2), first_run_rows
    )
    assert (
        january_mtimes
        and get_file_mtimes(table_dir / "ano=2025" / "mes=1") == january_mtimes
    )


def test_rerun_on_subset_of_dumps_preserves_other_partitions(release, tmp_path):
    first_run_rows = collect_rows(release.partitioned(2025, f"{tmp_path}/out"))
    february_release = replace(release, raw_root=Subfolder(release.raw_root, "2025-02"))
    assert_same_rows(
        february_release.partitioned(2025, f"{tmp_path}/out"), first_run_rows
    )


def test_schema_mismatch_fails_release_before_any_write(
    release, small_geography, tmp_path
):
    class StringCodeGeography(Geography):
        crosswalk = small_geography.crosswalk.withColumn(
            "codigo_ibge_7", F.col("codigo_ibge_7").cast("string")
        )

    drifted = replace(
        release,
        geography=StringCodeGeography(
            small_geography.municipalities, small_geography.official
        ),
    )
    with pytest.raises(SchemaMismatchError, match="codigo_ibge_7: wrong_type"):
        drifted.annual(2025, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_valid_month_is_approved_and_written_to_fallback(release, tmp_path):
    (tmp_path / "blocked").write_text("a file, not a folder")
    write_result, report = release.acceptance(
        "2025-02", f"{tmp_path}/blocked/month", f"{tmp_path}/spare"
    )
    assert (write_result.destination, report.first().verdict) == (
        "fallback",
        "APROVADO",
    )
    assert list((tmp_path / "spare").glob("*.zstd.parquet"))


def test_investigation_reports(spark, release, small_geography, tmp_path):
    reports = investigate_unresolved(
        spark, release.raw_root, small_geography, f"{tmp_path}/out"
    )
    assert collect_rows(
        reports["blank_overlap"], "total_rows", "both_blank", "only_code"
    ) == [(7, 1, 1)]
    assert_same_rows(reports["by_state"], [("EX", 1, 1), ("MG", 1, 2)])
    assert collect_rows(reports["sample"], "file_path", "record_no") == [
        ("ano=2025/mes=1/a.zip", 3)
    ]
    assert collect_rows(
        reports["code_lengths"], "short_codes", "min_length", "max_length"
    ) == [(4, 1, 4)]
    assert_same_rows(
        reports["top_codes"].select("causa"),
        [("sem_match_ibge",), ("uf_especial_exterior",)],
    )
    assert_same_rows(
        reports["top_names"].select("registry_name"), [("PINGO D'AGUA",), ("EXTERIOR",)]
    )


def test_quarantine_lists_all_violated_rules_and_rejects_schema_mismatch(
    spark, tmp_path
):
    valid = ("00000001", "5211701", None, "EX", "EXTERIOR", None, "2025-01")
    invalid = [
        ("2", None, None, "XX", " ", 13, "2024-12"),
        ("00000003", *valid[1:6], None),
    ]
    outputs = write_with_quarantine(
        table(spark, PUBLISHED_SCHEMA, [valid, *invalid]),
        ["2025-01"],
        f"{tmp_path}/out",
    )
    rules = [
        "key_format",
        "primary_format",
        "state_valid",
        "name_present",
        "code_format",
        "month_valid",
    ]
    assert collect_rows(outputs["published"]) == [valid]
    assert_same_rows(
        outputs["quarantine"],
        [(*invalid[0], ",".join(rules)), (*invalid[1], "month_valid")],
    )
    assert_same_rows(outputs["rule_counts"], zip(rules, [1, 1, 1, 1, 1, 2]))
    with pytest.raises(SchemaMismatchError):
        write_with_quarantine(
            table(spark, EXPORT_SCHEMA, []), ["2025-01"], f"{tmp_path}/text"
        )
    assert not (tmp_path / "text").exists()


def test_traces_orphans_in_first_existing_table(
    spark, small_geography, tmp_path, caplog
):
    rows = [
        ("77", None, "1"),
        ("0077", "", "01"),
        ("", "SP", "2025-01"),
        ("1", "SP", "1"),
        ("0088", "SP", "2025-02"),
    ]
    gold = table(spark, "cod_mun_rfb string, uf string, mes_competencia string", rows)
    for name, df in {
        "all": gold,
        "undated": gold.drop("mes_competencia"),
        "uncoded": gold.select("uf"),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}")

    def trace(*table_names):
        candidate_paths = [f"{tmp_path}/{name}" for name in table_names]
        return trace_month_orphans(
            candidate_paths,
            small_geography.municipalities,
            "2025-01",
            f"{tmp_path}/out",
        )

    reports = trace("absent", "all", "undated")
    assert_same_rows(
        reports["orphans"], [(1, "0077", "", 2, 4, 3), (2, None, "SP", 1, 4, 3)]
    )
    assert collect_rows(
        reports["code_lengths"], "total_rows", "short_codes", "empty_codes"
    ) == [(4, 3, 1)]
    assert_same_rows(
        reports["table"].select("dataset", "column_name"),
        [(f"{tmp_path}/all", c) for c in gold.columns],
    )
    assert (
        collect_rows(trace("undated")["orphans"], "month_rows", "orphan_rows")
        == [(5, 4)] * 3
    )
    assert (
        trace("uncoded")["orphans"].isEmpty()
        and "has no column cod_mun_rfb" in caplog.text
    )
    assert (
        trace("absent")["orphans"].isEmpty()
        and "none of these tables exists" in caplog.text
    )
