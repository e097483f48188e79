"""End-to-end CLI tests, from raw input files to written outputs."""

import pytest

from firmatlas.cli import CHECK_FAILED, main
from tests.support.dumps import make_archive, fields, make_member, write_tree
from tests.support.rows import collect_rows

INPUT_TABLES = {
    "raw/2025-01/a.zip": make_archive(
        make_member(
            [fields(), fields(cnpj_basico="00000002", cnae_principal="4781400")]
        )
    ),
    "municipalities.csv": '"0001";"SÃO BENTU"\n'.encode("latin-1"),
    "official.csv": "CD_MUN,NM_MUN,NM_UF_SIGLA,AR_MUN_2025\n3500001,São Bento,SP,10.5\n".encode(),
    "decisions.csv": b"decision_id,review_round,cod_mun_rfb,cd_mun,accepted\n1,1,1,3500001,true\n",
}


@pytest.fixture
def run(spark, tmp_path):
    root = write_tree(tmp_path, INPUT_TABLES)

    def run_command(command, source, output, *options, with_lookups=True):
        lookup_args = [
            "--municipalities",
            f"{root}/municipalities.csv",
            "--official",
            f"{root}/official.csv",
        ]
        return main(
            [
                command,
                f"{root}/{source}",
                f"{root}/{output}",
                *(lookup_args if with_lookups else []),
                *options,
            ],
            spark,
        )

    return run_command


def test_month_fails_acceptance_until_geography_is_repaired(run, tmp_path):
    month_args = ["--month", "2025-01", "--fallback", f"{tmp_path}/spare"]
    assert run("accept", "raw", "trial", *month_args) == CHECK_FAILED
    assert (
        run("repair", "raw", "repair", "--decisions", f"{tmp_path}/decisions.csv") == 0
    )
    assert (
        run(
            "accept",
            "raw",
            "trial",
            *month_args,
            "--exceptions",
            f"{tmp_path}/repair/exceptions.csv",
        )
        == 0
    )
    orphans_args = [
        "--otherwise",
        f"{tmp_path}/repair/gold",
        "--municipalities",
        f"{tmp_path}/municipalities.csv",
    ]
    assert (
        run(
            "orphans",
            "absent",
            "orphans",
            *month_args[:2],
            *orphans_args,
            with_lookups=False,
        )
        == 0
    )


def test_missing_exceptions_file_aborts_release(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="exceptoins.csv"):
        run(
            "annual",
            "raw",
            "out",
            "--year",
            "2025",
            "--exceptions",
            f"{tmp_path}/exceptoins.csv",
        )
    assert not (tmp_path / "out").exists()


def test_release_with_custom_activities_and_quality_checks(spark, run, tmp_path):
    assert (
        run(
            "monthly",
            "raw/2025-01",
            "out",
            "--month",
            "2025-01",
            "--activities",
            "4781400",
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/companies"), "cnpj_completo"
    ) == [("00000002",)]
    assert run("diagnose", "out/companies", "diagnosis", with_lookups=False) == 0
    assert (
        run(
            "quarantine",
            "out/companies",
            "checked",
            "--year",
            "2025",
            with_lookups=False,
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/checked/quarantine"), "broken_rules"
    ) == [("name_present",)]
    assert run("audit", "out/sample.csv", "audit", with_lookups=False) == CHECK_FAILED
    assert spark.read.parquet(f"{tmp_path}/audit/audit").count() == 7


def test_query_and_backfill_read_loaded_archives(spark, run, tmp_path):
    assert run("load", "raw", "tables/establishments.parquet", with_lookups=False) == 0
    assert (
        run(
            "query",
            "tables",
            "rejected",
            "--name",
            "rejected_records",
            with_lookups=False,
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/rejected"), "reason") == [
        ("unlisted_activity",)
    ]
    assert run("backfill", "tables/establishments.parquet", "year") == 0
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/year/merged"), "cnpj_completo"
    ) == [("00000001",)]


@pytest.mark.parametrize("options", [[], ["--month", "2025-1"]])
def test_missing_or_malformed_month_exits_with_usage_error(run, options):
    with pytest.raises(SystemExit) as exc_info:
        run("monthly", "raw", "out", *options)
    assert exc_info.value.code == 2
