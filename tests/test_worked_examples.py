"""Test history, summary and comparison operators on small inputs with hand-computed expected results."""

import pytest

from firmatlas.operators import history, summaries
from firmatlas.operators.exceptions import compute_exception_coverage
from firmatlas.operators.geography import count_by_location, enrich_geography
from firmatlas.operators.publishing import compare_releases, conform_export
from firmatlas.operators.selection import get_active_records, select_silver
from firmatlas.schemas import EXPORT_SCHEMA, OFFICIAL_SCHEMA, PUBLISHED_SCHEMA
from tests.support.rows import (
    assert_same_rows,
    make_cleaned_df,
    geography,
    make_record,
    table,
)

STORAGE = "5211701"
COURIER = "5320201"
SHOP = "4781400"


@pytest.fixture(scope="module")
def two_sites(spark):
    """Build records where site 0001 has changes and corrections, 0002 is missing February, and both lack April."""
    return make_cleaned_df(
        spark,
        make_record("2025-01"),
        make_record("2025-02", loaded="2025-04-01", cnae_secundario=SHOP, uf=None),
        make_record("2025-02", situacao_cadastral="08"),
        make_record("2025-03", uf="RJ"),
        make_record("2025-03", uf=None),
        make_record("2025-05", uf=None),
        make_record("2025-01", cnpj_ordem="0002"),
        make_record("2025-03", cnpj_ordem="0002"),
        make_record("2025-04", cnpj_ordem=" "),
        make_record("2025-06", cnpj_basico=None),
        make_record(None),
    )


def test_snapshot_changes(two_sites):
    assert_same_rows(
        history.detect_snapshot_changes(two_sites).drop("cnpj_basico"),
        [
            ("0001", "2025-02", "changed", "cnae_secundario,uf", 1, 2),
            ("0001", "2025-03", "changed", "cnae_secundario", 2, 5),
            ("0002", "2025-02", "dropped", None, 7, None),
            ("0002", "2025-03", "added", None, None, 8),
        ],
    )


def test_site_periods(two_sites):
    assert_same_rows(
        history.build_site_periods(two_sites).select(
            "cnpj_ordem", "valid_from", "valid_to", "uf", "is_current"
        ),
        [
            ("0001", "2025-01", "2025-01", "SP", False),
            ("0001", "2025-02", "2025-03", None, False),
            ("0001", "2025-05", "2025-05", None, True),
            ("0002", "2025-01", "2025-01", "SP", False),
            ("0002", "2025-03", "2025-03", "SP", False),
        ],
    )


def test_status_transitions(spark):
    def make_pair(
        site_id, from_status, to_status, activity=STORAGE, to_month="2025-01"
    ):
        previous = make_record(
            "2024-12",
            cnpj_ordem=site_id,
            situacao_cadastral=from_status,
            cnae_principal=activity,
        )
        return [
            previous,
            make_record(
                to_month,
                cnpj_ordem=site_id,
                situacao_cadastral=to_status,
                cnae_principal=SHOP,
            ),
        ]

    included = (
        make_pair("1", "02", "02")
        + make_pair("2", "02", "08")
        + make_pair("3", "02", "08")
        + make_pair("4", "02", None)
    )
    excluded = make_pair("6", "02", "04", activity=SHOP) + make_pair(
        "7", "02", "04", to_month="2025-02"
    )
    assert_same_rows(
        history.count_status_transitions(
            make_cleaned_df(spark, *included, *make_pair("5", None, "02"), *excluded)
        ),
        [
            ("2025-01", "02", "02", 1, 25.0),
            ("2025-01", "02", "08", 2, 50.0),
            ("2025-01", "02", None, 1, 25.0),
            ("2025-01", None, "02", 1, 100.0),
        ],
    )


def test_relocation_flows(spark, small_geography):
    df = make_cleaned_df(
        spark,
        make_record("2025-01"),
        make_record("2025-02", uf="BA"),
        make_record("2025-03", uf="MG"),
        make_record("2025-04", uf="RJ", cod_mun_rfb="3", situacao_cadastral="08"),
        make_record("2025-07"),
        make_record("2025-08", uf="MG"),
    )
    expected = [
        (3500001, 3100002, 2, 1, "2025-03", "2025-08"),
        (3100002, 3500001, 1, 1, "2025-07", "2025-07"),
    ]
    assert_same_rows(
        history.compute_relocation_flows(df, small_geography.crosswalk), expected
    )


def test_monthly_churn(spark):
    company_months = {
        "1": ["2024-12", "2024-12", "2025-01", "2025-03"],
        "2": ["2024-12"],
        "3": ["2025-03", None],
    }
    df = make_cleaned_df(
        spark,
        *(
            make_record(month, cnpj_basico=key)
            for key, months in company_months.items()
            for month in months
        ),
    )
    assert_same_rows(
        history.compute_monthly_churn(select_silver(df)),
        [
            ("2024-12", 2, 2, 0, 0, 0),
            ("2025-01", 1, 0, 1, 0, 1),
            ("2025-02", 0, 0, 0, 0, 1),
            ("2025-03", 2, 1, 0, 1, 0),
        ],
    )


def test_company_footprint(spark, small_geography):
    df = make_cleaned_df(
        spark,
        *[make_record("2025-02")] * 3,
        make_record("2025-05", cnpj_ordem="0002", uf="MG"),
        make_record("2025-05", cnpj_ordem=None, uf="BA"),
        make_record(None, cnpj_basico="2", cnpj_ordem=None, uf=None),
    )
    footprint = summaries.company_footprint(
        enrich_geography(select_silver(df), small_geography.crosswalk)
    )
    assert_same_rows(
        footprint,
        [
            ("00000001", 2, 3, 2, 2, "2025-02", "2025-05", "MG"),
            ("2", 0, 0, 0, 0, *[None] * 3),
        ],
    )


def test_activity_cooccurrence(spark):
    df = make_cleaned_df(
        spark,
        make_record(cnpj_basico="1", cnae_secundario=f"{SHOP}, {SHOP},{STORAGE}"),
        make_record(cnpj_basico="1", cnae_principal=COURIER),
        make_record(cnpj_basico="2"),
        make_record(cnpj_basico="2", cnae_secundario=SHOP, situacao_cadastral="08"),
        make_record(cnpj_basico="3", cnae_principal=SHOP),
        make_record(cnpj_basico="4", cnae_principal=None),
    )
    assert_same_rows(
        summaries.activity_cooccurrence(get_active_records(df)),
        [
            (STORAGE, SHOP, 1, 2, 2, 1.0),
            (STORAGE, COURIER, 1, 2, 1, 2.0),
            (COURIER, STORAGE, 1, 1, 2, 2.0),
            (COURIER, SHOP, 1, 1, 2, 2.0),
        ],
    )


def test_dashboard_totals(spark):
    df = make_cleaned_df(
        spark,
        make_record(),
        make_record(),
        make_record(uf=None),
        make_record(cnpj_basico="2", uf=None),
    )
    state_totals = [(False, None, 4, 2), (True, "SP", 2, 1), (True, None, 2, 2)]
    expected = [
        (
            bool(month),
            grouped_by_state,
            bool(activity),
            month,
            state,
            activity,
            row_count,
            company_count,
        )
        for month in ("2025-01", None)
        for activity in (STORAGE, None)
        for grouped_by_state, state, row_count, company_count in state_totals
    ]
    assert_same_rows(summaries.dashboard_totals(select_silver(df)), expected)


def test_company_density(spark):
    areas = [
        ("0000001", "sp", 50.0),
        ("3500002", "SP", 100.0),
        ("3500003", "SP", 1.0),
        ("3500004", "SP", 0.0),
    ]
    official_df = table(
        spark,
        OFFICIAL_SCHEMA,
        [(code, "A", *rest) for code, *rest in [*areas, ("3300005", "RJ", 9.0)]],
    )
    final_df = table(
        spark,
        "codigo_ibge_7 int",
        [(1,), (3500002,), (3500002,), (3500004,), (None,), (9999999,)],
    )
    assert_same_rows(
        summaries.company_density(final_df, official_df).select(
            "cd_mun", "company_count", "per_100_km2", "state_rank"
        ),
        [
            ("0000001", 1, 2.0, 1),
            ("3500002", 2, 2.0, 1),
            ("3500003", 0, 0.0, 3),
            ("3500004", 1, None, None),
            ("3300005", 0, 0.0, 1),
        ],
    )


def test_exception_coverage(spark):
    geo = geography(
        spark,
        [("1", "PARATI"), ("2", "ITU"), ("3", "LINS")],
        [
            ("3300001", "Paraty", "RJ", 1.0),
            ("3500002", "Itu", "SP", 1.0),
            ("3500003", "Lins", "SP", 1.0),
        ],
        [
            ("1", "RJ", "3300001", "RJ", None),
            ("2", "RJ", "3300001", "RJ", None),
            ("3", "SP", "3500002", "SP", None),
        ],
    )
    rows = [
        ("0001", "RJ"),
        ("0001", "RJ"),
        ("0002", "SP"),
        ("0003", "SP"),
        (None, None),
    ]
    location_counts = count_by_location(
        table(spark, "cod_mun_rfb string, uf string", rows)
    )
    assert_same_rows(
        compute_exception_coverage(
            location_counts, geo.with_exceptions(None).crosswalk, geo.crosswalk
        ),
        [
            ("code", "RJ", "0001", 2, 0, 0, 0),
            ("code", "SP", "0002", 0, 1, 0, 0),
            ("code", "SP", "0003", 0, 0, 1, 0),
            ("code", None, None, 0, 0, 0, 1),
            ("state", "RJ", None, 2, 0, 0, 0),
            ("state", "SP", None, 0, 1, 1, 0),
            ("state", None, None, 0, 0, 0, 1),
            ("total", None, None, 2, 1, 1, 1),
        ],
    )


def test_compare_releases(spark):
    def make_row(key, month, secondary=None, code=3500001):
        return key, STORAGE, secondary, "SP", None, code, month

    old = table(spark, PUBLISHED_SCHEMA, [make_row(key, "2024-01") for key in "123"])
    new = table(
        spark,
        PUBLISHED_SCHEMA,
        [
            make_row("2", "2025-06"),
            make_row("3", "2024-01", SHOP, None),
            make_row("01", None),
        ],
    )
    assert_same_rows(
        compare_releases(old, new),
        [
            ("1", "removed", None, 3500001, None),
            ("2", "same", None, 3500001, 3500001),
            ("3", "changed", "cnae_secundario,codigo_ibge_7", 3500001, None),
            ("01", "added", None, None, 3500001),
        ],
    )


def test_conform_export(spark):
    export_rows = [
        (" 1 ", STORAGE, " ", "sp", " São Bento", "3500001.0", "3"),
        ("1", STORAGE, None, "RJ", None, "3300003", "2024-10"),
        ("1", SHOP, None, "RJ", None, None, "13"),
        ("2", STORAGE, None, "AC", None, None, "2023-12"),
        ("2", STORAGE, SHOP, "SP", None, " 0000013", "2023-12"),
        ("3\t", None, None, None, None, "350001", "03/2024"),
        ("  ", STORAGE, None, "SP", None, None, "1"),
    ]
    assert_same_rows(
        conform_export(table(spark, EXPORT_SCHEMA, export_rows), 2024),
        [
            ("1", STORAGE, None, "SP", "SAO BENTO", None, "2024-03"),
            ("2", STORAGE, SHOP, "SP", None, 13, "2023-12"),
            ("3\t", *[None] * 6),
        ],
    )
