"""Tests for municipality matching, exception suggestions and resolving join gaps."""

import random

from firmatlas.operators import diagnosis, suggestions
from firmatlas.operators.geography import enrich_geography
from firmatlas.schemas import EXCEPTION_SCHEMA, OFFICIAL_SCHEMA
from firmatlas.sources import lists
from tests.support.rows import assert_same_rows, geography, collect_rows, table

PROBLEMS_SCHEMA = "cod_mun_rfb string, uf string, registry_name string"


def test_state_disambiguates_duplicate_municipality_names(spark, small_geography):
    join_keys = [
        ("0001", "SP"),
        ("0001", "MG"),
        ("0001", "BA"),
        ("0003", "RJ"),
        ("9707", "EX"),
        ("0004", None),
    ]
    gold_df = enrich_geography(
        table(spark, "cod_mun_rfb string, uf string", join_keys),
        small_geography.crosswalk,
    )
    unmatched = (None, None, None)
    expected = [("SAO BENTO", 3500001, 10.0), ("SAO BENTO", 3100002, 20.0), unmatched]
    expected += [("PARATI", 3300003, None), ("EXTERIOR", None, None), unmatched]
    assert_same_rows(
        gold_df, [key + values for key, values in zip(join_keys, expected)]
    )


def test_exception_for_ambiguous_name_uses_target_municipality_area(spark):
    official = [("1000001", "Aurora", "SC", 1.0), ("2000002", "Aurora", "CE", 2.0)]
    geo = geography(
        spark, [("5", "AURORA")], official, [("0005", "CE", "2000002", "CE", "Aurora")]
    )
    assert collect_rows(geo.crosswalk) == [("0005", "AURORA", "CE", 2000002, 2.0)]
    assert geo.with_exceptions(None).crosswalk.count() == 2


def test_duplicate_names_within_state_resolve_to_lowest_valid_code_unless_overridden(
    spark,
):
    official = [
        (str(1000000 + n), "Bom Jesus", "PI", float(n)) for n in range(1, 50)
    ] + [("0", "Bom Jesus", "PI", 0.5)]
    exceptions = [
        ("2", "PI", "1000030", "PI", None),
        ("3", "PI", "9999999", "PI", None),
    ]
    crosswalk = geography(
        spark, [(code, "BOM JESUS") for code in "123"], official, exceptions
    ).crosswalk
    assert_same_rows(
        crosswalk.select("codigo_ibge_7", "area_km2"),
        [(1000001, 1.0), (1000030, 30.0), (9999999, 0.5)],
    )


def test_filter_unresolved_treats_blank_strings_as_missing(spark):
    export_df = table(
        spark,
        "nome_municipio string, codigo_ibge_7 string",
        [("A", "1"), (" ", "1"), (None, "")],
    )
    assert diagnosis.filter_unresolved(export_df).count() == 2
    assert diagnosis.filter_unresolved(export_df, how="all").count() == 1


def test_lookup_readers_use_source_specific_csv_formats(spark, tmp_path):
    (tmp_path / "m.csv").write_bytes(
        '"0007";"SÃO ""X""; SUL"\r\n529;ITU\r\n'.encode("latin-1")
    )
    official_csv = 'AR_MUN_2025,NM_UF,NM_UF_SIGLA,NM_MUN,CD_MUN\n1.5,x,SP,"Itu, Sé",0350001\nN/D,x,RJ,Rio,3300002\n'
    (tmp_path / "o.csv").write_text(official_csv, encoding="utf-8-sig")
    assert collect_rows(lists.read_municipalities(spark, f"{tmp_path}/m.csv")) == [
        ("0007", 'SÃO "X"; SUL'),
        ("529", "ITU"),
    ]
    official = [("0350001", "Itu, Sé", "SP", 1.5), ("3300002", "Rio", "RJ", None)]
    assert (
        collect_rows(lists.read_official_geography(spark, f"{tmp_path}/o.csv"))
        == official
    )


def test_missing_exceptions_file_returns_empty_df_with_schema(spark, tmp_path):
    for path in (None, f"{tmp_path}/absent.csv"):
        exceptions_df = lists.read_exceptions(spark, path)
        assert (exceptions_df.schema, exceptions_df.count()) == (EXCEPTION_SCHEMA, 0)


def test_suggest_exceptions_handles_exact_fuzzy_and_no_match(spark):
    official = [
        ("1", "Monte Alto", "sp", 1.0),
        ("2", "Novo Monte Altino", "RJ", 1.0),
        ("3", "Abc", "SP", 1.0),
    ]
    unmatched = [
        ("1", "SP", "MONTEALTO"),
        ("2", None, "MONTE ALTO"),
        ("3", "SP", "A.C"),
        ("4", "SP", None),
    ]
    suggestions_df = suggestions.suggest_exceptions(
        table(spark, PROBLEMS_SCHEMA, unmatched),
        table(spark, OFFICIAL_SCHEMA, official),
    )
    expected = [
        ("1", "exact", "1"),
        ("2", "fuzzy", "1"),
        ("2", "fuzzy", "2"),
        ("3", "none", None),
    ]
    assert_same_rows(
        suggestions_df.select("cod_mun_rfb", "match_kind", "cd_mun"), expected
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def test_nearest_names_with_length_pruning_match_brute_force(spark):
    rng = random.Random(3)

    def make_name():
        return "".join(rng.choices("ABC", k=rng.choice([1, 2, 3, 5, 8, 13, 21])))

    official = [
        (f"{n:07d}", make_name(), "SP" if n > 6 else "RJ" if n > 1 else "DF", 1.0)
        for n in range(60)
    ]
    unmatched = [
        (str(n), rng.choice(["SP", "RJ", "DF", "XX", None]), make_name())
        for n in range(60)
    ]
    expected = []
    for code, state, registry_name in unmatched:
        ranked = sorted(
            (edit_distance(registry_name, official_name), cd_mun)
            for cd_mun, official_name, uf, _ in official
            if uf == state
        )
        expected += [
            (code, position, *match)
            for position, match in enumerate(ranked[:3], start=1)
        ]
    nearest_df = suggestions.find_nearest_names(
        table(spark, PROBLEMS_SCHEMA, unmatched),
        table(spark, OFFICIAL_SCHEMA, official),
    )
    assert_same_rows(
        nearest_df.select("cod_mun_rfb", "position", "distance", "cd_mun"), expected
    )
