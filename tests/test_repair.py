"""Test geography repair from manual review decisions against a reference that tries them sequentially."""

from firmatlas.plans.repair import repair_geography
from firmatlas.queries.diagnosis import reviewed_repair_loop
from firmatlas.queries.statements import build_statement
from firmatlas.queries.warehouse import Warehouse
from firmatlas.schemas import DECISION_SCHEMA
from firmatlas.sources import lists
from firmatlas.sources.tables import read_csv
from tests.support.dataset import Dataset
from tests.support.rows import assert_same_rows, geography, collect_rows, table

LOCATIONS_SCHEMA = "cod_mun_rfb string, uf string"


def brute_force_repairs(data_dir):
    data = Dataset(data_dir)
    data.duck.execute(
        "CREATE TABLE kept AS FROM geo_exceptions; CREATE OR REPLACE VIEW geo_exceptions AS FROM kept"
    )
    count_sql = f"SELECT cod_mun_rfb, uf, count(*) FROM ({build_statement('bronze_to_silver')}) GROUP BY ALL"
    row_counts = {(code, state): count for code, state, count in data.fetch(count_sql)}

    def resolve_official_codes():
        crosswalk = data.expected(
            "municipality_crosswalk", "cod_mun_rfb, uf_ibge, codigo_ibge_7"
        )
        return {
            row[:2]: row[2]
            for row in crosswalk
            if row[:2] in row_counts and None not in row
        }

    initial_codes = codes = resolve_official_codes()
    repairs = {}
    from_sql = "FROM geo_decisions JOIN official_areas USING (cd_mun) WHERE accepted ORDER BY review_round, decision_id"
    for *decision, code, target_code, state in data.fetch(
        f"SELECT decision_id, review_round, cod_mun_rfb, cd_mun, upper(nm_uf_sigla) {from_sql}"
    ):
        code = code and code.strip() and code.strip().zfill(4)
        if (
            code
            and not any(key[0] == code for key in codes)
            and any(key[0] == code for key in row_counts)
        ):
            data.duck.begin().execute(
                "INSERT INTO kept VALUES (?, ?, ?, ?, NULL)",
                [code, state, target_code, state],
            )
            if (
                newly_resolved := (candidate_codes := resolve_official_codes()).keys()
                - codes.keys()
            ):
                codes, repairs = candidate_codes, repairs | dict.fromkeys(
                    newly_resolved, decision
                )
            data.duck.execute("COMMIT" if newly_resolved else "ROLLBACK")

    causes = {
        row[:2]: row[2]
        for row in data.expected("unresolved_causes", "cod_mun_rfb, uf, causa")
    }
    for key in row_counts.keys() - initial_codes.keys():
        if key in codes:
            yield *key, row_counts[key], "repaired", codes[key], *repairs[key], None
        else:
            yield *key, row_counts[key], (
                "abroad" if key[1] == "EX" else "open"
            ), None, None, None, causes[key]


def test_repair_matches_brute_force_reference(spark, data):
    assert_same_rows(
        reviewed_repair_loop(spark, data.folder), brute_force_repairs(data.folder)
    )


def test_suggestions_are_not_applied_and_match_in_other_state_is_preserved(
    spark, tmp_path
):
    municipalities = [
        ("3500001", "Santa Rita", "SP"),
        ("3300002", "Santa Rita do Rio Negro", "RJ"),
    ]
    municipalities += [("3500003", "Embu Mirim", "SP")]
    geo = geography(
        spark,
        [("1", "SANTA RITA"), ("2", "EMBU")],
        [(*row, 1.0) for row in municipalities],
    )
    repair = repair_geography(
        table(spark, LOCATIONS_SCHEMA, [("0001", "RJ"), ("0002", "SP")]),
        geo,
        str(tmp_path),
    )

    assert_same_rows(
        repair.outcome.select("cod_mun_rfb", "fate"),
        [("0001", "open"), ("0002", "open")],
    )
    crosswalk = geo.with_exceptions(repair.exceptions).crosswalk.filter(
        "cod_mun_rfb = '0001'"
    )
    assert collect_rows(crosswalk, "uf_ibge", "codigo_ibge_7") == [("SP", 3500001)]
    suggestions = repair.open_problems.filter("NOT match_kind <=> 'spelling'").select(
        "cod_mun_rfb", "cd_mun"
    )
    assert_same_rows(suggestions, [("0001", None), ("0002", "3500003")])


def test_each_review_round_is_exported_applied_and_audited(
    spark, small_geography, tmp_path
):
    silver = table(
        spark,
        LOCATIONS_SCHEMA,
        [("0004", "MG")] * 3 + [("0004", "RJ"), ("0001", "SP"), ("9707", "EX")],
    )
    decisions = {
        (9, 1, "4", "3500001", True): "no_row_would_gain",
        (8, 1, "4", "3300003", False): "rejected",
        (7, 1, "4", "3300003", None): "undecided",
        (6, 1, "4", "3100004.0", True): "unknown_municipality",
        (5, 1, "1", "3100002", True): "already_resolved",
        (2, 4, " 4 ", "3100004", True): "applied",
        (3, 4, "0004", "3300003", True): "already_resolved",
    }
    repair = repair_geography(
        silver, small_geography, str(tmp_path), table(spark, DECISION_SCHEMA, decisions)
    )

    assert dict(collect_rows(repair.audit_trail, "decision_id", "effect")) == {
        row[0]: effect for row, effect in decisions.items()
    }
    assert_same_rows(repair.progress, [(1, 0, 4, 1), (4, 3, 1, 1)])
    expected = [
        *collect_rows(small_geography.exceptions),
        ("0004", "MG", "3100004", "MG", "Pingo-d'Água"),
    ]
    assert_same_rows(
        lists.read_exceptions(spark, f"{tmp_path}/exceptions.csv"), expected
    )
    assert_same_rows(
        repair.gold.select("codigo_ibge_7"),
        [(3100004,)] * 3 + [(None,), (3500001,), (None,)],
    )
    for review_round in (1, 4):
        review_df = read_csv(spark, f"{tmp_path}/before_review_{review_round}.csv")
        assert ("0004", "MG", "3100004") in collect_rows(
            review_df, "cod_mun_rfb", "uf", "cd_mun"
        )


def test_suggestions_include_held_out_exceptions(spark, sample, tmp_path):
    held_out = {
        row[:2]: row[2]
        for row in sample.expected(
            "padded_exceptions", "cod_mun_rfb, uf_ibge, stored_target"
        )
    }
    base_geo = Warehouse(spark, sample.folder).geography.with_exceptions(None)
    unresolved = repair_geography(
        table(spark, LOCATIONS_SCHEMA, held_out), base_geo, str(tmp_path)
    ).open_problems
    suggestions = collect_rows(
        unresolved.filter("cd_mun IS NOT NULL"), "cod_mun_rfb", "uf", "cd_mun"
    )
    assert (
        len({r for r in suggestions if held_out[r[:2]] == r[2]})
        >= 0.7 * len({r[:2] for r in suggestions})
        > 0
    )
