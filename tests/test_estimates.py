"""Tests that compare sketch estimates with exact results and evaluate models on held-out rows."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmatlas.operators import models, sketches
from firmatlas.queries import analytics
from firmatlas.rules import DEFAULT_RULES, LOGISTICS_CODES
from firmatlas.schemas import MUNICIPALITY_SCHEMA
from tests.support.rows import (
    assert_same_rows,
    make_cleaned_df,
    make_record,
    collect_rows,
    table,
)


def test_company_counts(spark, data):
    groups = defaultdict(list)
    for row in data.expected(
        "flagged_records", "uf, mes_competencia, cnpj_basico", "active"
    ):
        for group_key in (
            [row[:2], (row[0], None), (None, row[1]), (None, None)]
            if None not in row
            else []
        ):
            groups[group_key].append(row[2])
    rows = collect_rows(analytics.approx_company_counts(spark, data.folder))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*group_key, len(companies)) for group_key, companies in groups.items()],
    )
    assert all(
        row[3] == pytest.approx(len(set(groups[row[:2]])), rel=0.05, abs=2)
        for row in rows
    )


def test_sketches_stay_small_and_merge_without_double_counting(spark):
    month = F.explode(F.array(F.lit("2025-01"), F.lit("2025-02"))).alias(
        "mes_competencia"
    )
    company = F.col("id").cast("string").alias("cnpj_basico")
    active_df = spark.range(300_000).select(company, F.lit("SP").alias("uf"), month)
    sketches_df = sketches.build_company_sketches(active_df)
    assert all(len(row.sketch) < 40_000 for row in sketches_df.collect())
    estimates = [
        row.approx_companies
        for row in sketches.estimate_distinct_companies(sketches_df).collect()
    ]
    assert estimates == pytest.approx([300_000] * 6, rel=0.02)


def age_in_days(start_date):
    try:
        parsed_date = date(
            *map(
                int, re.fullmatch("([0-9]{4})([0-9]{2})([0-9]{2})", start_date).groups()
            )
        )
    except (AttributeError, TypeError, ValueError):
        return None
    return (
        (date(2025, 12, 31) - parsed_date).days
        if 1900 <= parsed_date.year <= 2025
        else None
    )


def test_age_quantiles(spark, data):
    start_dates = dict(data.expected("clean_records", "record_id, data_inicio"))
    ages = defaultdict(list)
    for state, record_id in data.expected(
        "current_records", "uf, record_id", "in_silver"
    ):
        if (age := age_in_days(start_dates[record_id])) is not None:
            ages[state].append(age)
    rows = collect_rows(analytics.approx_age_quantiles(spark, data.folder))
    assert_same_rows(
        [row[:3] for row in rows],
        [(uf, p, len(ages[uf])) for uf in ages for p in (25, 50, 75, 95)],
    )
    for state, percentile, site_count, age in rows:
        sorted_ages = sorted(ages[state])
        tolerance = 0.01 * site_count + 1
        assert age in sorted_ages
        assert (
            bisect_left(sorted_ages, age) + 1 - tolerance
            <= site_count * percentile / 100
            <= bisect_right(sorted_ages, age) + tolerance
        )


def test_frequent_activities(spark, data):
    counts = Counter(
        token
        for (tokens,) in data.expected("flagged_records", "tokens")
        for token in tokens
    )
    expected = [
        (code, n, code in LOGISTICS_CODES)
        for code, n in counts.items()
        if n * 200 >= counts.total()
    ]
    assert_same_rows(analytics.approx_frequent_activities(spark, data.folder), expected)


def test_municipality_from_address(spark, data):
    known_codes = {code for (code,) in data.expected("registry_names", "cod_mun_rfb")}
    sites = [
        (
            company,
            site,
            (
                "unknown"
                if code not in known_codes
                else "test" if company[-1] in "05" else "train"
            ),
            code,
        )
        for company, site, code in data.expected(
            "current_records", "cnpj_basico, cnpj_ordem, cod_mun_rfb"
        )
    ]
    train_codes = {code for *_, role, code in sites if role == "train"}
    rows = analytics.municipality_from_address(spark, data.folder).collect()

    assert_same_rows(
        [row[:4] for row in rows], [site for site in sites if site[2] != "train"]
    )
    assert {row.predicted_code for row in rows} <= train_codes
    is_correct = [
        row.predicted_code == row.cod_mun_rfb
        for row in rows
        if row.role == "test" and row.cod_mun_rfb in train_codes
    ]
    assert len(is_correct) < 100 or np.mean(is_correct) >= 0.85


def test_address_model_backs_off_and_predicts_null_without_training_data(spark):
    train_sites = [
        make_record(
            cnpj_basico="1", cod_mun_rfb="1", cep="01001000", bairro="SE", ddd_1="11"
        ),
        make_record(cnpj_basico="2", cod_mun_rfb="2", cep="13000000"),
        make_record(cnpj_basico="3", cod_mun_rfb="2", cep="13000001"),
    ]
    unlabeled_sites = [
        make_record(cnpj_basico="a", cod_mun_rfb=None, cep="01001999"),
        make_record(cnpj_basico="b", cod_mun_rfb="8888", cep="99999999", bairro="SE"),
        make_record(cnpj_basico="c", cod_mun_rfb=None, uf=None, ddd_1=None),
    ]
    municipalities_df = table(spark, MUNICIPALITY_SCHEMA, [("1", "A"), ("2", "B")])
    for sites, expected in [
        (train_sites + unlabeled_sites, ["0001", "0001", "0002"]),
        (unlabeled_sites, [None] * 3),
    ]:
        predictions_df = models.predict_municipalities(
            make_cleaned_df(spark, *sites), municipalities_df
        )
        assert_same_rows(
            predictions_df.select("cnpj_basico", "predicted_code"), zip("abc", expected)
        )


def test_lookalikes(spark, data):
    sites = data.expected(
        "current_records",
        "cnpj_basico, cnpj_ordem, in_silver",
        "situacao_cadastral = '02'",
    )
    labels = {company: label for company, _, label in sorted(sites, reverse=True)}
    scores_df = analytics.logistics_lookalikes(spark, data.folder)
    rows = scores_df.collect()

    expected = [
        (company, "test" if company[-1] in "05" else "train", label)
        for company, label in labels.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.score <= 1 for row in rows)
    positive, negative = (
        [row.score for row in rows if row[1:3] == ("test", label)]
        for label in (True, False)
    )
    if len(positive + negative) >= 150:
        auc = (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2
        assert auc >= 0.8 and models.area_under_roc(scores_df) == pytest.approx(auc)


def test_listed_codes_do_not_leak_into_lookalike_score(spark):
    profiles = [
        ("1", "X CARGAS", "5211701"),
        ("2", "PADARIA", None),
        ("10", "Y", "5211701"),
        ("15", "Y", None),
    ]
    sites = [
        make_record(
            cnpj_basico=key,
            nome_fantasia=name,
            cnae_principal="4781400",
            cnae_secundario=secondary,
        )
        for key, name, secondary in profiles
    ]
    scores = dict(
        collect_rows(
            models.score_lookalikes(make_cleaned_df(spark, *sites)),
            "cnpj_basico",
            "score",
        )
    )
    assert scores["10"] == scores["15"] and scores["1"] > scores["2"]
    assert (
        len(
            {
                row.score
                for row in models.score_lookalikes(
                    make_cleaned_df(spark, *sites[1:])
                ).collect()
            }
        )
        == 1
    )


def test_segments(spark, data):
    group_flags = defaultdict(list)
    columns = (
        "codigo_ibge_7, cnae_principal, replace(coalesce(cnae_secundario, ''), ' ', '')"
    )
    for ibge_code, primary, secondary in data.expected(
        "gold_to_final", columns, "codigo_ibge_7 IS NOT NULL"
    ):
        activity_codes = {primary, *secondary.split(",")}
        group_flags[ibge_code].append(
            [
                not activity_codes.isdisjoint(codes)
                for codes in DEFAULT_RULES.activity_groups.values()
            ]
        )
    expected = [
        (ibge_code, len(rows), *map(float, np.sum(rows, axis=0) / np.sum(rows)))
        for ibge_code, rows in group_flags.items()
    ]
    rows = collect_rows(analytics.municipality_segments(spark, data.folder))
    assert_same_rows([row[:-1] for row in rows], expected)

    distinct_vectors = {row[2:-1] for row in rows}
    assert len({row[2:] for row in rows}) == len(distinct_vectors)
    assert {row[-1] for row in rows} == set(range(min(5, len(distinct_vectors))))
    if rows:
        points = np.array([row[2:-1] for row in rows])
        segments = np.array([row[-1] for row in rows])
        centroids = np.array(
            [
                points[segments == segment].mean(axis=0)
                for segment in range(segments.max() + 1)
            ]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_distances = distances[np.arange(len(rows)), segments]
        assert np.all(assigned_distances <= distances.min(axis=1) + 1e-9)
        assert (
            assigned_distances.sum()
            <= 2 / 3 * ((points - points.mean(axis=0)) ** 2).sum()
        )
