"""Tests that compare graph algorithms with reference implementations (set merging and an exact linear solve)."""

import random
from collections import Counter, defaultdict

import pytest

from firmatlas.operators import graphs, networks
from firmatlas.operators.skew import HOT_KEY_SETTING
from firmatlas.queries import analytics
from tests.support import brute_force
from tests.support.rows import (
    assert_same_rows,
    make_cleaned_df,
    make_record,
    collect_rows,
    table,
)


def test_connected_components_with_long_chain_hot_key_and_random_edges(spark, set_conf):
    set_conf(HOT_KEY_SETTING, 50)
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ] + [(9, 9), (5000, 5000)]
    components = defaultdict(set)
    for node, component in collect_rows(
        graphs.connected_components(table(spark, "a int, b int", edges))
    ):
        components[component].add(node)
    assert set(map(frozenset, components.values())) == {
        group for group in brute_force.components(edges) if len(group) > 1
    }
    assert all(component in members for component, members in components.items())


def test_contact_groups(spark, data):
    columns = "cnpj_basico, lower(email), ddd_1, telefone_1, in_silver"
    edges, silver_companies = set(), set()
    for company, email, area_code, phone, in_silver in data.expected(
        "flagged_records", columns, "cnpj_basico IS NOT NULL"
    ):
        contacts = [
            company,
            email and ("email", email),
            area_code and phone and ("phone", area_code, phone),
        ]
        edges.update((company, contact) for contact in contacts if contact)
        silver_companies.update([company] if in_silver else [])
    groups = [
        {node for node in group if isinstance(node, str)}
        for group in brute_force.components(edges)
    ]
    expected = [
        (company, min(group), len(group), len(group & silver_companies))
        for group in groups
        for company in group
    ]
    assert_same_rows(analytics.contact_groups(spark, data.folder), expected)


def test_similar_or_incomplete_contacts_do_not_link_companies(spark):
    # Synthetic contact details.
    contacts = [
        {"ddd_1": "1", "telefone_1": "12"},
        {"ddd_1": "11", "telefone_1": "2"},
        {"email": "112"},
    ]
    contacts += [{"telefone_1": "12"}] * 2
    cleaned_df = make_cleaned_df(
        spark,
        *(
            make_record(cnpj_basico=str(n), **contact)
            for n, contact in enumerate(contacts)
        )
    )
    assert (
        collect_rows(networks.group_by_shared_contact(cleaned_df), "group_size")
        == [(1,)] * 5
    )


def assert_page_ranks(ranks_df, edges, tolerance):
    rows = collect_rows(ranks_df)
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    assert_same_rows(
        [row[:3] for row in rows],
        [(node, in_degree[node], out_degree[node]) for node in out_degree | in_degree],
    )
    assert {row[0]: row[3] for row in rows} == pytest.approx(
        brute_force.page_rank(edges), abs=tolerance
    )


def test_page_rank_with_cycles_parallel_edges_dangling_nodes_and_hot_keys(
    spark, set_conf
):
    set_conf(HOT_KEY_SETTING, 12)
    rng = random.Random(2)
    edges = [(str(rng.randrange(12)), str(rng.randrange(3, 16))) for _ in range(120)]
    assert_page_ranks(
        graphs.page_rank(table(spark, "source string, target string", edges)),
        edges,
        1e-12,
    )


def test_branch_network_rank(spark, data):
    site_types = dict(data.expected("clean_records", "record_id, matriz_filial"))
    columns = "cnpj_basico, cnpj_ordem, cod_mun_rfb, record_id"
    predicate = "in_silver AND cod_mun_rfb IS NOT NULL"
    sites = sorted(data.expected("current_records", columns, predicate), reverse=True)
    hq_codes = {
        company: code
        for company, _, code, record_id in sites
        if site_types[record_id] == "1"
    }
    branches = [
        (code, hq_codes.get(company))
        for company, _, code, record_id in sites
        if site_types[record_id] == "2"
    ]
    edges = [
        (code, hq_code) for code, hq_code in branches if hq_code not in (None, code)
    ]
    assert_page_ranks(analytics.branch_network_rank(spark, data.folder), edges, 1e-11)
