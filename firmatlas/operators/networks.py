"""Graph analysis of companies and the municipalities where they operate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.operators.graphs import connected_components, page_rank
from firmatlas.operators.history import get_current_selected_sites
from firmatlas.operators.selection import filter_key_present, is_selected
from firmatlas.operators.skew import aggregate_groups
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.schemas import SITE_KEY
from firmatlas.workspace import materialize

CONTACT_FIELDS = ("email", "ddd_1", "telefone_1")

# The values of matriz_filial.
HEAD_OFFICE, BRANCH = "1", "2"


def group_by_shared_contact(
    clean: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group companies into connected components by shared email address or phone number.

    Each company is linked only to the contact's lowest company key, not pairwise, so even a bookkeeper's
    address shared by millions adds only one edge per company.
    """
    # Cleaning strips all quotes, so a quote safely delimits the phone's parts and prevents collisions with emails.
    contacts = F.array(F.lower("email"), F.concat("ddd_1", F.lit('"'), "telefone_1"))
    company_contacts = materialize(
        filter_key_present(clean)
        .select(
            "cnpj_basico",
            is_selected(rules).alias("selected"),
            contacts.alias("contacts"),
        )
        .select("cnpj_basico", "selected", F.explode("contacts").alias("contact"))
        .distinct(),
        "company_contacts",
    )
    non_null_contacts = company_contacts.filter(F.col("contact").isNotNull()).select(
        "contact", F.col("cnpj_basico").alias("a")
    )
    edges = aggregate_groups(
        non_null_contacts, "contact", F.min("a").alias("b")
    ).attach(non_null_contacts)
    components = connected_components(edges).withColumnRenamed("node", "cnpj_basico")

    companies = materialize(
        company_contacts.groupBy("cnpj_basico")
        .agg(F.bool_or("selected").alias("selected"))
        .join(components, "cnpj_basico", "left")
        .withColumn("component", F.coalesce("component", "cnpj_basico")),
        "company_components",
    )
    groups = aggregate_groups(
        companies,
        "component",
        F.min("cnpj_basico").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_if("selected").alias("logistics_companies"),
    )
    return groups.attach(companies).select(
        "cnpj_basico", "group_id", "group_size", "logistics_companies"
    )


def build_branch_edges(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build an edge from each current selected branch's municipality to its head office's, excluding self-loops."""
    site_type = F.col("matriz_filial")
    municipality = F.col("cod_mun_rfb")
    sites = get_current_selected_sites(
        clean, ["matriz_filial", "cod_mun_rfb"], rules
    ).filter(municipality.isNotNull())
    sites = materialize(
        sites.select(*SITE_KEY, site_type, municipality), "current_sites"
    )
    head_office_municipality = F.min_by(
        municipality, F.when(site_type == HEAD_OFFICE, F.col("cnpj_ordem"))
    )
    branches = aggregate_groups(
        sites, "cnpj_basico", head_office_municipality.alias("target")
    ).attach(sites.filter(site_type == BRANCH))
    return branches.select(municipality.alias("source"), "target").filter(
        "source <> target"
    )


def rank_branch_network(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rank municipalities by PageRank on the branch-to-head-office graph."""
    return page_rank(build_branch_edges(clean, rules)).withColumnRenamed(
        "node", "cod_mun_rfb"
    )
