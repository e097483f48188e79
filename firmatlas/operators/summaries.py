"""Company distributions by location and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.activities import (
    all_activity_codes,
    code_array,
    has_listed_activity,
    secondary_tokens,
)
from firmatlas.functions.codes import format_official_code
from firmatlas.functions.measures import percent, total
from firmatlas.operators.geography import normalize_official
from firmatlas.operators.ranking import top_rows
from firmatlas.operators.skew import aggregate_groups
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.sources.tables import constant_table
from firmatlas.workspace import checkpoint, materialize, observed

# Maps each distribution published with a release to its grouping column.
DISTRIBUTION_COLUMNS = {"activity": "cnae_principal", "state": "uf"}
OTHERS_LABEL = "Others"


def count_companies(companies: DataFrame, *keys: str) -> DataFrame:
    """Compute ``company_count`` per group. Expects one row per company; null keys form their own group."""
    return companies.groupBy(*keys).agg(F.count("*").alias("company_count"))


def summary_by_city(companies: DataFrame) -> DataFrame:
    """Count companies per municipality. Unmatched companies form one group per state."""
    return count_companies(companies, "uf", "nome_municipio", "codigo_ibge_7")


def _count_by_activity_and_state(companies: DataFrame) -> tuple[DataFrame, int]:
    """Return checkpointed company counts by activity and state, and the total company count."""
    counts, obs = observed(
        count_companies(companies, *DISTRIBUTION_COLUMNS.values()),
        companies=total("company_count"),
    )
    return checkpoint(counts), obs.get["companies"]


def _with_share(groups: DataFrame, total_count: int) -> DataFrame:
    return groups.withColumn("share_pct", percent("company_count", F.lit(total_count)))


def _sum_counts_by(counts: DataFrame, column: str) -> DataFrame:
    return counts.groupBy(F.col(column).alias("group_value")).agg(
        total("company_count").alias("company_count")
    )


def distributions(companies: DataFrame) -> dict[str, DataFrame]:
    """Compute company counts and shares by ``activity``, by ``state`` and ``overall`` in a single pass."""
    counts, total_count = _count_by_activity_and_state(companies)
    tables = {
        name: _sum_counts_by(counts, column)
        for name, column in DISTRIBUTION_COLUMNS.items()
    }
    tables["overall"] = constant_table(
        companies.sparkSession,
        [(None, total_count)],
        tables["state"].schema.toNullable(),
    )
    return {name: _with_share(table, total_count) for name, table in tables.items()}


def top_with_others(companies: DataFrame, k: int = 4) -> dict[str, DataFrame]:
    """Return the top ``k`` groups by ``activity`` and by ``state``, plus one row for the rest, including nulls."""
    counts, total_count = _count_by_activity_and_state(companies)
    tables = {}
    for name, column in DISTRIBUTION_COLUMNS.items():
        groups = _sum_counts_by(counts, column)
        top_groups = top_rows(
            groups.dropna(), [F.desc("company_count"), "group_value"], k
        )
        others = groups.join(top_groups, "group_value", "left_anti").agg(
            F.lit(k + 1).alias("position"),
            F.lit(OTHERS_LABEL).alias("group_value"),
            total("company_count").alias("company_count"),
        )
        tables[name] = _with_share(
            top_groups.unionByName(others.filter(F.col("company_count") > 0)),
            total_count,
        )
    return tables


def activity_group_counts(
    companies: DataFrame, by: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count companies per ``by`` value. Each ``group_NNNN`` counts those with a listed code in that activity group."""
    group_counts = [
        F.count_if(has_listed_activity(codes)).alias(f"group_{group}")
        for group, codes in rules.activity_groups.items()
    ]
    return companies.groupBy(by).agg(F.count("*").alias("company_count"), *group_counts)


def dashboard_totals(silver: DataFrame) -> DataFrame:
    """Compute row counts and exact distinct company counts over a cube of month, state and primary activity.

    Duplicates are pre-aggregated so that the cube expands only distinct rows.
    """
    dimensions = {
        "by_month": "mes_competencia",
        "by_state": "uf",
        "by_activity": "cnae_principal",
    }
    pre_aggregated = silver.groupBy(*dimensions.values(), "cnpj_basico").agg(
        F.count("*").alias("rows")
    )
    totals = pre_aggregated.cube(*dimensions.values()).agg(
        *((F.grouping(column) == 0).alias(flag) for flag, column in dimensions.items()),
        F.sum("rows").alias("row_count"),
        F.count_distinct("cnpj_basico").alias("company_count"),
    )
    return totals.select(
        *dimensions, *dimensions.values(), "row_count", "company_count"
    )


def company_density(companies: DataFrame, official: DataFrame) -> DataFrame:
    """Compute companies per 100 square kilometers for every official municipality, ranked within its state."""
    counts = count_companies(
        companies.select(format_official_code("codigo_ibge_7").alias("cd_mun")),
        "cd_mun",
    )
    municipalities = normalize_official(official).select(
        "cd_mun", "nm_mun", "uf_ibge", "area_km2"
    )
    area = F.col("area_km2")
    density = F.col("per_100_km2")
    state_window = Window.partitionBy("uf_ibge").orderBy(density.desc_nulls_last())
    return (
        municipalities.join(counts, "cd_mun", "left")
        .fillna({"company_count": 0})
        .withColumn(
            "per_100_km2",
            F.when(
                (area > 0) & (area < float("inf")), F.col("company_count") / area * 100
            ),
        )
        .withColumn(
            "state_rank", F.when(density.isNotNull(), F.rank().over(state_window))
        )
    )


def company_footprint(gold: DataFrame) -> DataFrame:
    """Count each company's distinct sites, states, municipalities and months, and find the state with most sites.

    Grouping sets produce the distinct values of all four as rows in a single pass. This avoids collecting
    values per company, so even the largest company stays distributed across the cluster.
    """
    company = "cnpj_basico"
    site = "cnpj_ordem"
    city = "codigo_ibge_7"
    month = "mes_competencia"
    groups = [[company, site], [company, "uf", site], [company, city], [company, month]]
    values = gold.groupingSets(groups, company, "uf", site, city, month).agg(
        (F.grouping("uf") == 1).alias("overall")
    )
    per_state = values.groupBy(company, "overall", "uf").agg(
        F.count(site).alias("sites"),
        F.count(city).alias("places"),
        F.count(month).alias("months"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
    )
    return per_state.groupBy(company).agg(
        total("sites", where=F.col("overall")).alias("site_count"),
        F.count("uf").alias("state_count"),
        F.sum("places").alias("municipality_count"),
        F.sum("months").alias("month_count"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.min(F.when(F.col("uf").isNotNull(), F.struct(-F.col("sites"), "uf")))[
            "uf"
        ].alias("main_uf"),
    )


def frequent_activities(
    cleaned: DataFrame, min_pct: float = 0.5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the secondary activities that make up at least ``min_pct`` percent of all secondary tokens.

    The codes have low cardinality, so partial aggregation shuffles less than a frequent-items sketch would.
    """
    code = F.col("activity_code")
    tokens = cleaned.select(F.explode(secondary_tokens()).alias("activity_code"))
    counts = checkpoint(tokens.groupBy(code).agg(F.count("*").alias("occurrences")))
    frequent = counts.filter(
        percent("occurrences", counts.agg(F.sum("occurrences")).scalar()) >= min_pct
    )
    return frequent.withColumn("is_listed", code.isin(*rules.activity_codes))


def activity_cooccurrence(active: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the company count and lift for each pair of a listed code and a co-occurring code.

    Only listed codes are collected per company, so its pairs grow linearly with its codes, not quadratically.
    """
    # Append a null sentinel code to every company. Its count gives the total number of companies.
    codes = F.array_append(all_activity_codes(), F.lit(None).cast("string"))
    exploded = materialize(
        active.select("cnpj_basico", F.explode(codes).alias("code")).distinct(),
        "company_codes",
    )
    code_counts = checkpoint(
        exploded.groupBy("code").agg(F.count("*").alias("companies"))
    )

    is_listed = F.array_contains(code_array(rules.activity_codes), F.col("code"))
    listed = aggregate_groups(
        exploded,
        "cnpj_basico",
        F.collect_list(F.when(is_listed, F.col("code"))).alias("listed"),
    )
    pairs = (
        listed.attach(exploded)
        .select(
            F.explode("listed").alias("listed_code"), F.col("code").alias("other_code")
        )
        .filter(F.col("listed_code") != F.col("other_code"))
        .groupBy("listed_code", "other_code")
        .agg(F.count("*").alias("pair_companies"))
        .join(code_counts.toDF("listed_code", "listed_companies"), "listed_code")
        .join(code_counts.toDF("other_code", "other_companies"), "other_code")
    )
    total_companies = (
        code_counts.filter(F.col("code").isNull()).agg(F.sum("companies")).scalar()
    )
    numerator = F.col("pair_companies").cast("double") * total_companies
    lift = numerator / (
        F.col("listed_companies").cast("double") * F.col("other_companies")
    )
    return pairs.select(
        "listed_code",
        "other_code",
        "pair_companies",
        "listed_companies",
        "other_companies",
        lift.alias("lift"),
    )
