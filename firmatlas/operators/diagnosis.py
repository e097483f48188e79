"""Classify and rank municipality lookup failures.

The ranking functions take ``location_counts``: row counts per code and state from
:func:`firmatlas.operators.geography.count_by_location`. This lets them share a single scan of the records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.measures import percent, total
from firmatlas.functions.text import is_blank
from firmatlas.operators.geography import (
    LOCATION_KEY,
    enrich_geography,
    is_abroad,
    is_unresolved,
    registry_names,
)
from firmatlas.operators.ranking import first_per_key, top_rows, with_row_number
from firmatlas.schemas import SILVER_COLUMNS
from firmatlas.workspace import broadcast_if_small

# Failure causes in evaluation order, with the short labels used in rankings.
ABROAD = "uf_especial_exterior"
UNKNOWN_CODE = "codigo_v21_inexistente_em_municipios"
NO_NAME_MATCH = "municipio_sem_match_no_ibge_por_nome"
STATE_MISMATCH = "divergencia_uf_vs_ibge"
OTHER_CAUSE = "outra_causa"
SHORT_LABELS = {
    ABROAD: "uf_especial_exterior",
    UNKNOWN_CODE: "inexistente_em_municipios",
    NO_NAME_MATCH: "sem_match_ibge",
    STATE_MISMATCH: "divergencia_uf",
    OTHER_CAUSE: "outra",
}

NAME_AND_CODE_COLUMNS = ("nome_municipio", "codigo_ibge_7")


def filter_unresolved(
    df: DataFrame, columns: Sequence[str] = NAME_AND_CODE_COLUMNS, how: str = "any"
) -> DataFrame:
    """Return rows where ``any`` or ``all`` of the columns are blank. Also works on all-string exports."""
    return df.filter(reduce({"any": or_, "all": and_}[how], map(is_blank, columns)))


def classify_unresolved(gold: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return unresolved rows, each with the ``registry_name`` of its code and one failure cause (``causa``).

    The crosswalk is deduplicated by code first, so names shared across states cannot cause join fan-out.
    """
    code_lookup = first_per_key(
        crosswalk, ["cod_mun_rfb"], ["codigo_ibge_7", "uf_ibge"]
    ).select(
        "cod_mun_rfb",
        F.struct("nome_municipio", "codigo_ibge_7", "uf_ibge").alias("listed"),
    )
    entry = F.col("listed")
    cause = (
        F.when(is_abroad(), ABROAD)
        .when(entry.isNull(), UNKNOWN_CODE)
        .when(entry["codigo_ibge_7"].isNull(), NO_NAME_MATCH)
        .when(entry["uf_ibge"] != F.col("uf"), STATE_MISMATCH)
        .otherwise(OTHER_CAUSE)
    )
    unresolved = gold.filter(is_unresolved()).join(code_lookup, "cod_mun_rfb", "left")
    return unresolved.select(
        *gold.columns,
        entry["nome_municipio"].alias("registry_name"),
        cause.alias("causa"),
    )


def find_unresolved_locations(
    location_counts: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return unresolved (code, state) pairs with ``registry_name``, ``causa`` and ``row_count``."""
    classified = classify_unresolved(
        enrich_geography(location_counts, crosswalk), crosswalk
    )
    return classified.select(*LOCATION_KEY, "registry_name", "causa", "row_count")


def _sum_row_counts(location_counts: DataFrame, *keys: str) -> DataFrame:
    return location_counts.groupBy(*keys).agg(F.sum("row_count").alias("row_count"))


def count_unresolved_by_state(
    location_counts: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Rank states by unresolved row count."""
    unresolved = enrich_geography(location_counts, crosswalk).filter(is_unresolved())
    return with_row_number(
        _sum_row_counts(unresolved, "uf"), [F.desc("row_count"), "uf"]
    )


def rank_unresolved_causes(
    location_counts: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Rank failure causes by row count. ``impact_pct`` is each cause's percentage of all rows."""
    total_rows = location_counts.agg(total("row_count")).scalar()
    causes = _sum_row_counts(
        find_unresolved_locations(location_counts, crosswalk), "causa"
    )
    causes = causes.withColumn("impact_pct", percent("row_count", total_rows))
    return with_row_number(causes, [F.desc("row_count"), "causa"])


def top_unresolved_codes(
    location_counts: DataFrame, crosswalk: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` (code, state) pairs by unresolved row count, with the short label of their cause."""
    unresolved = (
        find_unresolved_locations(location_counts, crosswalk)
        .drop("registry_name")
        .replace(SHORT_LABELS, subset=["causa"])
    )
    return top_rows(unresolved, [F.desc("row_count"), *LOCATION_KEY], k)


def top_unmatched_names(
    location_counts: DataFrame, crosswalk: DataFrame, k: int = 100
) -> DataFrame:
    """The ``k`` most used registry municipalities that have no official code in any state."""
    unmatched = (
        crosswalk.groupBy("cod_mun_rfb", F.col("nome_municipio").alias("registry_name"))
        .agg(F.count("codigo_ibge_7").alias("official_codes"))
        .filter(F.col("official_codes") == 0)
    )
    counts = _sum_row_counts(location_counts, "cod_mun_rfb").join(
        unmatched, "cod_mun_rfb"
    )
    return top_rows(
        counts.select("cod_mun_rfb", "registry_name", "row_count"),
        [F.desc("row_count"), "cod_mun_rfb"],
        k,
    )


def filter_orphan_codes(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return rows whose municipality code is null or missing from the registry's lookup table."""
    known_codes = broadcast_if_small(
        registry_names(municipalities).select("cod_mun_rfb")
    )
    return df.join(known_codes, "cod_mun_rfb", "left_anti").select(*df.columns)


def top_orphan_codes(
    location_counts: DataFrame, municipalities: DataFrame, k: int = 50
) -> DataFrame:
    """Return the ``k`` most frequent (code, state) pairs with an unknown code. Null states become empty strings."""
    orphans = filter_orphan_codes(location_counts, municipalities).fillna({"uf": ""})
    return top_rows(orphans, [F.desc("row_count"), *LOCATION_KEY], k)


def sample_unresolved(
    gold: DataFrame, lineage_columns: Sequence[str] = ("record_id",), k: int = 100
) -> DataFrame:
    """Return the first ``k`` rows with a null municipality name, ordered by state, code and company."""
    unresolved = gold.filter(F.col("nome_municipio").isNull()).select(
        *lineage_columns, *SILVER_COLUMNS
    )
    return top_rows(
        unresolved, ["uf", "cod_mun_rfb", "cnpj_basico", *lineage_columns], k
    )
