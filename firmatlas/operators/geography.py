"""Enrich records with official municipality data.

The registry and the geographic authority share no municipality code, so their tables are joined on
name, and manually maintained exceptions cover spelling differences. The resulting crosswalk has
one row per registry code and state. The state disambiguates municipalities with the same name.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.codes import official_code, registry_code
from firmatlas.functions.text import fold_name, search_key, strip
from firmatlas.operators.ranking import first_per_key
from firmatlas.rules import ABROAD_CODE, ABROAD_STATE
from firmatlas.schemas import EXCEPTION_SCHEMA, GEOGRAPHY_COLUMNS
from firmatlas.sources.tables import empty_table
from firmatlas.workspace import broadcast_if_small

LOCATION_KEY = ("cod_mun_rfb", "uf")


def is_abroad() -> Column:
    """Return whether a row's site is located abroad. Never null."""
    return F.col("uf").eqNullSafe(ABROAD_STATE)


def is_unresolved() -> Column:
    """Return whether an enriched row is missing its municipality name or official code."""
    return F.col("nome_municipio").isNull() | F.col("codigo_ibge_7").isNull()


def is_join_gap() -> Column:
    """Return whether an enriched row is missing its official code, excluding sites abroad."""
    return F.col("codigo_ibge_7").isNull() & ~is_abroad()


def normalize_municipalities(municipalities: DataFrame) -> DataFrame:
    """Zero-pad codes and uppercase names in the registry's lookup table, keeping blank and duplicate rows."""
    return municipalities.select(
        registry_code("cod_mun_rfb").alias("cod_mun_rfb"),
        F.upper(strip("nome_mun_rfb")).alias("nome_mun_rfb"),
    )


def normalize_official(official: DataFrame) -> DataFrame:
    """Map the official table to the output column names and add the two normalised names used for matching."""
    return official.select(
        "cd_mun",
        official_code("cd_mun").alias("codigo_ibge_7"),
        "nm_mun",
        F.upper("nm_uf_sigla").alias("uf_ibge"),
        F.col("ar_mun_2025").alias("area_km2"),
        search_key("nm_mun").alias("search_key"),
        fold_name("nm_mun").alias("folded_name"),
    )


def registry_names(municipalities: DataFrame) -> DataFrame:
    """Return one normalised name per registry code, choosing the lexicographically smallest."""
    return (
        municipalities.groupBy(registry_code("cod_mun_rfb").alias("cod_mun_rfb"))
        .agg(F.min(fold_name("nome_mun_rfb")).alias("nome_municipio"))
        .filter(F.col("cod_mun_rfb").isNotNull())
    )


def apply_special_cases(crosswalk: DataFrame) -> DataFrame:
    """Set the state to ``EX`` and the official code to null for the registry code used by sites abroad."""
    is_abroad_code = F.col("cod_mun_rfb") == ABROAD_CODE
    return crosswalk.withColumns(
        {
            "uf_ibge": F.when(is_abroad_code, ABROAD_STATE).otherwise(F.col("uf_ibge")),
            "codigo_ibge_7": F.when(~is_abroad_code, F.col("codigo_ibge_7")),
        }
    )


def _select_crosswalk_candidates(
    official: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Select the official rows eligible for the crosswalk, to limit join fan-out on common names.

    For each name and state, keep the rows with the lowest numeric or string code, plus any referenced
    by an exception. A row meeting both conditions appears twice, which does not affect the crosswalk.
    """
    name_window = Window.partitionBy("folded_name", "uf_ibge")
    is_min_num, is_min_str = (
        F.col(name) == F.min(name).over(name_window)
        for name in ("codigo_ibge_7", "cd_mun")
    )
    normalized = normalize_official(official)
    min_code_rows = (
        normalized.withColumn("lowest", is_min_num | is_min_str)
        .filter("lowest")
        .drop("lowest")
    )
    target_codes = exceptions.select(
        official_code("codigo_ibge_7").alias("codigo_ibge_7")
    )
    return min_code_rows.unionByName(
        normalized.join(target_codes, "codigo_ibge_7", "left_semi")
    )


def build_crosswalk(
    municipalities: DataFrame, official: DataFrame, exceptions: DataFrame | None = None
) -> DataFrame:
    """Map registry codes to official codes, with exactly one row per ``(cod_mun_rfb, uf_ibge)``.

    An exception's state and code beat those of the name match. The area always comes from the name
    match. Where several candidates remain, the lowest official code wins.
    """
    if exceptions is None:
        exceptions = empty_table(municipalities.sparkSession, EXCEPTION_SCHEMA)
    official_lookup = _select_crosswalk_candidates(
        official, exceptions
    ).withColumnsRenamed(
        {
            "folded_name": "nome_municipio",
            "codigo_ibge_7": "matched_code",
            "uf_ibge": "matched_state",
        }
    )
    overrides = exceptions.select(
        registry_code("cod_mun_rfb").alias("cod_mun_rfb"),
        official_code("codigo_ibge_7").alias("fixed_code"),
        F.upper("uf_ibge").alias("fixed_state"),
    )
    candidates = (
        registry_names(municipalities)
        .join(official_lookup, "nome_municipio", "left")
        .join(overrides, "cod_mun_rfb", "left")
        .withColumn("uf_ibge", F.coalesce("fixed_state", "matched_state"))
        .withColumn("codigo_ibge_7", F.coalesce("fixed_code", "matched_code"))
        .transform(apply_special_cases)
    )
    columns = ["cod_mun_rfb", "nome_municipio", "uf_ibge", "codigo_ibge_7", "area_km2"]
    code_mismatch = F.coalesce(
        F.col("matched_code") != F.col("codigo_ibge_7"), F.lit(True)
    ).alias("other_place")
    candidates = candidates.select(*columns, code_mismatch, "cd_mun")
    best_matches = first_per_key(
        candidates,
        ["cod_mun_rfb", "uf_ibge"],
        ["codigo_ibge_7", "other_place", "cd_mun"],
    )
    return best_matches.select(*columns)


@dataclass(frozen=True)
class Geography:
    """The three geography reference tables, as stored, and the crosswalk built from them."""

    municipalities: DataFrame
    official: DataFrame
    exceptions: DataFrame | None = None

    @cached_property
    def crosswalk(self) -> DataFrame:
        """The crosswalk, built on first access and broadcast in joins if its measured size allows."""
        return broadcast_if_small(
            build_crosswalk(self.municipalities, self.official, self.exceptions)
        )

    @property
    def exception_list(self) -> DataFrame:
        """The exceptions table, or an empty DataFrame if none was provided."""
        if self.exceptions is None:
            return empty_table(self.municipalities.sparkSession, EXCEPTION_SCHEMA)
        return self.exceptions

    def with_exceptions(self, exceptions: DataFrame | None) -> Geography:
        """Return a copy with the exceptions replaced, or removed if ``None``."""
        return replace(self, exceptions=exceptions)


def enrich_geography(silver: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Silver to Gold: left join on code and state to add name, official code and area. Preserves the row count."""
    lookup = crosswalk.select(
        "cod_mun_rfb", F.col("uf_ibge").alias("uf"), *GEOGRAPHY_COLUMNS
    )
    return silver.join(lookup, list(LOCATION_KEY), "left").select(
        *silver.columns, *GEOGRAPHY_COLUMNS
    )


def join_municipality(silver: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add the registry's municipality name by joining on code, regardless of state."""
    name_lookup = broadcast_if_small(registry_names(municipalities))
    return silver.join(name_lookup, "cod_mun_rfb", "left").select(
        *silver.columns, "nome_municipio"
    )


def join_official_by_name(df: DataFrame, official: DataFrame) -> DataFrame:
    """Add official code and area by normalised name and state, ignoring exceptions. Unmatched rows keep their name."""
    join_keys = ["nome_municipio", "uf"]
    lookup = normalize_official(official).withColumnsRenamed(
        {"folded_name": "nome_municipio", "uf_ibge": "uf"}
    )
    lookup = first_per_key(
        lookup.select(*join_keys, "cd_mun", "codigo_ibge_7", "area_km2"),
        join_keys,
        ["cd_mun"],
    )
    return df.join(broadcast_if_small(lookup), join_keys, "left").select(
        *df.columns, "codigo_ibge_7", "area_km2"
    )


def count_by_location(silver: DataFrame) -> DataFrame:
    """Return ``row_count`` per municipality code and state.

    Geography enrichment depends only on these keys, so most diagnostics can use the counts instead of the rows.
    """
    return silver.groupBy(*LOCATION_KEY).agg(F.count("*").alias("row_count"))
