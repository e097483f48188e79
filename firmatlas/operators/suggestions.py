"""Suggest official municipalities for unmatched registry names. Suggestions are not applied here.

``unmatched`` holds rows of ``(cod_mun_rfb, uf, registry_name)``, one per code and state, such as those
returned by :func:`firmatlas.operators.diagnosis.find_unresolved_locations`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.text import search_key
from firmatlas.operators.geography import LOCATION_KEY, normalize_official
from firmatlas.operators.ranking import first_per_key, top_per_group
from firmatlas.workspace import (
    broadcast_if_small,
    checkpoint,
    observed,
    get_target_parallelism,
)

UNMATCHED_COLUMNS = (*LOCATION_KEY, "registry_name")
SUGGESTION_COLUMNS = ("cd_mun", "nm_mun", "uf_ibge")


def suggest_exact(unmatched: DataFrame, official: DataFrame) -> DataFrame:
    """Suggest the municipality in the same state whose name matches ignoring case and spaces, if any."""
    candidates = normalize_official(official).select(
        "search_key", F.col("uf_ibge").alias("uf"), *SUGGESTION_COLUMNS
    )
    candidates = first_per_key(candidates, ["search_key", "uf"], ["cd_mun"])
    keyed = unmatched.withColumn("search_key", search_key("registry_name"))
    return keyed.join(candidates, ["search_key", "uf"], "left").select(
        *UNMATCHED_COLUMNS, *SUGGESTION_COLUMNS
    )


def suggest_fuzzy(
    unmatched: DataFrame, official: DataFrame, prefix_length: int = 8
) -> DataFrame:
    """Suggest every municipality, in any state, whose name contains the unmatched name's prefix.

    Official names are exploded into substrings of the same lengths as the prefixes, which turns the
    substring search into an equi-join. A name with no match keeps one row with null suggestions.
    """
    probes = unmatched.withColumn(
        "fragment", F.substring(search_key("registry_name"), 1, prefix_length)
    )
    prefixes, observation = observed(
        probes.select("fragment"), sizes=F.collect_set(F.length("fragment"))
    )
    prefixes = broadcast_if_small(prefixes)
    key_length = F.length("search_key")
    fragments = (
        normalize_official(official)
        .withColumn(
            "size",
            F.explode(
                F.array_remove(
                    F.lit(list(observation.get["sizes"])).cast("array<int>"), 0
                )
            ),
        )
        .filter(F.col("size") <= key_length)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), key_length - F.col("size") + 1))
        )
        .select(
            F.substr("search_key", "start", "size").alias("fragment"),
            *SUGGESTION_COLUMNS,
        )
    )
    matches = fragments.join(prefixes, "fragment", "left_semi").distinct()
    return probes.join(matches, "fragment", "left").select(
        *UNMATCHED_COLUMNS, *SUGGESTION_COLUMNS
    )


def suggest_exceptions(
    unmatched: DataFrame, official: DataFrame, prefix_length: int = 8
) -> DataFrame:
    """Return each name's exact match, falling back to fuzzy matches, then to a row with ``match_kind`` "none"."""
    named = unmatched.filter(F.col("registry_name").isNotNull()).select(
        *UNMATCHED_COLUMNS
    )
    has_match = F.col("cd_mun").isNotNull()
    exact_lookup = checkpoint(suggest_exact(named, official))
    exact = exact_lookup.filter(has_match).withColumn("match_kind", F.lit("exact"))
    fuzzy = suggest_fuzzy(
        exact_lookup.filter(~has_match).select(*UNMATCHED_COLUMNS),
        official,
        prefix_length,
    )
    fuzzy = fuzzy.withColumn("match_kind", F.when(has_match, "fuzzy").otherwise("none"))
    return exact.unionByName(fuzzy).select(
        *UNMATCHED_COLUMNS, "match_kind", *SUGGESTION_COLUMNS
    )


def _explode_prefixes_and_suffixes(df: DataFrame, name_column: str) -> DataFrame:
    """Explode a name into its word-level prefixes and suffixes, including the full name, as ``phrase``."""
    words = F.split(name_column, " ")
    exploded = df.withColumn(
        "_words", F.explode(F.sequence(F.lit(1), F.array_size(words)))
    )
    slices = (
        F.slice(words, start, F.col("_words")) for start in (F.lit(1), -F.col("_words"))
    )
    return exploded.withColumn(
        "phrase", F.explode(F.array(*(F.array_join(s, " ") for s in slices)))
    ).drop("_words")


def suggest_by_words(unmatched: DataFrame, official: DataFrame) -> DataFrame:
    """Suggest municipalities in the same state where one name is a word-level prefix or suffix of the other."""
    candidates = normalize_official(official).select(
        F.col("uf_ibge").alias("uf"), "folded_name", "cd_mun", "nm_mun"
    )
    full_registry_names = unmatched.withColumn("phrase", F.col("registry_name"))
    full_official_names = candidates.withColumn("phrase", F.col("folded_name"))
    shorter = _explode_prefixes_and_suffixes(unmatched, "registry_name").join(
        full_official_names, ["uf", "phrase"]
    )
    longer = full_registry_names.join(
        _explode_prefixes_and_suffixes(candidates, "folded_name"), ["uf", "phrase"]
    )
    distance = F.levenshtein("registry_name", "folded_name").alias("distance")
    return (
        shorter.unionByName(longer)
        .select(*unmatched.columns, "cd_mun", "nm_mun", distance)
        .distinct()
    )


def _compute_edit_distances(
    unmatched: DataFrame, names: DataFrame, tolerance: Column
) -> DataFrame:
    """Compute Levenshtein distances to names in the same state whose length differs by at most ``tolerance``."""
    name_len = F.length("registry_name")
    min_len = F.greatest(name_len - tolerance, "shortest")
    max_len = F.least(name_len + tolerance, "longest")
    probes = unmatched.filter(min_len <= max_len).withColumn(
        "length", F.explode(F.sequence(min_len, max_len))
    )
    return probes.join(names, ["uf", "length"]).withColumn(
        "distance", F.levenshtein("registry_name", "folded_name")
    )


def find_nearest_names(
    unmatched: DataFrame, official: DataFrame, k: int = 3
) -> DataFrame:
    """Return each unmatched name's ``k`` nearest municipalities in the same state, by exact edit distance.

    The length difference between two names is a lower bound on their edit distance. Names of similar
    length are therefore scored first, and their ``k``-th smallest distance is used to prune the remaining
    candidates by length. Ties are broken by the smallest official code.
    """
    folded = F.coalesce("folded_name", F.lit(""))
    names = normalize_official(official).select(
        F.col("uf_ibge").alias("uf"),
        F.length(folded).alias("length"),
        folded.alias("folded_name"),
        "cd_mun",
        "nm_mun",
    )
    length_ranges = names.groupBy("uf").agg(
        F.min("length").alias("shortest"), F.max("length").alias("longest")
    )
    named = unmatched.filter(F.col("registry_name").isNotNull()).join(
        length_ranges, "uf"
    )
    named = checkpoint(
        named.repartition(get_target_parallelism(unmatched.sparkSession), *LOCATION_KEY)
    )

    order = ["distance", "cd_mun"]
    initial_top_k = top_per_group(
        _compute_edit_distances(named, names, F.lit(1)), LOCATION_KEY, order, k
    )
    bounds = initial_top_k.filter(F.col("position") == k).select(
        *LOCATION_KEY, F.col("distance").alias("reach")
    )
    # With fewer than k names scored there is no bound: "reach" is null, so all lengths in the state are searched.
    candidates = _compute_edit_distances(
        named.join(bounds, list(LOCATION_KEY), "left"), names, F.col("reach")
    )
    nearest = top_per_group(candidates, LOCATION_KEY, order, k)
    return nearest.select(
        *unmatched.columns, "position", "cd_mun", "nm_mun", "distance"
    )
