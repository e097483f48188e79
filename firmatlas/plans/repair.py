"""Repair missing geography from manual review decisions: diagnose, suggest, apply accepted matches and re-enrich."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmatlas.functions.codes import official_code, registry_code
from firmatlas.functions.measures import total
from firmatlas.operators.diagnosis import NO_NAME_MATCH, find_unresolved_locations
from firmatlas.operators.geography import (
    LOCATION_KEY,
    Geography,
    count_by_location,
    enrich_geography,
    is_abroad,
)
from firmatlas.operators.suggestions import find_nearest_names, suggest_by_words
from firmatlas.plans.stages import store_gold
from firmatlas.rules import ABROAD_CODE
from firmatlas.schemas import DECISION_SCHEMA, EXCEPTION_SCHEMA
from firmatlas.sinks.tables import write_csv, write_reports
from firmatlas.sources.tables import constant_table, empty_table
from firmatlas.workspace import checkpoint, observed, run_concurrently

log = logging.getLogger(__name__)

APPLIED = "applied"
ALREADY_RESOLVED = "already_resolved"
PROGRESS_SCHEMA = (
    "review_round int, recovered_rows bigint, open_rows bigint, abroad_rows bigint"
)


class RepairResult(NamedTuple):
    """The tables written by :func:`repair_geography`."""

    exceptions: DataFrame
    outcome: DataFrame
    open_problems: DataFrame
    audit_trail: DataFrame
    progress: DataFrame
    gold: DataFrame


def _has_official_code() -> Column:
    return F.col("codigo_ibge_7").isNotNull()


def propose_matches(unresolved: DataFrame, official: DataFrame) -> DataFrame:
    """Suggest municipalities for manual review, for unresolved codes with no name match in any state.

    ``match_kind`` is ``spelling`` for the three nearest names and ``words`` for names that differ only by leading
    or trailing words. Codes that match in another state are skipped: their records more likely have the wrong
    state, and an exception would override the existing match.
    """
    unmatched = unresolved.filter(
        (F.col("causa") == NO_NAME_MATCH) & (F.col("cod_mun_rfb") != ABROAD_CODE)
    )
    matches = {
        "spelling": find_nearest_names(unmatched, official),
        "words": suggest_by_words(unmatched, official),
    }
    columns = (*LOCATION_KEY, "cd_mun", "nm_mun", "distance")
    by_spelling, by_words = (
        df.select(*columns, F.lit(kind).alias("match_kind"))
        for kind, df in matches.items()
    )
    return by_spelling.union(by_words)


def _diagnose_unresolved(
    locations: DataFrame, crosswalk: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return locations with no official code, with their cause, plus the ``open_rows`` and ``abroad_rows`` totals."""
    missing_code = (
        enrich_geography(locations, crosswalk)
        .filter(~_has_official_code())
        .select(*locations.columns)
    )
    metrics = {
        "open_rows": total("row_count", where=~is_abroad()),
        "abroad_rows": total("row_count", where=is_abroad()),
    }
    unresolved, observation = observed(
        find_unresolved_locations(missing_code, crosswalk), **metrics
    )
    return checkpoint(unresolved), observation.get


def _with_target_municipalities(
    decisions: DataFrame, locations: DataFrame, geography: Geography
) -> DataFrame:
    """Add each decision's target state and municipality name, and ``reaches_rows``: whether any row gets a code."""
    targets = geography.official.select(
        "cd_mun", F.upper("nm_uf_sigla").alias("uf"), "nm_mun"
    )
    # An exception without a valid code falls back to the code matched by name.
    name_matches = geography.with_exceptions(None).crosswalk
    name_matches = name_matches.groupBy("cod_mun_rfb").agg(
        F.min("codigo_ibge_7").alias("named")
    )
    domestic_locations = locations.join(name_matches, "cod_mun_rfb").filter(
        F.col("cod_mun_rfb") != ABROAD_CODE
    )
    affects_rows = (
        F.col("row_count").isNotNull()
        & F.coalesce(official_code("cd_mun"), "named").isNotNull()
    )
    return (
        decisions.select(*DECISION_SCHEMA.names)
        .withColumn("cod_mun_rfb", registry_code("cod_mun_rfb"))
        .join(targets, "cd_mun", "left")
        .join(domestic_locations, list(LOCATION_KEY), "left")
        .select(
            *DECISION_SCHEMA.names, "uf", "nm_mun", affects_rows.alias("reaches_rows")
        )
    )


def evaluate_decisions(
    decisions: DataFrame, locations: DataFrame, geography: Geography
) -> DataFrame:
    """Label each decision with its ``effect``: ``applied``, or the reason it was skipped.

    A decision is eligible if it is accepted, no row with its registry code has an official code yet, and at least
    one row would gain one. Codes are independent, so the earliest eligible decision for each code is applied.
    """
    code_status = enrich_geography(locations, geography.crosswalk).groupBy(
        "cod_mun_rfb"
    )
    code_status = code_status.agg(F.bool_or(_has_official_code()).alias("resolved"))
    skip_reason = (
        F.when(F.col("accepted").isNull(), "undecided")
        .when(~F.col("accepted"), "rejected")
        .when(F.col("uf").isNull(), "unknown_municipality")
        .when(F.col("resolved"), ALREADY_RESOLVED)
        .when(~F.col("reaches_rows"), "no_row_would_gain")
    )
    rank = F.row_number().over(
        Window.partitionBy("cod_mun_rfb", skip_reason).orderBy(
            "review_round", "decision_id"
        )
    )
    effect = F.coalesce(
        skip_reason, F.when(rank == 1, APPLIED).otherwise(ALREADY_RESOLVED)
    )
    joined = _with_target_municipalities(decisions, locations, geography).join(
        code_status, "cod_mun_rfb", "left"
    )
    return joined.select(*DECISION_SCHEMA.names, "uf", "nm_mun", effect.alias("effect"))


def _build_outcome_report(
    initial: DataFrame, remaining: DataFrame, applied: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    repaired = enrich_geography(
        initial.drop("causa").join(applied, list(LOCATION_KEY)), crosswalk
    )
    status = (
        F.when(_has_official_code(), "repaired")
        .when(is_abroad(), "abroad")
        .otherwise("open")
    )
    return repaired.unionByName(remaining, allowMissingColumns=True).select(
        *(
            *LOCATION_KEY,
            F.col("row_count").alias("affected_rows"),
            status.alias("fate"),
        ),
        *("codigo_ibge_7", "decision_id", "review_round", "causa"),
    )


def repair_geography(
    silver: DataFrame,
    geography: Geography,
    output: str,
    decisions: DataFrame | None = None,
) -> RepairResult:
    """Add accepted ``decisions`` to the exception list, one review round at a time, and write the results.

    Suggestions are never applied automatically, and existing official codes are preserved. Before each round, the
    unresolved locations are written with causes and suggestions to ``before_review_N.csv``. Rounds operate on counts
    per code and state, so ``silver`` is scanned once for the counts and once for ``gold``. The input exception list
    is not modified.
    """
    spark = silver.sparkSession
    locations = checkpoint(count_by_location(silver))
    decisions = empty_table(spark, DECISION_SCHEMA) if decisions is None else decisions
    initial, counts = _diagnose_unresolved(locations, geography.crosswalk)
    audit_trail, proposals = run_concurrently(
        spark,
        lambda: checkpoint(evaluate_decisions(decisions, locations, geography)),
        lambda: checkpoint(propose_matches(initial, geography.official)),
    )
    applied = audit_trail.filter(F.col("effect") == APPLIED)

    def with_suggestions(unresolved: DataFrame) -> DataFrame:
        suggestions = proposals.withColumn("causa", F.lit(NO_NAME_MATCH))
        return unresolved.join(suggestions, [*LOCATION_KEY, "causa"], "left")

    def apply_review(round_num: int) -> tuple[Geography, DataFrame, dict[str, int]]:
        added = applied.filter(F.col("review_round") <= round_num).select(
            "cod_mun_rfb", "uf", "cd_mun", "uf", "nm_mun"
        )
        updated = geography.with_exceptions(
            geography.exception_list.select(*EXCEPTION_SCHEMA.names).union(added)
        )
        return updated, *_diagnose_unresolved(locations, updated.crosswalk)

    current, unresolved, progress = geography, initial, []
    for (round_num,) in sorted(audit_trail.select("review_round").distinct().collect()):
        write_review = partial(
            write_csv,
            with_suggestions(unresolved),
            f"{output}/before_review_{round_num}.csv",
        )
        _, (current, unresolved, remaining) = run_concurrently(
            spark, write_review, partial(apply_review, round_num)
        )
        progress.append(
            (
                round_num,
                sum(counts.values()) - sum(remaining.values()),
                remaining["open_rows"],
                remaining["abroad_rows"],
            )
        )
        log.info(
            "review %d recovered %d rows; %d stay open and %d are abroad", *progress[-1]
        )
        counts = remaining

    tables = {
        # The exception list is maintained manually, so write it as a single file.
        "exceptions.csv": current.exception_list.coalesce(1),
        "outcome": _build_outcome_report(
            initial, unresolved, applied, current.crosswalk
        ),
        "open_problems.csv": with_suggestions(unresolved),
        "audit_trail": audit_trail,
        "progress": constant_table(
            spark, progress, StructType.fromDDL(PROGRESS_SCHEMA)
        ),
    }
    write_gold = partial(store_gold, silver, current.crosswalk, f"{output}/gold")
    reports, gold = run_concurrently(
        spark, partial(write_reports, tables, output), write_gold
    )
    return RepairResult(*reports.values(), gold)
