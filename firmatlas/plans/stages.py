"""Write individual pipeline stages and their reports from already extracted records."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from firmatlas.functions.measures import total
from firmatlas.operators.dedup import dedup_first
from firmatlas.operators.geography import enrich_geography, is_abroad, is_join_gap
from firmatlas.operators.publishing import (
    sample_first_companies,
    has_valid_site_key,
    filter_invalid_site_keys,
    key_by_site,
    project_published,
    silver_to_final,
)
from firmatlas.operators.quality import require_schema, row_violation_conditions
from firmatlas.schemas import text_schema
from firmatlas.sinks.tables import write_metrics, write_parquet, write_reports
from firmatlas.sources.tables import constant_table
from firmatlas.workspace import checkpoint, materialize, observed

log = logging.getLogger(__name__)


def store_gold(silver: DataFrame, crosswalk: DataFrame, path: str) -> DataFrame:
    """Enrich Silver and write Gold. Rows abroad need no official code, so they are counted separately from join gaps."""
    metrics = {
        "rows": F.count("*"),
        "abroad_rows": F.count_if(is_abroad()),
        "gap_rows": F.count_if(is_join_gap()),
    }
    gold, observation = observed(enrich_geography(silver, crosswalk), **metrics)
    stored = write_parquet(gold, path)
    write_metrics(silver.sparkSession, path, **observation.get)
    if observation.get["gap_rows"]:
        log.warning(
            "%(gap_rows)d of %(rows)d enriched rows are not abroad but have no official code",
            observation.get,
        )
    return stored


def write_final(gold: DataFrame, path: str) -> DataFrame:
    """Write each company's first Gold row in the published schema, with row counts before and after deduplication."""
    deduplicated = dedup_first(gold, count_as="records")
    deduplicated, observation = observed(
        deduplicated, rows_before=total("records"), rows_after=F.count("*")
    )
    stored = write_parquet(require_schema(project_published(deduplicated)), path)
    write_metrics(gold.sparkSession, path, **observation.get)
    return stored


def write_with_quarantine(
    final: DataFrame, months: Sequence[str], output: str
) -> dict[str, DataFrame]:
    """Write rows that pass the null and format checks to ``published`` and the rest to ``quarantine``.

    Rows are not repaired. Quarantined rows list their violations in ``broken_rules``, and ``rule_counts`` holds the
    number of failing rows per rule.
    """
    violations = row_violation_conditions(months)
    failed_rules = F.concat_ws(
        ",", *(F.when(cond, rule) for rule, cond in violations.items())
    )
    checked, observation = observed(
        require_schema(final),
        **{rule: F.count_if(cond) for rule, cond in violations.items()},
    )
    checked = materialize(checked.withColumn("broken_rules", failed_rules), "checked")
    count_schema = text_schema("rule", "row_count", row_count=LongType())
    tables = {
        "published": checked.filter("broken_rules = ''").drop("broken_rules"),
        "quarantine": checked.filter("broken_rules <> ''"),
        "rule_counts": constant_table(
            final.sparkSession, list(observation.get.items()), count_schema
        ),
    }
    if any(observation.get.values()):
        log.warning(
            "rows quarantined in %s, by broken rule: %s", output, observation.get
        )
    return write_reports(tables, output)


def write_sites(silver: DataFrame, crosswalk: DataFrame, output: str) -> DataFrame:
    """Write one published row per 14-digit CNPJ to ``sites``, and records without a valid CNPJ to ``invalid_keys``."""
    silver, observation = observed(silver, invalid=F.count_if(~has_valid_site_key()))
    silver = materialize(silver, "silver")
    sites = require_schema(silver_to_final(key_by_site(silver), crosswalk))
    stored = write_reports(
        {"sites": sites, "invalid_keys": filter_invalid_site_keys(silver)}, output
    )
    if observation.get["invalid"]:
        log.warning(
            "%d records have no valid site number; see %s/invalid_keys",
            observation.get["invalid"],
            output,
        )
    return stored["sites"]


def write_samples(final: DataFrame, output: str, n: int = 100) -> dict[str, DataFrame]:
    """Write the first ``n`` companies to ``sample.csv`` (a single file) and ``sample`` for manual inspection."""
    sample = checkpoint(sample_first_companies(final, n))
    return write_reports({"sample.csv": sample, "sample": sample}, output)
