"""Release jobs that build a validated company table and its reports from zipped dumps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import COMPANY_KEY_WIDTH, FULL_KEY_WIDTH
from firmatlas.functions.measures import total
from firmatlas.functions.months import list_months, split_month
from firmatlas.operators.dedup import (
    COMPANY_KEY,
    COMPANY_MONTH_KEY,
    dedup_first,
    funnel_from_counts,
)
from firmatlas.operators.geography import Geography, enrich_geography
from firmatlas.operators.publishing import (
    FULL_KEY_FIELDS,
    sample_first_companies,
    filter_invalid_site_keys,
    key_by_site,
    project_published,
)
from firmatlas.operators.quality import (
    CHECKLIST,
    check_monthly_acceptance,
    constraints_from_counts,
    count_join_gaps,
    count_violations,
    join_gaps_from_counts,
    require_schema,
)
from firmatlas.operators.run_report import (
    count_dedup_outcomes,
    summarize_exception_usage,
    run_report,
)
from firmatlas.operators.summaries import distributions, summary_by_city
from firmatlas.plans.ingest import IngestResult, ingest_archives
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.schemas import ARCHIVE_ORIGIN, SILVER_COLUMNS
from firmatlas.sinks.tables import (
    WriteResult,
    write_months,
    write_parquet,
    write_reports,
    write_with_fallback,
)
from firmatlas.sources.archives import REGISTRY_DUMP, discover_archives
from firmatlas.sources.files import Tree
from firmatlas.sources.zip_members import DumpFormat
from firmatlas.workspace import checkpoint, materialize, observed, run_concurrently

log = logging.getLogger(__name__)

COMPANIES, RUN_REPORT = "companies", "run_report"


@dataclass(frozen=True)
class Release:
    """Build releases from the dumps under ``raw_root``.

    Each company is deduplicated to its first selected record, ordered by month and then by position in the dumps.
    With ``per_site``, every branch is published separately, keyed by its 14-digit CNPJ.

    Each job writes its table to ``companies`` in the output folder, alongside ``skipped``,
    ``stage_counts``, ``constraints`` and ``join_gaps``. Rerunning a job overwrites its outputs.
    """

    spark: SparkSession
    raw_root: Tree
    geography: Geography
    rules: Rules = DEFAULT_RULES
    dump: DumpFormat = REGISTRY_DUMP
    per_site: bool = False

    def annual(self, year: int, output: str) -> DataFrame:
        """Publish one row per company for a year, with a summary by city and a 100-row sample as Parquet.

        ``run_report`` and ``exceptions`` give the record and published row counts for each stage and exception.
        """
        ingested = self._ingest(year)
        crosswalk = self.geography.crosswalk
        deduped = materialize(self._survivors(ingested), "survivors")
        rows, gold_obs = self._published(deduped)
        outcomes = count_dedup_outcomes(self._keyed(ingested), deduped)
        publish = partial(write_parquet, rows, f"{output}/{COMPANIES}")
        companies, outcomes = run_concurrently(
            self.spark, publish, partial(checkpoint, outcomes)
        )
        usage = summarize_exception_usage(
            outcomes, self.geography.exception_list, crosswalk
        )
        counts = ingested.stage_counts
        extra_reports = {
            "summary_by_city": summary_by_city(companies),
            "sample": sample_first_companies(companies),
            "exceptions": usage,
            RUN_REPORT: run_report(
                outcomes, usage, crosswalk, counts["bronze"], counts["silver"]
            ),
        }
        self._report(
            companies,
            ingested,
            gold_obs,
            list_months(year),
            lambda: extra_reports,
            output,
        )
        return companies

    def monthly(self, month: str, output: str) -> DataFrame:
        """Publish one row per company for a ``YYYY-MM`` month, with distributions and a 100-row sample as CSV."""
        ingested = self._ingest(*split_month(month))
        rows, gold_obs = self._published(self._survivors(ingested))
        companies = write_parquet(rows, f"{output}/{COMPANIES}")

        def build_extra_reports() -> dict[str, DataFrame]:
            summaries = {
                f"summary_{name}": table
                for name, table in distributions(companies).items()
            }
            return {**summaries, "sample.csv": sample_first_companies(companies)}

        self._report(
            companies, ingested, gold_obs, [month], build_extra_reports, output
        )
        return companies

    def partitioned(
        self, year: int, output: str, month: int | None = None
    ) -> DataFrame:
        """Publish one row per company and month to ``ano=/mes=`` partitions, and return the full table.

        Only the given year, or one month of it, is read. A month with no records keeps its existing partition,
        since its dumps may simply have been moved, unless it was explicitly requested with ``month``.
        """
        ingested = self._ingest(year, month)
        months = list_months(year, month)
        rows, gold_obs = self._published(self._survivors(ingested, COMPANY_MONTH_KEY))
        # Materialize first: with the shuffle into month partitions, a retried task could double-count Gold rows.
        rows = materialize(rows, "company_months")
        full_table = write_months(
            rows, f"{output}/{COMPANIES}", months=() if month is None else months
        )
        rebuilt = full_table.filter(
            F.format_string("%04d-%02d", "ano", "mes").isin(months)
        )
        self._report(
            rebuilt,
            ingested,
            gold_obs,
            months,
            dict,
            output,
            unique_within=["mes_competencia"],
        )
        return full_table

    def acceptance(
        self, month: str, primary: str, fallback: str, **options: bool
    ) -> tuple[WriteResult, DataFrame]:
        """Write a month without deduplication, valid or not, and return the write result and acceptance report.

        ``options`` are passed to :func:`firmatlas.operators.quality.check_monthly_acceptance`.
        """
        gold = enrich_geography(
            self._keyed(self._ingest(*split_month(month))), self.geography.crosswalk
        )
        write_result = write_with_fallback(
            require_schema(project_published(gold)), primary, fallback
        )
        log.info(
            "wrote %s to the %s destination, %s",
            month,
            write_result.destination,
            write_result.path,
        )
        return write_result, check_monthly_acceptance(
            write_result.table, month, self.rules, **options
        )

    def _ingest(self, year: int, month: int | None = None) -> IngestResult:
        archives = discover_archives(self.spark, self.raw_root, year, month)
        ingest = partial(
            ingest_archives,
            archives,
            self.rules,
            self.dump,
            FULL_KEY_FIELDS if self.per_site else (),
        )
        ingested, _ = run_concurrently(
            self.spark, ingest, lambda: self.geography.crosswalk
        )
        return ingested

    def _keyed(self, ingested: IngestResult) -> DataFrame:
        return key_by_site(ingested.silver) if self.per_site else ingested.silver

    def _survivors(
        self, ingested: IngestResult, keys: Sequence[str] = COMPANY_KEY
    ) -> DataFrame:
        """Deduplicate to the first record per key, with the key's original row count in ``records``."""
        silver = self._keyed(ingested).select(*SILVER_COLUMNS, *ARCHIVE_ORIGIN)
        return dedup_first(silver, keys, ARCHIVE_ORIGIN, count_as="records")

    def _published(self, deduped: DataFrame) -> tuple[DataFrame, Observation]:
        """Return the rows to publish and an observation of the Gold record count, available once they are written."""
        enriched, gold_obs = observed(
            enrich_geography(deduped, self.geography.crosswalk), gold=total("records")
        )
        return require_schema(project_published(enriched)), gold_obs

    def _report(
        self,
        companies: DataFrame,
        ingested: IngestResult,
        gold_obs: Observation,
        months: Sequence[str],
        build_extra_reports: Callable[[], dict[str, DataFrame]],
        output: str,
        unique_within: Sequence[str] = (),
    ) -> None:
        key_width = FULL_KEY_WIDTH if self.per_site else COMPANY_KEY_WIDTH
        rejects = {"skipped": ingested.skipped}
        if self.per_site:
            rejects["invalid_keys"] = filter_invalid_site_keys(ingested.silver)

        def check_quality() -> None:
            counts = companies.agg(
                *count_violations(months, self.rules, key_width, unique_within),
                *count_join_gaps(),
            )
            _write_quality_reports(
                {**ingested.stage_counts, **gold_obs.get},
                counts.first().asDict(),
                self.spark,
                output,
            )

        run_concurrently(
            self.spark,
            check_quality,
            lambda: write_reports({**rejects, **build_extra_reports()}, output),
        )


def _write_quality_reports(
    stages: dict[str, int], counts: dict[str, int], spark: SparkSession, output: str
) -> None:
    """Write three quality reports from one aggregate of the published table, and warn about violations and gaps."""

    def to_single_row_df(metrics: dict[str, int]) -> DataFrame:
        return spark.range(0, 1, 1, 1).selectExpr(
            *(f"{count}L AS {name}" for name, count in metrics.items())
        )

    reports = {
        "stage_counts": funnel_from_counts(
            to_single_row_df({**stages, "final": counts["total_rows"]})
        ),
        "constraints": constraints_from_counts(to_single_row_df(counts)),
        "join_gaps": join_gaps_from_counts(to_single_row_df(counts)),
    }
    write_reports(reports, output)
    findings = {f"violations of {rule}": counts[rule] for rule in CHECKLIST}
    findings["rows that are not abroad but have no official code"] = counts["gap_rows"]
    for finding, count in findings.items():
        if count:
            log.warning("%s: %d (see the reports in %s)", finding, count, output)
