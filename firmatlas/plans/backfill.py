"""Resumable backfill that processes one month at a time to limit the work lost on interruption."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from firmatlas import storage
from firmatlas.functions.measures import total
from firmatlas.operators.cleaning import clean_records, count_by_month
from firmatlas.operators.dedup import LOAD_ORDER, dedup_first
from firmatlas.operators.geography import enrich_geography
from firmatlas.operators.publishing import KEY, project_published
from firmatlas.operators.quality import require_schema
from firmatlas.operators.selection import select_silver
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.schemas import PUBLISHED_SCHEMA, SILVER_COLUMNS, text_schema
from firmatlas.sinks.tables import write_parquet
from firmatlas.sources.tables import empty_table, read_parquet
from firmatlas.workspace import observed, scratch_folder

log = logging.getLogger(__name__)

MONTH_COLUMN = "mes_competencia"
LEDGER_SCHEMA = text_schema(
    *(MONTH_COLUMN, "run_no", "bronze_rows", "silver_rows", "month_rows"),
    run_no=IntegerType(),
    bronze_rows=LongType(),
    silver_rows=LongType(),
    month_rows=LongType(),
)


@dataclass(frozen=True)
class Backfill:
    """A backfill stored under ``folder`` as ``months/YYYY-MM``, ``completed/YYYY-MM.json`` and ``merged``.

    A month is complete once its ledger entry exists, and the entry is written after its table. Output
    without an entry comes from an interrupted run and is never read.
    """

    spark: SparkSession
    folder: str

    def month_path(self, month: str) -> str:
        """Return the path of a month's table."""
        return f"{self.folder}/months/{month}"

    def completed_months(self) -> list[str]:
        """Return the completed months, oldest first."""
        entries = storage.list_children(self.spark, f"{self.folder}/completed")
        return [
            name.removesuffix(".json") for name in entries if name.endswith(".json")
        ]

    def ledger(self) -> DataFrame:
        """Return one row per completed month, with its run number and row counts."""
        if not self.completed_months():
            return empty_table(self.spark, LEDGER_SCHEMA)
        return self.spark.read.json(f"{self.folder}/completed", LEDGER_SCHEMA)

    def run(
        self,
        records: DataFrame,
        crosswalk: DataFrame,
        rules: Rules = DEFAULT_RULES,
        until: str | None = None,
    ) -> list[str]:
        """Process pending months, oldest first, optionally through ``until``, and return those still pending.

        If the raw records are partitioned by month, completed months are not scanned.
        """
        month_col = F.col(MONTH_COLUMN)
        completed = self.completed_months()
        partitioned = MONTH_COLUMN in records.columns
        month_counts = count_by_month(
            records.filter(~month_col.isin(completed)) if partitioned else records
        )
        bronze_rows = {
            month: count
            for month, count in month_counts.collect()
            if month and month not in completed
        }
        target_months = sorted(
            month for month in bronze_rows if until is None or month <= until
        )
        if target_months:
            run_no = (self.ledger().agg(F.max("run_no")).first()[0] or 0) + 1
            silver = select_silver(clean_records(records), rules).select(
                *LOAD_ORDER, *SILVER_COLUMNS
            )
            silver = (
                silver
                if partitioned
                else self._split_by_month(silver.filter(month_col.isin(target_months)))
            )
            for month in target_months:
                counts = self._write_month(
                    silver.filter(month_col == month), crosswalk, month
                )
                entry = {
                    MONTH_COLUMN: month,
                    "run_no": run_no,
                    "bronze_rows": bronze_rows[month],
                    **counts,
                }
                storage.create_text_file(
                    self.spark,
                    f"{self.folder}/completed/{month}.json",
                    json.dumps(entry),
                )
                log.info("completed %s", entry)
        return sorted(bronze_rows.keys() - target_months)

    def merge(self) -> DataFrame:
        """Merge the completed months into one table, keeping each company's row from its earliest month."""
        paths = [self.month_path(month) for month in self.completed_months()]
        monthly_rows = self.spark.read.schema(PUBLISHED_SCHEMA).parquet(*paths)
        return write_parquet(
            dedup_first(monthly_rows, [KEY], order=()), f"{self.folder}/merged"
        )

    def summary(self) -> DataFrame:
        """Return the ledger with the number of rows each month contributes to the merged table."""
        merged = read_parquet(self.spark, f"{self.folder}/merged", PUBLISHED_SCHEMA)
        merged_counts = merged.groupBy(MONTH_COLUMN).agg(
            F.count("*").alias("merged_rows")
        )
        return (
            self.ledger()
            .join(merged_counts, MONTH_COLUMN, "left")
            .fillna({"merged_rows": 0})
        )

    def _split_by_month(self, silver: DataFrame) -> DataFrame:
        """Stage Silver partitioned by month, so unpartitioned input is scanned once per run, not once per month."""
        path = scratch_folder(self.spark, "silver_months")
        silver.write.partitionBy(MONTH_COLUMN).parquet(path)
        return read_parquet(self.spark, path, silver.schema)

    def _write_month(
        self, silver: DataFrame, crosswalk: DataFrame, month: str
    ) -> dict[str, int]:
        deduped = enrich_geography(dedup_first(silver, count_as="records"), crosswalk)
        deduped, observation = observed(
            deduped, silver_rows=total("records"), month_rows=F.count("*")
        )
        write_parquet(
            require_schema(project_published(deduped)), self.month_path(month)
        )
        return observation.get
