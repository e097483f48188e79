"""Incremental, exactly-once ingestion of dump archives from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from firmatlas import storage
from firmatlas.operators.cleaning import clean_records
from firmatlas.operators.selection import select_silver
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.schemas import (
    ARCHIVE_ORIGIN,
    SELECTION_FIELDS,
    SILVER_COLUMNS,
    text_schema,
)
from firmatlas.sinks.versioned import VersionedTable
from firmatlas.sources.archives import (
    REGISTRY_DUMP,
    REPORT_COLUMNS,
    ArchiveScan,
    discover_archives,
)
from firmatlas.sources.files import LISTING_SCHEMA, Tree
from firmatlas.sources.tables import read_parquet
from firmatlas.sources.zip_members import DumpFormat
from firmatlas.streaming.job import StreamJob

SILVER_SCHEMA = text_schema(
    *ARCHIVE_ORIGIN, *SILVER_COLUMNS, member_no=IntegerType(), record_no=LongType()
)
SKIPPED_SCHEMA = text_schema(
    *REPORT_COLUMNS, member_no=IntegerType(), field_count=IntegerType()
)


class ArchiveIngest:
    """Appends selected records from new archives to ``silver`` and logs skipped inputs in ``skipped``.

    Spark's file source ignores empty files and names starting with ``_`` or ``.``, but these must be
    accounted for. New archives are therefore listed in the ``arrivals`` manifest, which serves as the
    streaming source. An archive must get its ``.zip`` name only once it is fully written.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: Tree,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        dump: DumpFormat = REGISTRY_DUMP,
    ) -> None:
        self._spark = spark
        self._landing = landing
        self._folder = folder
        self._rules = rules
        self._dump = dump
        self._arrivals = f"{folder}/arrivals"
        self.silver = VersionedTable(spark, f"{folder}/silver", SILVER_SCHEMA)
        self.skipped = VersionedTable(spark, f"{folder}/skipped", SKIPPED_SCHEMA)

    def catch_up(self) -> None:
        """Ingest the archives that have landed since the last call. Progress persists across restarts."""
        self._announce()
        manifest_stream = self._spark.readStream.schema(LISTING_SCHEMA).parquet(
            self._arrivals
        )
        StreamJob(
            manifest_stream, self._ingest, self.silver.read, self._folder
        ).catch_up()

    def _announce(self) -> None:
        archives = discover_archives(self._spark, self._landing)
        if storage.exists(self._spark, self._arrivals):
            archives = archives.join(
                read_parquet(self._spark, self._arrivals, LISTING_SCHEMA),
                "file_path",
                "left_anti",
            )
        manifest_entries = archives.select(*LISTING_SCHEMA.names).hint(
            "rebalance", F.col("file_path")
        )
        manifest_entries.write.mode("append").parquet(self._arrivals)

    def _ingest(self, archives: DataFrame, batch_id: int) -> None:
        scan = ArchiveScan(archives, self._dump)
        cleaned_df = clean_records(scan.records(SELECTION_FIELDS), "file_path")
        self.silver.merge(select_silver(cleaned_df, self._rules), batch_id)
        self.skipped.merge(scan.skipped(), batch_id)
