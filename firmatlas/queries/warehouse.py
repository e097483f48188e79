"""Access to the source tables in a data folder and the pipeline stages shared by most queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import schemas
from firmatlas.functions.months import path_matches_period
from firmatlas.operators.cleaning import clean_records
from firmatlas.operators.geography import Geography, count_by_location, enrich_geography
from firmatlas.operators.publishing import silver_to_final
from firmatlas.operators.selection import select_silver
from firmatlas.sources.files import restore_files
from firmatlas.sources.tables import read_parquet, read_records
from firmatlas.storage import exists
from firmatlas.workspace import scratch_folder

# Reference years of the current dumps and the prior export.
YEAR = 2025
PRIOR_YEAR = 2024

TABLE_SCHEMAS = {
    "establishments": schemas.RECORD_SCHEMA,
    "raw_files": schemas.FILE_TABLE_SCHEMA,
    "bulk_files": schemas.FILE_TABLE_SCHEMA,
    "audit_files": schemas.FILE_TABLE_SCHEMA,
    "municipalities": schemas.MUNICIPALITY_SCHEMA,
    "official_areas": schemas.OFFICIAL_SCHEMA,
    "geo_exceptions": schemas.EXCEPTION_SCHEMA,
    "geo_decisions": schemas.DECISION_SCHEMA,
    "prior_export": schemas.EXPORT_SCHEMA,
}


@dataclass(frozen=True)
class Warehouse:
    """A data folder that stores each table as ``<name>.parquet``.

    Pipeline stages read the site key, the selection fields and any requested ``extra_fields`` from the registry.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        schema = TABLE_SCHEMAS[name]
        return read_parquet(self.spark, self.path(name), schema).selectExpr(
            *schema.names
        )

    def optional_table(self, name: str) -> DataFrame | None:
        """Read a table, or return ``None`` if it does not exist."""
        return self.table(name) if exists(self.spark, self.path(name)) else None

    def restore(
        self, name: str, year: int | None = None, month: int | None = None
    ) -> str:
        """Extract a file table to a scratch folder, optionally filtered by year or month, and return the root path."""
        files_df = self.table(name).filter(
            path_matches_period("file_path", year, month)
        )
        return restore_files(files_df, scratch_folder(self.spark, name))

    @cached_property
    def geography(self) -> Geography:
        """The geographic reference tables. The exceptions table is optional."""
        exceptions_df = self.optional_table("geo_exceptions")
        return Geography(
            self.table("municipalities"), self.table("official_areas"), exceptions_df
        )

    @property
    def crosswalk(self) -> DataFrame:
        """The mapping from registry municipality code and state to official code."""
        return self.geography.crosswalk

    def records(self, *extra_fields: str) -> DataFrame:
        """Read the raw Bronze records, including the month if the table is partitioned by month."""
        selected_fields = {*schemas.SITE_KEY, *schemas.SELECTION_FIELDS, *extra_fields}
        unused_fields = (
            name for name in schemas.REGISTRY_FIELDS if name not in selected_fields
        )
        return read_records(self.spark, self.path("establishments")).drop(
            *unused_fields
        )

    def clean(self, *extra_fields: str) -> DataFrame:
        """Return the cleaned records with their reference month."""
        return clean_records(self.records(*extra_fields))

    def silver(self, *extra_fields: str) -> DataFrame:
        """Return the active records that have a logistics activity code."""
        return select_silver(self.clean(*extra_fields))

    def places(self) -> DataFrame:
        """Count Silver records by municipality code and state."""
        return count_by_location(self.silver())

    def gold(self, *extra_fields: str) -> DataFrame:
        """Return Silver records enriched with municipality name, official code and area."""
        return enrich_geography(self.silver(*extra_fields), self.crosswalk)

    def final(self) -> DataFrame:
        """Return the first Gold row for each company, projected to the published columns."""
        return silver_to_final(self.silver(), self.crosswalk)


def union_with_label(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same columns, prepending ``label_column`` with each row's source table name."""
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias(label_column), "*")
            for name, df in tables.items()
        ),
    )
