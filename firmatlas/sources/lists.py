"""Read geographic reference data: registry and official municipalities, exceptions and review decisions."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmatlas import storage
from firmatlas.operators.cleaning import project_layout
from firmatlas.schemas import (
    DECISION_SCHEMA,
    EXCEPTION_SCHEMA,
    MUNICIPALITY_SCHEMA,
    OFFICIAL_SCHEMA,
    text_schema,
)
from firmatlas.sources.tables import empty_table, read_csv

log = logging.getLogger(__name__)

# CSV options and column positions for the registry's municipality file.
MUNICIPALITY_CSV = {"sep": ";", "encoding": "ISO-8859-1", "header": False}
MUNICIPALITY_LAYOUT = {"cod_mun_rfb": 0, "nome_mun_rfb": 1}


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read columns by name, ignoring order and case, and cast them to the schema's types."""
    df = spark.read.parquet(path) if _is_parquet(path) else read_csv(spark, path)
    return df.select(
        [
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def read_municipalities(
    spark: SparkSession, path: str, layout: Mapping[str, int] = MUNICIPALITY_LAYOUT
) -> DataFrame:
    """Read registry municipality codes and names from Parquet, or from a headerless Latin-1 CSV using ``layout``."""
    if _is_parquet(path):
        return _read_by_name(spark, path, MUNICIPALITY_SCHEMA)
    positional_schema = text_schema(
        *(f"field_{position}" for position in range(max(layout.values()) + 1))
    )
    return project_layout(
        read_csv(spark, path, positional_schema, **MUNICIPALITY_CSV), layout
    )


def read_official_geography(spark: SparkSession, path: str) -> DataFrame:
    """Read the official municipality table from Parquet or a UTF-8 CSV export with a header."""
    return _read_by_name(spark, path, OFFICIAL_SCHEMA)


def read_exceptions(spark: SparkSession, path: str | None) -> DataFrame:
    """Read manual exceptions from Parquet or CSV with a header. Return an empty typed DataFrame if there is no file."""
    if path is None:
        return empty_table(spark, EXCEPTION_SCHEMA)
    if not storage.exists(spark, path):
        log.warning("no exception list at %s; matching by name only", path)
        return empty_table(spark, EXCEPTION_SCHEMA)
    return _read_by_name(spark, path, EXCEPTION_SCHEMA)


def read_decisions(spark: SparkSession, path: str) -> DataFrame:
    """Read manual review decisions on registry-to-official municipality matches from Parquet or CSV with a header."""
    decisions = _read_by_name(spark, path, DECISION_SCHEMA)
    if not decisions.filter("decision_id IS NULL OR review_round IS NULL").isEmpty():
        raise ValueError(
            f"every decision in {path} needs a decision_id and a review_round"
        )
    return decisions
