"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmatlas.operators.cleaning import clean_records
from firmatlas.operators.geography import Geography
from firmatlas.schemas import (
    EXCEPTION_SCHEMA,
    MUNICIPALITY_SCHEMA,
    OFFICIAL_SCHEMA,
    RECORD_SCHEMA,
)
from firmatlas.sources.tables import constant_table

# A synthetic record that passes the business filter and resolves in small_geography.
DEFAULT_RECORD = {
    "cnpj_basico": "00000001",
    "cnpj_ordem": "0001",
    "cnpj_dv": "91",
    "situacao_cadastral": "02",
    "cnae_principal": "5211701",
    "cnae_secundario": None,
    "uf": "SP",
    "cod_mun_rfb": "0001",
}


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    return constant_table(
        spark,
        list(rows),
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
    )


def make_record(
    month: str | None = "2025-01", loaded: str | None = None, **fields: object
) -> dict:
    """Build a raw record for the given month's dump. ``loaded_at`` defaults to the 15th of that month."""
    loaded_at = datetime.fromisoformat(loaded or f"{month or '2025-01'}-15").replace(
        tzinfo=timezone.utc
    )
    return {
        "source_path": f"dumps/{month or 'undated'}/a.zip",
        "loaded_at": loaded_at,
        **DEFAULT_RECORD,
        **fields,
    }


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a raw-record DataFrame with only the columns used. ``record_id`` defaults to the 1-based row number."""
    rows = [
        {"record_id": row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]
    schema = StructType(
        [field for field in RECORD_SCHEMA if any(field.name in row for row in rows)]
    )
    return table(
        spark, schema, ([row.get(name) for name in schema.names] for row in rows)
    )


def make_cleaned_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean_records(records(spark, *rows))


def geography(
    spark: SparkSession,
    municipalities: list,
    official_areas: list,
    exceptions: list | None = None,
) -> Geography:
    return Geography(
        table(spark, MUNICIPALITY_SCHEMA, municipalities),
        table(spark, OFFICIAL_SCHEMA, official_areas),
        None if exceptions is None else table(spark, EXCEPTION_SCHEMA, exceptions),
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared to 12 significant digits."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:5]}\nmissing: {list(expected_counts - actual_counts)[:5]}"
