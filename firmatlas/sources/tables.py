"""Readers for stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructType

from firmatlas import storage
from firmatlas.schemas import RECORD_SCHEMA, text_schema

# Each load of a Bronze table is a numbered partition with this prefix, subpartitioned by month.
DELIVERY_FOLDER = "delivery="

# Standard CSV: embedded quotes are doubled, and whitespace around values is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def constant_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. An explicit schema avoids a schema inference job."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records. Tables partitioned by month also expose ``mes_competencia`` for partition pruning."""
    is_partitioned = storage.exists(spark, f"{path}/{DELIVERY_FOLDER}1")
    schema = (
        StructType(list(RECORD_SCHEMA)).add("mes_competencia", "string")
        if is_partitioned
        else RECORD_SCHEMA
    )
    return read_parquet(spark, path, schema).selectExpr(*schema.names)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: object
) -> DataFrame:
    """Read CSV files, allowing multiline quoted fields. Without a schema, all columns are strings."""
    return spark.read.options(**{**CSV_DIALECT, "multiLine": True, **options}).csv(
        path, schema=schema
    )


def read_month_tree(
    spark: SparkSession,
    root: str,
    schema: StructType,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Read a table partitioned by ``ano=/mes=``, pruning partitions by year or month if given."""
    partitioned_schema = (
        StructType(list(schema)).add("ano", IntegerType()).add("mes", IntegerType())
    )
    df = read_parquet(spark, root, partitioned_schema)
    if year is not None:
        df = df.where(F.col("ano") == year)
    if month is not None:
        df = df.where(F.col("mes") == month)
    return df


def describe_table(spark: SparkSession, candidates: Mapping[str, str]) -> DataFrame:
    """List the columns, numbered from 1, of the first existing Parquet table in ``{dataset: path}``."""
    schema = text_schema(
        "dataset", "position", "column_name", "data_type", position=IntegerType()
    )
    for dataset, path in candidates.items():
        if storage.exists(spark, path):
            columns = enumerate(read_parquet(spark, path).dtypes, start=1)
            return constant_table(
                spark,
                [(dataset, position, *column) for position, column in columns],
                schema,
            )
    return empty_table(spark, schema)
