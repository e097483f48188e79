"""Standardise Bronze records: remove unwanted characters, normalise keys and add the snapshot month."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from firmatlas.functions.codes import REGISTRY_CODE_WIDTH
from firmatlas.functions.months import month_from_path
from firmatlas.functions.text import clean_value, fold_name, zero_fill
from firmatlas.schemas import REGISTRY_FIELDS
from firmatlas.sources.tables import empty_table


def project_layout(df: DataFrame, layout: Mapping[str, int]) -> DataFrame:
    """Select and name the columns of a headerless table by their zero-based positions."""
    if out_of_range := sorted(
        name for name, position in layout.items() if not 0 <= position < len(df.columns)
    ):
        raise ValueError(
            f"a table of {len(df.columns)} columns has no place for {out_of_range}"
        )
    return df.select(
        [df[position].cast("string").alias(name) for name, position in layout.items()]
    )


def union_batches(
    spark: SparkSession, batches: Iterable[DataFrame], schema: StructType
) -> DataFrame:
    """Cast each batch to ``schema`` and union the results, keeping duplicate rows."""
    conformed = [
        batch.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
        for batch in batches
    ]
    return (
        reduce(DataFrame.unionByName, conformed)
        if conformed
        else empty_table(spark, schema)
    )


def clean_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove quotes and trim whitespace in the given columns (all string columns by default)."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    return df.withColumns({name: clean_value(name) for name in columns})


def normalize_keys(df: DataFrame) -> DataFrame:
    """Uppercase the state and zero-pad the municipality code, if those columns are present."""
    key_exprs = {
        "uf": F.upper("uf"),
        "cod_mun_rfb": zero_fill("cod_mun_rfb", REGISTRY_CODE_WIDTH),
    }
    return df.withColumns(
        {name: expr for name, expr in key_exprs.items() if name in df.columns}
    )


def normalize_names(df: DataFrame, column: str) -> DataFrame:
    """Uppercase a name column and strip its accents."""
    return df.withColumn(column, fold_name(column))


def add_period_from_path(df: DataFrame, path_column: str) -> DataFrame:
    """Derive the snapshot month, ``mes_competencia``, from the source path unless the column already exists."""
    return (
        df
        if "mes_competencia" in df.columns
        else df.withColumn("mes_competencia", month_from_path(path_column))
    )


def count_by_month(records: DataFrame, path_column: str = "source_path") -> DataFrame:
    """Return the raw ``row_count`` per month. Pre-aggregating by path avoids parsing the month for every row."""
    group_key = (
        "mes_competencia" if "mes_competencia" in records.columns else path_column
    )
    counts = add_period_from_path(
        records.groupBy(group_key).agg(F.count("*").alias("row_count")), path_column
    )
    return counts.groupBy("mes_competencia").agg(F.sum("row_count").alias("row_count"))


def clean_records(
    records: DataFrame,
    path_column: str = "source_path",
    already_clean: Sequence[str] = (),
) -> DataFrame:
    """Clean any registry fields present and add the snapshot month. Other columns are unchanged."""
    fields = [
        name
        for name in records.columns
        if name in REGISTRY_FIELDS and name not in already_clean
    ]
    return add_period_from_path(
        normalize_keys(clean_text(records, fields)), path_column
    )
