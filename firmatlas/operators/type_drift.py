"""Detect the type drift that per-file schema inference would cause in the dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from firmatlas.functions.measures import total
from firmatlas.schemas import REGISTRY_FIELDS, text_schema
from firmatlas.sources.tables import constant_table


def detect_type_drift(
    records: DataFrame, fields: Sequence[str] = REGISTRY_FIELDS
) -> DataFrame:
    """Count the archive members in which each field is all null, all digits, or text.

    ``conflict`` flags fields whose inferred type would differ between files, making them incompatible.
    ``zeros_at_risk`` counts the values that would lose a leading zero if parsed as numbers.
    """

    def profile(value: Column) -> Column:
        leading_zero_count = F.count_if(value.startswith("0") & (value != "0"))
        return F.struct(
            F.bool_and(value.rlike(r"\A[0-9]+\z")).alias("numeric"),
            leading_zero_count.alias("zeros"),
        )

    profiles = records.groupBy("file_path", "member_no").agg(
        F.array(*map(profile, map(F.col, fields))).alias("all")
    )
    field_profiles = profiles.select(
        F.posexplode("all").alias("position", "field")
    ).select("position", "field.*")
    is_numeric = F.col("numeric")
    counts = field_profiles.groupBy("position").agg(
        F.count_if(is_numeric.isNull()).alias("null_members"),
        F.count_if(is_numeric).alias("integer_members"),
        F.count_if(~is_numeric).alias("text_members"),
        (F.bool_or(is_numeric) & ~F.bool_and(is_numeric)).alias("conflict"),
        total("zeros", where=is_numeric).alias("zeros_at_risk"),
    )
    schema = text_schema("position", "field_name", position=IntegerType())
    all_fields = constant_table(records.sparkSession, list(enumerate(fields)), schema)
    return all_fields.join(counts, "position", "left").fillna(0).fillna(False)
