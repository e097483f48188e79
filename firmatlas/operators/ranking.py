"""Ranking and top-k selection that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.text import as_column
from firmatlas.operators.skew import salt
from firmatlas.workspace import checkpoint

Order = Sequence[Column | str]

NUM_SALT_BUCKETS = 1024


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    count_column: str | None,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    count_exprs = [F.count("*").alias(count_column)] if count_column else []
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns)).alias("_row"), *count_exprs
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduplicated.select(*columns, *([count_column] if count_column else []))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, count_column: str | None = None
) -> DataFrame:
    """Return the first row per key in sort order, with nulls last.

    Implemented as an aggregation, so each task shuffles only one row per key regardless of group size.
    ``count_column`` names an optional extra column with each key's input row count.
    """
    sort_key = F.struct(
        *(
            expr
            for column in map(as_column, order_by)
            for expr in (column.isNull(), column)
        )
    )
    return _deduplicate_by_key(
        df, keys, lambda row: F.min_by(row, sort_key), count_column
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, count_column: str | None = None
) -> DataFrame:
    """Return the last row per key in sort order, with nulls first. See :func:`first_per_key`."""
    return _deduplicate_by_key(
        df, keys, lambda row: F.max_by(row, F.struct(*order_by)), count_column
    )


def _nulls_last(order_by: Order) -> list[Column]:
    return [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]


def with_row_number(summary: DataFrame, order_by: Order) -> DataFrame:
    """Add a 1-based ``position`` to a small DataFrame. Column names in ``order_by`` sort ascending, nulls last."""
    return summary.withColumn(
        "position", F.row_number().over(Window.orderBy(*_nulls_last(order_by)))
    )


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with ``position`` first. Scales to any input size, as each task keeps only ``k``."""
    return with_row_number(
        df.orderBy(*_nulls_last(order_by)).limit(k), order_by
    ).select("position", *df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark limits each task to ``k`` rows per group before
    the shuffle. For larger ``k``, a preliminary top-k over salted buckets has the same effect.
    """

    def select_top_k(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*_nulls_last(order_by))
        )
        return input_df.withColumn("position", position).filter(F.col("position") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_k(df, *keys, salt(*df.columns, parts=NUM_SALT_BUCKETS)).drop(
            "position"
        )
    return select_top_k(df, *keys)


def with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[str], value: Column | str, output_column: str
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows. Only partition subtotals are shuffled to a single task."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    subtotals = partitioned.groupBy("_range").agg(F.sum(value).alias("_subtotal"))
    offsets = subtotals.select(
        "_range",
        F.sum("_subtotal").over(preceding_window.orderBy("_range")).alias("_start"),
    )
    local_sums = partitioned.withColumn(
        output_column,
        F.sum(value).over(preceding_window.partitionBy("_range").orderBy(*order_by)),
    )
    cumsum = F.coalesce("_start", F.lit(0)) + F.coalesce(output_column, F.lit(0))
    return local_sums.join(offsets, "_range").select(
        *df.columns, cumsum.alias(output_column)
    )


def head_tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows by key, with each ``side`` (head or tail) numbered in key order."""
    sort_orders = {"head": F.asc_nulls_last(key), "tail": F.desc_nulls_first(key)}
    head, tail = (
        with_row_number(df.orderBy(order).limit(n), [key]).select(
            F.lit(side).alias("side"), "position", *df.columns
        )
        for side, order in sort_orders.items()
    )
    return head.unionByName(tail)


def stratified_sample(
    df: DataFrame, stratum: str, key: str, size: int = 20, seed: str = "audit:"
) -> DataFrame:
    """Deterministically sample up to ``size`` rows per stratum, taking the lowest SHA-256 hashes of the seeded key.

    ``weight`` is the number of input rows that each sampled row represents.
    """
    sample = top_per_group(
        df, [stratum], [F.sha2(F.concat(F.lit(seed), key), 256)], size
    )
    stratum_counts = df.groupBy(F.col(stratum).alias("_stratum")).agg(
        F.count("*").alias("_rows")
    )
    weight = F.col("_rows") / F.least("_rows", F.lit(size))
    return sample.join(
        stratum_counts, F.col(stratum).eqNullSafe(F.col("_stratum"))
    ).select(*df.columns, weight.alias("weight"))
