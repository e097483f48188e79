"""Join rows to their group aggregates, salting hot keys to mitigate data skew."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.workspace import broadcast_if_small, materialize, observed

HOT_KEY_SETTING = "spark.firmatlas.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000


def salt(*columns: Column | str, parts: Column | int) -> Column:
    """Hash the columns into one of ``parts`` salt buckets. Deterministic, so task retries assign the same bucket."""
    return F.pmod(F.xxhash64(*columns), F.lit(parts))


@dataclass(frozen=True)
class GroupAggregates:
    """Materialized aggregates with one row per ``key``, plus any hot keys too large for a single task."""

    key: str
    table: DataFrame
    count: int
    hot: DataFrame | None

    def attach(
        self, df: DataFrame, how: str = "inner", lookup: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the group aggregates, or to another ``lookup`` with the same join key.

        Rows with a hot key are salted by hashing their values, so avoid duplicate rows, which would share
        a bucket. The key's single lookup row is replicated to every salt bucket.
        """
        lookup = self.table if lookup is None else lookup
        if self.hot is None:
            return df.join(lookup, self.key, how)
        num_buckets = F.coalesce("_parts", F.lit(1))
        salted = df.join(self.hot, self.key, "left").withColumn(
            "_salt", salt(*df.columns, parts=num_buckets)
        )
        replicated = lookup.join(self.hot, self.key, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return (
            salted.drop("_parts")
            .join(replicated.drop("_parts"), [self.key, "_salt"], how)
            .drop("_salt")
        )


def aggregate_groups(
    df: DataFrame, key: str, *aggregates: Column, size: Column | None = None
) -> GroupAggregates:
    """Aggregate by ``key`` and detect hot keys in the same pass.

    ``size`` is an aggregate for the number of rows to be joined to each group. It defaults to the group's row count.
    """
    rows_per_bucket = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    num_buckets = F.ceil(
        (F.count("*") if size is None else size) / rows_per_bucket
    ).alias("_parts")
    is_hot = F.col("_parts") > 1
    grouped, observation = observed(
        df.groupBy(key).agg(*aggregates, num_buckets),
        keys=F.count("*"),
        hot=F.count_if(is_hot),
    )
    materialized = materialize(grouped, "groups")
    hot_keys = (
        broadcast_if_small(materialized.filter(is_hot).select(key, "_parts"))
        if observation.get["hot"]
        else None
    )
    return GroupAggregates(
        key, materialized.drop("_parts"), observation.get["keys"], hot_keys
    )
