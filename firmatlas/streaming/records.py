"""Maintain tables from a stream of raw records. Results are independent of batch boundaries and arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from firmatlas import storage
from firmatlas.functions.months import is_late_arriving, utc_date
from firmatlas.operators.cleaning import clean_records
from firmatlas.operators.dedup import LOAD_ORDER, dedup_first
from firmatlas.operators.geography import enrich_geography, is_abroad, is_join_gap
from firmatlas.operators.history import ARRIVAL_ORDER, current_records
from firmatlas.operators.publishing import KEY, VALUE_COLUMNS
from firmatlas.operators.selection import is_selected, select_silver
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.schemas import RECORD_SCHEMA, SITE_KEY, text_schema
from firmatlas.sinks.tables import write_parquet
from firmatlas.sinks.versioned import VersionedTable
from firmatlas.streaming.job import StreamJob
from firmatlas.workspace import observed


def read_record_stream(
    spark: SparkSession,
    landing_path: str,
    max_bytes_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream raw records from the Parquet files under a landing folder.

    Spark keeps one state store per shuffle partition. For jobs with little state, set
    ``state_partitions`` to run the stream in a separate session with that many shuffle partitions.
    """
    if state_partitions:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    reader = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(landing_path)


def _build_gold(records: DataFrame, crosswalk: DataFrame, rules: Rules) -> DataFrame:
    return enrich_geography(select_silver(clean_records(records), rules), crosswalk)


def maintain_final_table(
    records: DataFrame, crosswalk: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Upsert each company's first enriched row by load order. A late-arriving earlier row replaces the stored one."""
    gold_df = _build_gold(records, crosswalk, rules).select(
        F.col("cnpj_basico").alias(KEY), *VALUE_COLUMNS, *LOAD_ORDER
    )
    table = VersionedTable(
        records.sparkSession,
        f"{folder}/companies",
        gold_df.schema,
        partial(dedup_first, keys=[KEY]),
    )
    return StreamJob(
        gold_df, table.merge, lambda: table.read().drop(*LOAD_ORDER), folder
    )


def maintain_register(
    records: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Maintain the sites whose current record passes the selection rules, using upserts and soft deletes.

    A deleted site is kept as a tombstone with ``registered`` set to false, so a late-arriving record
    from an older month cannot reinsert it.
    """
    value_cols = ("cnae_principal", "cnae_secundario", "uf", "cod_mun_rfb")
    updates = clean_records(records).withColumn("registered", is_selected(rules))
    updates = updates.select(
        *SITE_KEY, *ARRIVAL_ORDER, *value_cols, "mes_competencia", "registered"
    )
    keep_current = partial(current_records, fields=[*value_cols, "registered"])
    table = VersionedTable(
        records.sparkSession, f"{folder}/sites", updates.schema, keep_current
    )

    def read_registered_sites() -> DataFrame:
        return (
            table.read()
            .filter("registered")
            .select(*SITE_KEY, "record_id", *value_cols, "mes_competencia")
        )

    return StreamJob(updates, table.merge, read_registered_sites, folder)


def count_by_state(
    records: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Maintain the selected record count and exact distinct company count per month and state.

    Companies already counted are tracked in a table rather than in executor memory, and each
    micro-batch reads only the partitions for the months it contains.
    """
    spark = records.sparkSession
    group_cols = ("mes_competencia", "uf")
    month = F.col("mes_competencia")
    silver_df = select_silver(clean_records(records), rules).select(
        *group_cols, "cnpj_basico"
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in ("row_count", "company_count"))
        )

    count_schema = text_schema(
        *group_cols,
        "row_count",
        "company_count",
        row_count=LongType(),
        company_count=LongType(),
    )
    counts_table = VersionedTable(spark, f"{folder}/counts", count_schema, sum_counts)
    companies_table = VersionedTable(
        spark,
        f"{folder}/counted_companies",
        silver_df.schema,
        partition_by=group_cols[:1],
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.groupBy(*silver_df.columns).agg(
            F.count("*").alias("row_count")
        )
        incoming_df, metrics = observed(
            incoming_df, months=F.collect_set(month), undated=F.count_if(month.isNull())
        )
        with storage.temporary_folder(spark, folder) as temp_path:
            incoming_df = write_parquet(incoming_df, f"{temp_path}/arrived")
            existing_df = companies_table.read().filter(
                month.isin(metrics.get["months"])
                | (month.isNull() & (metrics.get["undated"] > 0))
            )
            join_condition = [
                incoming_df[name].eqNullSafe(existing_df[name])
                for name in silver_df.columns
            ]
            companies_table.merge(
                incoming_df.join(existing_df, join_condition, "left_anti"), batch_id
            )
            row_counts = incoming_df.select(
                *group_cols, "row_count", F.lit(0).alias("company_count")
            )
            counts_table.merge(
                row_counts.union(
                    companies_table.added_by(batch_id).select(
                        *group_cols, F.lit(0), F.lit(1)
                    )
                ),
                batch_id,
            )

    return StreamJob(silver_df, apply_batch, counts_table.read, folder)


def monitor_geography(
    records: DataFrame,
    crosswalk: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    alert_pct: float = 5,
) -> StreamJob:
    """Maintain daily counts of late, abroad and unmatched rows. Set ``alert`` when over ``alert_pct``% are unmatched."""
    daily_metrics = (
        _build_gold(records, crosswalk, rules)
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("gold_rows"),
            F.count_if(is_late_arriving()).alias("late_rows"),
            F.count_if(is_abroad()).alias("abroad_rows"),
            F.count_if(is_join_gap()).alias("gap_rows"),
        )
        .withColumn("alert", F.col("gap_rows") * 100 > F.col("gold_rows") * alert_pct)
    )
    table = VersionedTable(
        crosswalk.sparkSession, f"{folder}/days", daily_metrics.schema
    )
    return StreamJob(
        daily_metrics,
        lambda batch_df, _: table.replace(batch_df),
        table.read,
        folder,
        output_mode="complete",
    )
