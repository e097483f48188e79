"""Derive change history from monthly snapshots.

Comparing months takes one scan and one shuffle by site. Records are partially deduplicated before the shuffle
and reduced to one per site and month after it, so each window partition holds at most one row per calendar month.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from firmatlas.functions.measures import changed_fields, percent
from firmatlas.functions.months import month_from_index, month_index
from firmatlas.operators.geography import LOCATION_KEY, enrich_geography
from firmatlas.operators.ranking import last_per_key
from firmatlas.operators.selection import has_activity, is_selected
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.schemas import SITE_KEY
from firmatlas.workspace import materialize, observed

MONTH_COLUMN = "mes_competencia"
ARRIVAL_ORDER = ("loaded_at", "record_id")
TRACKED_FIELDS = (
    "situacao_cadastral",
    "cnae_principal",
    "cnae_secundario",
    "uf",
    "cod_mun_rfb",
)
PERIOD_FIELDS = ("situacao_cadastral", "cnae_principal", "uf", "cod_mun_rfb")
DUPLICATES_PER_BATCH = 8


def _site_history_window() -> WindowSpec:
    return Window.partitionBy(*SITE_KEY).orderBy(MONTH_COLUMN)


def _has_previous_month() -> Column:
    """Return whether the site also has a row in the previous calendar month. Never null."""
    return month_index(F.lag(MONTH_COLUMN).over(_site_history_window())).eqNullSafe(
        month_index(MONTH_COLUMN) - 1
    )


def _select_site_month_records(
    clean: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a null site or month, and prune to the key, arrival order and ``fields`` before the shuffle."""
    key = [*SITE_KEY, MONTH_COLUMN]
    # The generator blocks predicate pushdown, which would clean the key twice for a filter that drops few rows.
    return clean.select(
        F.inline(F.array(F.struct(*key))), *ARRIVAL_ORDER, *fields
    ).dropna(subset=key)


def get_latest_snapshots(
    clean: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return the most recently loaded record per site and month, so corrections supersede earlier records."""
    return last_per_key(
        _select_site_month_records(clean, fields),
        [*SITE_KEY, MONTH_COLUMN],
        ARRIVAL_ORDER,
    )


def _deduplicate_skewed_batches(records: DataFrame) -> DataFrame:
    """Keep the latest record per site and month in Arrow batches with a hot key. Other batches are unchanged.

    Spark's map-side aggregation uses only the shuffle key, which here does not include the month.
    """
    key = [*SITE_KEY, MONTH_COLUMN]
    order = [(name, "ascending") for name in ARRIVAL_ORDER]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_counts = (
                pa.table(batch)
                .group_by(key, use_threads=False)
                .aggregate([([], "count_all")])["count_all"]
            )
            if key_counts.to_numpy().max(initial=0) > DUPLICATES_PER_BATCH:
                batch = batch.sort_by(order, null_placement="at_start")
                indexed = pa.table(batch).append_column(
                    "_row", pa.array(np.arange(len(batch)))
                )
                latest_indices = indexed.group_by(key, use_threads=False).aggregate(
                    [("_row", "max")]
                )["_row_max"]
                batch = batch.take(latest_indices.to_numpy())
            yield batch

    return records.mapInArrow(deduplicate_batches, records.schema)


def get_snapshots_partitioned_by_site(
    clean: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Like :func:`get_latest_snapshots`, but partitioned by site so per-site windows need no further shuffle."""
    by_site = _deduplicate_skewed_batches(
        _select_site_month_records(clean, fields)
    ).repartition(*SITE_KEY)
    latest_first = Window.partitionBy(*SITE_KEY, MONTH_COLUMN).orderBy(
        *map(F.desc, ARRIVAL_ORDER)
    )
    return (
        by_site.withColumn("_arrival", F.row_number().over(latest_first))
        .filter("_arrival = 1")
        .drop("_arrival")
    )


def _observe_months(snapshots: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the distinct month indexes during the next downstream write."""
    return observed(snapshots, months=F.collect_set(month_index(MONTH_COLUMN)))


def current_records(
    clean: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return the most recently loaded record from each site's latest month."""
    return last_per_key(
        _select_site_month_records(clean, fields),
        SITE_KEY,
        [MONTH_COLUMN, *ARRIVAL_ORDER],
    )


def get_current_selected_sites(
    clean: DataFrame, fields: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the sites whose current record passes the business filter."""
    flagged = clean.withColumn("selected", is_selected(rules))
    return (
        current_records(flagged, [*fields, "selected"])
        .filter("selected")
        .drop("selected")
    )


def detect_snapshot_changes(clean: DataFrame) -> DataFrame:
    """Detect sites added, dropped or changed between consecutive months, where both snapshots exist.

    The available months are collected while the changes are materialised, then used to filter those changes.
    """
    snapshots, observation = _observe_months(get_snapshots_partitioned_by_site(clean))
    index = month_index(MONTH_COLUMN)
    record = F.struct("record_id", *TRACKED_FIELDS)
    windowed = snapshots.select(
        *SITE_KEY,
        index.alias("index"),
        F.when(_has_previous_month(), F.lag(record).over(_site_history_window())).alias(
            "old"
        ),
        record.alias("new"),
        F.lead(index)
        .over(_site_history_window())
        .eqNullSafe(index + 1)
        .alias("continues"),
    )
    # Compare each row with the previous month. If the site is absent the next month, also emit a tombstone.
    index = F.col("index")
    old = F.col("old")
    new = F.col("new")
    current = F.struct(index, old, new)
    tombstone = F.struct(
        (index + 1).alias("index"), new.alias("old"), F.lit(None).alias("new")
    )
    tombstone = F.when(~F.col("continues"), tombstone)
    pairs = windowed.select(
        *SITE_KEY, F.array(current, tombstone).alias("pairs")
    ).select(*SITE_KEY, F.inline("pairs"))

    differences = F.when(
        old.isNotNull() & new.isNotNull(), changed_fields(old, new, TRACKED_FIELDS)
    )
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(differences.isNotNull(), "changed")
    )
    changes = pairs.filter(index.isNotNull() & change_kind.isNotNull()).select(
        *SITE_KEY,
        month_from_index(index).alias(MONTH_COLUMN),
        change_kind.alias("change_kind"),
        differences.alias("changed_fields"),
        old["record_id"].alias("old_record_id"),
        new["record_id"].alias("new_record_id"),
        index,
    )
    changes = materialize(changes, "changes")
    loaded_months = set(observation.get["months"])
    return changes.filter(
        index.isin([month for month in loaded_months if month - 1 in loaded_months])
    ).drop("index")


def build_site_periods(clean: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods: consecutive months with the same site status, primary activity and location."""
    snapshots, observation = _observe_months(
        get_snapshots_partitioned_by_site(clean, PERIOD_FIELDS)
    )
    attributes = F.struct(*PERIOD_FIELDS)
    continues_period = _has_previous_month() & F.lag(attributes).over(
        _site_history_window()
    ).eqNullSafe(attributes)
    period_start = F.max(F.when(~F.col("continues"), F.col(MONTH_COLUMN))).over(
        _site_history_window()
    )
    periods = (
        snapshots.withColumn("continues", continues_period)
        .withColumn("valid_from", period_start)
        .withColumn(
            "goes_on", F.lead("continues", default=False).over(_site_history_window())
        )
        .filter(~F.col("goes_on"))
        .select(
            *SITE_KEY,
            "valid_from",
            F.col(MONTH_COLUMN).alias("valid_to"),
            *PERIOD_FIELDS,
        )
    )
    periods = materialize(periods, "periods")
    return periods.withColumn(
        "is_current",
        month_index("valid_to") == max(observation.get["months"], default=None),
    )


def count_status_transitions(
    clean: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count month-over-month status transitions for sites that had a listed activity in the previous month."""
    flagged = clean.withColumn("listed", has_activity(rules))
    pairs = get_snapshots_partitioned_by_site(
        flagged, ["situacao_cadastral", "listed"]
    ).select(
        MONTH_COLUMN,
        F.lag("situacao_cadastral").over(_site_history_window()).alias("from_status"),
        F.col("situacao_cadastral").alias("to_status"),
        (_has_previous_month() & F.lag("listed").over(_site_history_window())).alias(
            "kept"
        ),
    )
    counts = (
        pairs.filter("kept")
        .groupBy(MONTH_COLUMN, "from_status", "to_status")
        .agg(F.count("*").alias("site_count"))
    )
    from_status_total = F.sum("site_count").over(
        Window.partitionBy(MONTH_COLUMN, "from_status")
    )
    return counts.withColumn("share_pct", percent("site_count", from_status_total))


def compute_relocation_flows(
    clean: DataFrame, crosswalk: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate moves of selected sites between official municipalities, skipping unresolved or inactive months."""
    snapshots = get_snapshots_partitioned_by_site(
        clean.withColumn("selected", is_selected(rules)), [*LOCATION_KEY, "selected"]
    )
    gold = enrich_geography(snapshots.filter("selected"), crosswalk)
    resolved = gold.select(
        *SITE_KEY, MONTH_COLUMN, F.col("codigo_ibge_7").alias("to_code")
    ).filter("to_code IS NOT NULL")
    moves = resolved.withColumn(
        "from_code", F.lag("to_code").over(_site_history_window())
    ).filter("from_code <> to_code")
    return moves.groupBy("from_code", "to_code").agg(
        F.count("*").alias("move_count"),
        F.count_distinct(*SITE_KEY).alias("site_count"),
        F.min(MONTH_COLUMN).alias("first_month"),
        F.max(MONTH_COLUMN).alias("last_month"),
    )


def compute_monthly_churn(silver: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned companies per calendar month, including months with no data."""
    index = F.col("index")
    previous_index = F.col("previous")
    company_months = (
        silver.select("cnpj_basico", MONTH_COLUMN)
        .filter(F.col(MONTH_COLUMN).isNotNull())
        .distinct()
    )
    monthly = (
        company_months.withColumn("index", month_index(MONTH_COLUMN))
        .withColumn(
            "previous",
            F.lag(index).over(Window.partitionBy("cnpj_basico").orderBy(index)),
        )
        .groupBy(index)
        .agg(
            F.count("*").alias("present"),
            F.count_if(previous_index.isNull()).alias("entered"),
            F.count_if(previous_index == index - 1).alias("stayed"),
            F.count_if(previous_index < index - 1).alias("returned"),
        )
    )
    # Fill calendar gaps: each month with data generates zero-count rows up to the next month with data.
    count_columns = ("present", "entered", "stayed", "returned")
    month_ranges = monthly.withColumn(
        "until", F.coalesce(F.lead(index).over(Window.orderBy(index)) - 1, index)
    )
    calendar = month_ranges.withColumn(
        "at", F.explode(F.sequence(index, "until"))
    ).select(
        month_from_index("at").alias(MONTH_COLUMN),
        *(
            F.when(F.col("at") == index, F.col(name)).otherwise(0).alias(name)
            for name in count_columns
        ),
    )
    return calendar.withColumn(
        "exited",
        F.lag("present", default=0).over(Window.orderBy(MONTH_COLUMN))
        - F.col("stayed"),
    )
