"""Writers for tables, samples and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import storage
from firmatlas.functions.months import month_number, split_month, year_of
from firmatlas.sources.tables import (
    CSV_DIALECT,
    read_csv,
    read_month_tree,
    read_parquet,
)
from firmatlas.workspace import run_concurrently

log = logging.getLogger(__name__)


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back."""
    storage.replace_folder(
        df.sparkSession, path, partial(df.write.parquet, compression=compression)
    )
    return read_parquet(df.sparkSession, path, df.schema)


def write_csv(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Write standard CSV (UTF-8 with a header by default) and read it back."""
    storage.replace_folder(
        df.sparkSession, path, df.write.options(**{**CSV_DIALECT, **options}).csv
    )
    return read_csv(df.sparkSession, path, df.schema, **options)


def write_metrics(
    spark: SparkSession, table_path: str, **metrics: float | None
) -> None:
    """Log a few figures about a table that was just written, and keep them with it as ``_figures.json``."""
    storage.create_text_file(spark, f"{table_path}/_figures.json", json.dumps(metrics))
    log.info("%s: %s", table_path, metrics)


def write_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write independent reports concurrently to ``<folder>/<name>``, as CSV for ``.csv`` names, otherwise Parquet."""
    spark = next(iter(reports.values())).sparkSession
    write_tasks = [
        partial(
            write_csv if name.endswith(".csv") else write_parquet,
            report_df,
            f"{folder}/{name}",
        )
        for name, report_df in reports.items()
    ]
    written_reports = dict(zip(reports, run_concurrently(spark, *write_tasks)))
    log.info("wrote %s under %s", ", ".join(reports), folder)
    return written_reports


def _list_month_partitions(spark: SparkSession, root: str) -> list[str]:
    years = [
        name for name in storage.list_children(spark, root) if name.startswith("ano=")
    ]
    return [
        f"{year}/{month}"
        for year in years
        for month in storage.list_children(spark, f"{root}/{year}")
    ]


def write_months(
    df: DataFrame, root: str, months: Iterable[str] = (), compression: str = "snappy"
) -> DataFrame:
    """Write rows to ``ano=/mes=`` partitions and return the full table.

    Each partition present in ``df`` is overwritten. Partitions listed in ``months`` are cleared if ``df``
    has no rows for them; Spark's dynamic partition overwrite would leave those stale. All other
    partitions are left untouched.
    """
    spark = df.sparkSession
    requested_partitions = [
        "ano={}/mes={}".format(*split_month(month)) for month in months
    ]
    partitioned_df = df.withColumns(
        {"ano": year_of("mes_competencia"), "mes": month_number("mes_competencia")}
    )
    # Rebalance so that a small partition produces one file and a large one is split across tasks.
    partitioned_df = partitioned_df.hint("rebalance", F.col("ano"), F.col("mes"))
    with storage.temporary_folder(spark, root) as temp_dir:
        staging_dir = f"{temp_dir}/months"
        partitioned_df.write.parquet(
            staging_dir, partitionBy=["ano", "mes"], compression=compression
        )
        staged_partitions = _list_month_partitions(spark, staging_dir)
        for partition in sorted({*requested_partitions, *staged_partitions}):
            storage.move_to_backup(spark, root, partition)
            if partition in staged_partitions:
                storage.move(spark, f"{staging_dir}/{partition}", f"{root}/{partition}")
    return read_month_tree(spark, root, df.schema)


class WriteResult(NamedTuple):
    """A written table and its location. ``destination`` is ``primary`` or ``fallback``."""

    destination: str
    path: str
    table: DataFrame


def _is_storage_failure(spark: SparkSession, error: Exception) -> bool:
    """Return whether an I/O error caused the failure. A fallback destination cannot fix other errors."""
    io_exception_class = spark._jvm.java.lang.Class.forName("java.io.IOException")
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None and not io_exception_class.isInstance(cause):
        cause = cause.getCause()
    return cause is not None or isinstance(error, OSError)


def write_with_fallback(
    df: DataFrame, primary: str, fallback: str, compression: str = "zstd"
) -> WriteResult:
    """Write to ``primary``, or to ``fallback`` on an I/O error. Raise if both writes fail."""
    try:
        return WriteResult("primary", primary, write_parquet(df, primary, compression))
    except (Py4JJavaError, PySparkException, OSError) as error:
        if not _is_storage_failure(df.sparkSession, error):
            raise
        log.warning("could not write %s; writing %s instead", primary, fallback)
        log.debug("the failed write", exc_info=error)
        return WriteResult(
            "fallback", fallback, write_parquet(df, fallback, compression)
        )


def publish_and_query(
    df: DataFrame, path: str, view_name: str, statement: str
) -> DataFrame:
    """Write a table, register it as the temporary view ``view_name``, and run a SQL statement against it."""
    write_parquet(df, path).createOrReplaceTempView(view_name)
    return df.sparkSession.sql(statement)
