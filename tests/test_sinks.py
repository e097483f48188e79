"""Test table writes, overwrites and write failure handling."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from firmatlas.plans.stages import write_samples
from firmatlas.schemas import PUBLISHED_SCHEMA
from firmatlas.sinks import tables as sinks
from firmatlas.sinks import versioned
from firmatlas.sinks.versioned import VersionedTable
from firmatlas.sources.tables import read_month_tree
from tests.support.dumps import get_file_mtimes
from tests.support.rows import assert_same_rows, collect_rows, table

MONTHLY_SCHEMA = "n int, mes_competencia string"


def make_failing_df(spark):
    return spark.range(3).select(
        F.when(F.col("id") < 2, F.col("id"))
        .otherwise(F.raise_error("made up"))
        .alias("id")
    )


def test_overwrite_can_read_from_target_and_retains_previous_version(spark, tmp_path):
    original_df = sinks.write_parquet(spark.range(2), f"{tmp_path}/t")
    assert_same_rows(
        sinks.write_parquet(original_df.selectExpr("id + 10 AS id"), f"{tmp_path}/t"),
        [(10,), (11,)],
    )
    (backup_dir,) = (tmp_path / "_previous").iterdir()
    assert_same_rows(spark.read.parquet(str(backup_dir)), [(0,), (1,)])


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    sinks.write_parquet(spark.range(1), f"{tmp_path}/t")
    original_mtimes = get_file_mtimes(tmp_path / "t")
    with pytest.raises(PySparkException):
        sinks.write_parquet(make_failing_df(spark), f"{tmp_path}/t")
    assert get_file_mtimes(tmp_path / "t") == original_mtimes


def test_non_table_path_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            sinks.write_parquet(spark.range(1), str(path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_write_months_overwrites_or_clears_only_target_partitions(spark, tmp_path):
    initial_rows = [
        (1, "2025-01"),
        (2, "2025-02"),
        (3, "2025-02"),
        (4, "2025-03"),
        (5, None),
    ]
    sinks.write_months(table(spark, MONTHLY_SCHEMA, initial_rows), str(tmp_path))
    january_mtimes = get_file_mtimes(tmp_path / "ano=2025" / "mes=1")
    result = sinks.write_months(
        table(spark, MONTHLY_SCHEMA, [(9, "2025-02")]),
        str(tmp_path),
        months=["2025-03"],
    )

    expected = [(1, "2025-01", 2025, 1), (9, "2025-02", 2025, 2), (5, None, None, None)]
    assert_same_rows(result, expected)
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert (
        january_mtimes
        and get_file_mtimes(tmp_path / "ano=2025" / "mes=1") == january_mtimes
    )


def test_reads_padded_and_unpadded_month_partitions_and_prunes_others(spark, tmp_path):
    for partition in ("mes=1", "mes=01"):
        spark.range(1).write.parquet(f"{tmp_path}/ano=2025/{partition}")
    (tmp_path / "ano=2025" / "mes=2").mkdir()
    (tmp_path / "ano=2025" / "mes=2" / "part.parquet").write_text(
        "deliberately not Parquet"
    )
    assert (
        collect_rows(
            read_month_tree(spark, str(tmp_path), spark.range(1).schema, 2025, 1)
        )
        == [(0, 2025, 1)] * 2
    )


def test_fallback_is_used_only_after_primary_fails(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    df = spark.range(2)
    unwritable_path = f"{tmp_path}/file/t"
    assert (
        sinks.write_with_fallback(df, f"{tmp_path}/a", f"{tmp_path}/b").destination
        == "primary"
    )
    assert not (tmp_path / "b").exists()
    write_result = sinks.write_with_fallback(df, unwritable_path, f"{tmp_path}/b")
    assert (
        write_result.destination,
        write_result.path,
        write_result.table.count(),
    ) == ("fallback", f"{tmp_path}/b", 2)
    assert (
        sinks.write_with_fallback(
            df, "unknown-scheme://bucket/t", f"{tmp_path}/c"
        ).destination
        == "fallback"
    )
    with pytest.raises(Py4JJavaError):
        sinks.write_with_fallback(df, unwritable_path, f"{tmp_path}/file/u")


def test_data_error_does_not_trigger_fallback(spark, tmp_path):
    with pytest.raises(PySparkException, match="made up"):
        sinks.write_with_fallback(
            make_failing_df(spark), f"{tmp_path}/a", f"{tmp_path}/b"
        )
    assert not (tmp_path / "b").exists()


def test_samples_round_trip_through_csv(spark, tmp_path):
    rows = [
        (f"{n:08d}", "0111301", '1, 2,"3"\\\n', None, " SÃO ", None, "2025-01")
        for n in range(120, 0, -1)
    ]
    samples = write_samples(
        table(spark, PUBLISHED_SCHEMA, rows).repartition(4), str(tmp_path)
    )
    assert (
        collect_rows(samples["sample.csv"])
        == collect_rows(samples["sample"])
        == sorted(rows)[:100]
    )
    assert len(list((tmp_path / "sample.csv").glob("*.csv"))) == 1


def test_republishing_replaces_named_table(spark, tmp_path):
    for size in (3, 2):
        result = sinks.publish_and_query(
            spark.range(size),
            f"{tmp_path}/t",
            "numbers",
            "SELECT count(*) FROM numbers",
        )
        assert collect_rows(result) == [(size,)]


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), spark.range(1).schema)
    versioned_table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        versioned_table.replace(make_failing_df(spark))
    assert (versioned_table.version(), collect_rows(versioned_table.read())) == (
        0,
        [(0,)],
    )
    versioned_table.replace(spark.range(5, 6))
    assert (versioned_table.version(), collect_rows(versioned_table.read())) == (
        1,
        [(5,)],
    )


def test_small_merges_avoid_full_rewrite_and_replays_are_idempotent(spark, tmp_path):
    def make_batch(size):
        return spark.range(0, size, 1, 1).select(
            F.sha1(F.col("id").cast("string")).alias("key"), F.lit(1).alias("n")
        )

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").cast("int").alias("n"))

    counts = VersionedTable(spark, str(tmp_path), make_batch(1).schema, sum_by_key)
    for version, batch_size in [
        (0, 2000),
        (1, 2),
        (1, 2),
        (2, 1),
        (0, 2000),
        (3, 4000),
        (4, 1),
    ]:
        counts.merge(make_batch(batch_size), version)

    commit_types = [
        commit_dir.name.split("_")[1] for commit_dir in sorted(tmp_path.iterdir())
    ]
    assert commit_types == ["whole", "added", "added", "added", "whole"]
    assert_same_rows(
        counts.read().groupBy("n").count(), [(5, 1), (3, 1), (2, 1998), (1, 2000)]
    )


@pytest.mark.parametrize(
    "combine", [None, lambda df: df.distinct()], ids=["appending", "combining"]
)
def test_compaction_bounds_commit_count_across_many_batches(
    spark, tmp_path, monkeypatch, combine
):
    for name, value in {
        "STEPS_PER_MERGE": 3,
        "MAX_STEPS": 6,
        "SUPERSEDED_IN_PLACE": 4,
    }.items():
        monkeypatch.setattr(versioned, name, value)
    versioned_table = VersionedTable(
        spark, f"{tmp_path}/numbers", spark.range(1).schema, combine
    )
    versioned_table.merge(spark.range(-5000, 1, 1, 1), 0)
    for version in range(1, 50):
        versioned_table.merge(spark.range(version, version + 1, 1, 1), version)
        assert (
            len(list(versioned_table._current_steps())) <= 7
            and len(list((tmp_path / "numbers").iterdir())) <= 11
        )
    assert_same_rows(versioned_table.read(), spark.range(-5000, 50))
