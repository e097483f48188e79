"""Properties of the plans that decide how the jobs behave on large and skewed data."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from firmatlas import storage, workspace
from firmatlas.operators import history as timelines
from firmatlas.operators.skew import HOT_KEY_SETTING, aggregate_groups
from firmatlas.queries import analytics, diagnosis, history, records, summaries
from firmatlas.queries.warehouse import Warehouse
from firmatlas.schemas import SELECTION_FIELDS
from tests.support.rows import assert_same_rows, collect_rows

# The JVM leaves larger methods to its interpreter.
JIT_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_final_table_reads_few_columns_and_shuffles_once_after_reducing(
    spark, sample, plan_of
):
    plan = plan_of(Warehouse(spark, sample.folder).final())
    (columns_read,) = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert set(re.findall(r"(\w+):", columns_read)) == {
        "record_id",
        "source_path",
        *SELECTION_FIELDS,
    }
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.index("BroadcastHashJoin")
        < plan.index("Exchange hashpartitioning")
        < plan.index("partial_min_by")
    )


@pytest.mark.parametrize(
    "query",
    [
        records.latest_company_record,
        records.rejected_records,
        records.stage_funnel,
        diagnosis.unresolved_causes,
        diagnosis.exception_suggestions,
        diagnosis.nearest_official_names,
        history.snapshot_changes,
        history.relocation_flows,
        summaries.company_footprint,
        summaries.activity_cooccurrence,
        analytics.approx_age_quantiles,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_stay_in_compiled_code_and_join_only_on_keys(
    spark, odd, plan_of, set_conf, query
):
    set_conf("spark.sql.adaptive.enabled", False)
    result = query(spark, odd.folder)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_of(result))
    assert (
        max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(result, "codegen")))
        )
        < JIT_HUGE_METHOD_LIMIT
    )


@pytest.mark.parametrize(
    "query",
    [
        history.snapshot_changes,
        history.establishment_history,
        history.status_transitions,
        history.relocation_flows,
    ],
    ids=lambda query: query.__name__,
)
def test_histories_scan_and_shuffle_the_records_once(
    spark, odd, plan_of, set_conf, monkeypatch, query
):
    set_conf("spark.sql.adaptive.enabled", False)
    stored = []

    def noting(df, label):
        stored.append(df)
        return workspace.materialize(df, label)

    monkeypatch.setattr(timelines, "materialize", noting)
    steps = [query(spark, odd.folder), *stored]
    plans, code = (
        "".join(plan_of(step, mode) for step in steps) for mode in ("simple", "codegen")
    )
    assert (
        plans.count("establishments.parquet")
        == plans.count("Exchange hashpartitioning(cnpj_basico")
        == 1
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < JIT_HUGE_METHOD_LIMIT
    )


def test_the_repeats_of_one_site_do_not_reach_the_shuffle(spark):
    number = F.col("id")
    records = spark.range(0, 60_000, 1, 3).select(
        F.when(number % 3 == 0, "hot")
        .otherwise(number.cast("string"))
        .alias("cnpj_basico"),
        *(F.lit("0001").alias("cnpj_ordem"), F.lit("2025-01").alias("mes_competencia")),
        *(
            F.timestamp_seconds(number % 1000).alias("loaded_at"),
            number.alias("record_id"),
        ),
    )
    assert timelines._deduplicate_skewed_batches(records).count() <= 40_000 + 6
    assert_same_rows(
        timelines.get_snapshots_partitioned_by_site(records, ()),
        timelines.get_latest_snapshots(records, ()),
    )


def test_a_lookup_over_the_size_limit_is_shuffled_with_the_same_result(
    spark, odd, plan_of, set_conf
):
    set_conf(workspace.MAX_BROADCAST_SETTING, 100)
    final = Warehouse(spark, odd.folder).final()
    assert "Broadcast" not in plan_of(final)
    assert_same_rows(final, odd.expected("gold_to_final"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_hot_key_is_spread_over_tasks_without_changing_the_join(spark, set_conf, how):
    set_conf(HOT_KEY_SETTING, 20)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    key = F.when(F.col("id") < 2000, -1).when(F.col("id") < 2990, F.col("id") % 200)
    rows = spark.range(3000).select(key.alias("key"), "id")
    joined = aggregate_groups(rows, "key", F.max("id").alias("last")).attach(rows, how)
    assert_same_rows(
        joined, rows.join(rows.groupBy("key").agg(F.max("id")), "key", how)
    )
    assert (
        max(Counter(collect_rows(joined.select(F.spark_partition_id()))).values()) < 750
    )


@pytest.mark.parametrize(
    "query",
    [
        summaries.activity_cooccurrence,
        analytics.municipality_from_address,
        analytics.contact_groups,
    ],
    ids=lambda query: query.__name__,
)
def test_salting_changes_no_result(spark, odd, set_conf, query):
    unsalted = collect_rows(query(spark, odd.folder))
    set_conf(HOT_KEY_SETTING, 2)
    assert_same_rows(query(spark, odd.folder), unsalted)


def test_intermediate_results_go_to_the_shared_folder(spark):
    shared = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared in path
        for path in workspace.materialize(spark.range(1), "numbers").inputFiles()
    )
    assert shared in spark.sparkContext.getCheckpointDir()


def test_temporary_scratch_removes_only_what_was_made_inside_it(spark):
    earlier = workspace.materialize(spark.range(1), "earlier")
    with workspace.temporary_scratch(spark):
        inside = workspace.materialize(spark.range(2), "inside")
        assert inside.count() == 2
    assert not any(storage.exists(spark, path) for path in inside.inputFiles())
    assert earlier.count() == 1


def test_a_single_machine_without_the_setting_gets_one_folder_of_its_own(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    chosen = [None]
    context = SimpleNamespace(
        master="local[4]",
        getCheckpointDir=lambda: chosen[-1],
        setCheckpointDir=chosen.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        workspace.get_shared_root(session)
        == workspace.get_shared_root(session)
        == str(next(tmp_path.iterdir()))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_without_a_shared_folder_is_refused(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
