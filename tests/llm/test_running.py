"""Tests for operator runtime behavior: serialization, scratch cleanup, input partitioning and task retries."""

import pickle
import subprocess
import sys

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from firmatlas import storage
from firmatlas.llm import packing, queries, sharing
from firmatlas.llm.lexicon import resolve_tokenizer_path
from firmatlas.llm.near_duplicates import cluster_near_duplicates
from firmatlas.llm.scratch import LOW_FOOTPRINT_CONF, scratch_space, materialize_result
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support.rows import assert_same_rows, collect_rows


def test_pickled_model_works_without_library_installed(tmp_path):
    model = sharing._PickleByValue(
        packing._CachingTokenizer(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    script = "import pickle, sys, pyarrow; sys.modules['firmatlas'] = None; "
    script += "pickle.load(sys.stdin.buffer).encode(pyarrow.array(['some words']))"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickle.dumps(model),
        cwd=tmp_path,
        check=True,
    )


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_results(spark):
    original_conf = {key: spark.conf.get(key) for key in LOW_FOOTPRINT_CONF}
    with pytest.raises(Exception, match="made-up failure"), scratch_space(
        spark
    ) as scratch:
        intermediate = scratch.store(spark.range(3), "step")
        result = materialize_result(intermediate, "result")
        scratch.store(
            intermediate.select(F.raise_error("made-up failure").cast("int")), "failing"
        )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in intermediate.inputFiles() + result.inputFiles()
    )
    assert not storage.exists(spark, scratch.folder) and result.count() == 3
    assert {key: spark.conf.get(key) for key in LOW_FOOTPRINT_CONF} == original_conf


def test_single_row_group_corpus_is_repartitioned_without_losing_rows(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 30
    docs = make_corpus(spark, texts, [(None, 7, i)[i % 3] for i in range(len(texts))])
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    repartitioned = queries.read_documents(spark, str(tmp_path))
    assert_same_rows(repartitioned, collect_rows(docs))
    assert (
        max(
            row["count"]
            for row in repartitioned.groupBy(F.spark_partition_id()).count().collect()
        )
        < len(texts) / 4
    )


def test_well_partitioned_corpus_is_read_in_place(spark, tmp_path):
    make_corpus(spark, EDGE_CASE_TEXTS * 30).repartition(16).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    files = queries.read_documents(spark, str(tmp_path)).inputFiles()
    assert len(files) == 16 and all(str(tmp_path) in path for path in files)


def test_clusters_are_correct_when_every_python_task_fails_once(spark, monkeypatch):
    docs = make_corpus(
        spark, [" ".join(map(str, range(size))) for size in (90, 90, 95, 9)]
    )
    original_map_in_arrow = type(docs).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError(
                    "made-up loss of a task that has already sent its rows"
                )

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", flaky_map_in_arrow)
    assert_same_rows(
        cluster_near_duplicates(docs).select("doc_id", "component_id"),
        [(0, 0), (1, 0), (2, 0), (3, 3)],
    )
