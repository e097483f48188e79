"""End-to-end pipeline tests on the sample corpus with injected bad records."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firmatlas.llm import queries
from firmatlas.llm.scratch import materialize_result
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.rows import collect_rows, table

SYNTHETIC_ID_OFFSET = 10**9


@pytest.fixture(scope="module")
def documents(spark, sample):
    return queries.read_documents(spark, sample.folder)


def test_each_stage_removes_its_target_defect(spark, sample, documents):
    clean_docs = documents.join(
        spark.read.parquet(f"{sample.folder}/labels.parquet").filter("quality = 1"),
        "doc_id",
    )
    clean_docs = (
        clean_docs.filter("lang = 'en' AND n_chars BETWEEN 2000 AND 5000")
        .select("text")
        .distinct()
        .orderBy(F.md5("text"))
    )
    # Reverse the word order to get clean texts that are not near duplicates of any existing document.
    first, second, third, fourth = (
        " ".join(reversed(row.text.split())) for row in clean_docs.take(4)
    )
    passage = fourth[:400]
    texts = [
        "1 2 3 " * 90,
        first.upper(),
        first,
        first,
        f"{first} more",
        f"{second} {passage}",
        f"{passage} {third}",
    ]
    synthetic_rows = [
        (SYNTHETIC_ID_OFFSET + i, text, "en", None, None)
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    docs = with_conflicting_columns(
        documents.union(
            table(spark, documents.schema, [*synthetic_rows, synthetic_rows[2]])
        )
    )

    expected_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_result(stage(spark, docs, sample.folder), name)
        assert docs.dtypes == expected_dtypes
        synthetic_docs = docs.filter(
            F.col("doc_id").between(
                SYNTHETIC_ID_OFFSET, SYNTHETIC_ID_OFFSET + len(texts) - 1
            )
        )
        rows_by_stage[name] = sorted(
            (row.doc_id - SYNTHETIC_ID_OFFSET, row.text)
            for row in synthetic_docs.collect()
        )
    assert [[i for i, _ in rows] for rows in rows_by_stage.values()] == [
        [1, 2, 2, 3, 4, 5, 6],
        [2, 2, 3, 4, 5, 6],
        [2, 5, 6],
        [2, 5, 6],
    ]
    assert [text.strip() for _, text in rows_by_stage["suffix_array_dedup"]] == [
        first,
        second,
        third,
    ]
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    sequences = corpus_pipeline.pack_sequences(spark, docs, sample.folder)
    token_totals = sequences.groupBy("doc_id", "doc_tokens").agg(
        F.sum("length").alias("packed")
    )
    fully_packed = token_totals.filter("packed = doc_tokens")
    assert sorted(collect_rows(fully_packed, "doc_id")) == sorted(
        collect_rows(docs, "doc_id")
    )


def test_empty_corpus_produces_no_sequences(spark, documents, tmp_path):
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
