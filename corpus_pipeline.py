"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.llm import language, near_duplicates, packing, quality, queries, repeats
from firmatlas.llm.lexicon import resolve_tokenizer_path
from firmatlas.llm.scratch import materialize_result
from firmatlas.session import build_session
from firmatlas.workspace import temporary_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus."""
    return language.filter_by_language(docs, language.fit_language_profiles(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical for their language."""
    return quality.drop_low_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 200 bytes, and drop documents that are left empty."""
    deduplicated = repeats.remove_text_spans(docs, repeats.repeated_spans(docs))
    return (
        deduplicated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and their checksum."""
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path, queries.END_OF_DOCUMENT_ID, queries.CONTEXT_TOKENS
    )
    return packing.bucket_sequences(chunks).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "bucket", "ids"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Convert a corpus into training sequences, partitioned by sequence-length bucket."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder to write")
    args = parser.parse_args()
    spark = build_session()
    with temporary_scratch(spark):
        run(spark, args.source).write.partitionBy("bucket").parquet(
            args.output, compression="zstd"
        )


if __name__ == "__main__":
    main()
