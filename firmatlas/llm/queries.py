"""Ready-made corpus queries over a folder that holds ``documents.parquet`` and ``embeddings.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.llm import byte_bpe, packing, repeats
from firmatlas.llm.embedding_duplicates import embedding_classes
from firmatlas.llm.language import identify_languages, fit_language_profiles
from firmatlas.llm.lexicon import resolve_tokenizer_path
from firmatlas.llm.licenses import find_licenses, aggregate_licenses_by_document
from firmatlas.llm.minmax_hash import SimilarityConfig
from firmatlas.llm.near_duplicates import cluster_near_duplicates
from firmatlas.llm.quality import evaluate_quality, fit_language_references
from firmatlas.llm.scratch import ensure_scan_parallelism
from firmatlas.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, with enough partitions to use all cores."""
    return ensure_scan_parallelism(
        spark.read.parquet(f"{folder}/documents.parquet"), "documents"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, as a comma-separated list."""
    docs = read_documents(spark, data_dir)
    return aggregate_licenses_by_document(docs, find_licenses(docs)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "containment",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and flags for each document, using language references fitted on the corpus."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(docs, fit_language_references(docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "char_distance", "word_distance"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence layout of the corpus, with a checksum in place of each chunk's token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(
        read_documents(spark, data_dir),
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        CONTEXT_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.bucket_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated passages of at least 200 bytes, and hash the remaining content."""
    docs = read_documents(spark, data_dir)
    return repeats.remove_byte_spans(docs, repeats.repeated_spans(docs)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using profiles fitted without the 25% marked ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95."""
    return embedding_classes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and of the decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    )
    return byte_bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
