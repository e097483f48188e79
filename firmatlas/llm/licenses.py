"""Detect licence notices in documents using only built-in Spark functions.

Texts are converted to sequences of word shingles. Each template is split into segments short enough that any
occurrence fits entirely inside one of a document's sliding windows. MinHash LSH matches windows to segments to find
candidate templates, which are verified by exact containment: the fraction of a template's shingles in the document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.expressions import nested_literal, let, sanitized_text
from firmatlas.llm.license_templates import NOTICES
from firmatlas.workspace import broadcast_if_small

SHINGLE_WORDS = 3
WINDOW_STRIDE = 4
WINDOW_SIZE = 2 * WINDOW_STRIDE
SEGMENT_SIZE = WINDOW_SIZE - WINDOW_STRIDE + 1
HASH_BUDGET = 128
NOTICES_TYPE = "array<struct<license:string,text:string>>"


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: ``bands`` bucket keys, each hashed from ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def guaranteeing(cls, similarity: float, miss_rate: float) -> LshBanding:
        """Return the most selective banding with a false negative rate of at most ``miss_rate`` at ``similarity``.

        Only bandings within the hash budget are considered; if none fits, one row per band is used.
        """
        options = [
            cls(math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows))), rows)
            for rows in (3, 2, 1)
        ]
        return next(
            (option for option in options if option.bands * option.rows <= HASH_BUDGET),
            options[-1],
        )

    def keys(self, shingles: Column) -> Column:
        def compute_band_keys(hashes: Column) -> Column:
            def minhash(band: Column, row: int) -> Column:
                return F.array_min(
                    F.transform(
                        hashes, lambda value: F.xxhash64(value, band * self.rows + row)
                    )
                )

            bands = F.sequence(F.lit(0), F.lit(self.bands - 1))
            return F.transform(
                bands,
                lambda band: F.xxhash64(
                    band, *(minhash(band, row) for row in range(self.rows))
                ),
            )

        return let(
            F.transform(shingles, lambda shingle: F.xxhash64(shingle)),
            compute_band_keys,
        )


def jaccard_lower_bound(n_template_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the Jaccard similarity between a matching template's best segment and its window."""
    segment_size = min(n_template_shingles, SEGMENT_SIZE)
    min_overlap = max(1, math.floor(min_containment * segment_size))
    return min_overlap / (WINDOW_SIZE + segment_size - min_overlap)


def _extract_shingles(text: Column) -> Column:
    def words_to_shingles(words: Column) -> Column:
        def build_shingle(first_word: Column, i: Column) -> Column:
            return F.concat_ws(
                " ",
                first_word,
                *(words[i + offset] for offset in range(1, SHINGLE_WORDS)),
            )

        return F.transform(
            F.slice(
                words, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))
            ),
            build_shingle,
        )

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0),
        words_to_shingles,
    )


def _split_segments(shingles: Column) -> Column:
    """Split shingles into consecutive segments. The last may overlap the previous one so that all have equal length."""
    last_start = F.greatest(F.size(shingles) - SEGMENT_SIZE, F.lit(0))
    starts = F.sequence(F.lit(0), F.size(shingles) - 1, F.lit(SEGMENT_SIZE))
    return F.transform(
        starts,
        lambda start: F.slice(shingles, F.least(start, last_start) + 1, SEGMENT_SIZE),
    )


def _build_sliding_windows(shingles: Column, vocabulary: list[str]) -> Column:
    """Return a struct of a document's sliding ``windows`` and the template shingles ``found`` anywhere in it.

    A window with no template shingles cannot share a MinHash value with a template, so it is skipped.
    """

    def build_windows(hit_positions: Column) -> Column:
        strides = F.transform(hit_positions, lambda i: i - i % WINDOW_STRIDE)
        starts = F.flatten(
            F.transform(
                strides,
                lambda start: F.array(
                    F.greatest(start - WINDOW_STRIDE, F.lit(0)), start
                ),
            )
        )
        windows = F.transform(
            F.array_distinct(starts),
            lambda start: F.slice(shingles, start + 1, WINDOW_SIZE),
        )
        matched_shingles = F.array_distinct(
            F.transform(hit_positions, lambda i: shingles[i])
        )
        return F.struct(windows.alias("windows"), matched_shingles.alias("found"))

    return let(
        F.array_compact(
            F.transform(
                shingles, lambda shingle, i: F.when(shingle.isin(vocabulary), i)
            )
        ),
        build_windows,
    )


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``containment`` for each licence detected in a document's ``text``.

    ``notices`` maps each licence to its templates; matching ignores case and punctuation. ``containment`` is the
    fraction of the best-matching template's shingles found in the text. A passage that reaches ``min_containment`` is
    missed with probability at most ``miss_rate``. Null and empty texts produce no matches. Rows with the same id,
    including null, are aggregated, with each licence reported once.
    """
    rows = [
        {"license": name, "text": text}
        for name, texts in notices.items()
        for text in texts
    ]
    notices_df = docs.sparkSession.range(0, 1, 1, 1).select(
        F.inline(nested_literal(rows, NOTICES_TYPE))
    )
    templates = notices_df.select(
        F.xxhash64("license", "text").alias("template"),
        "license",
        _extract_shingles(sanitized_text()).alias("shingles"),
    )
    shingle_lists = [row.shingles for row in templates.collect()]
    if not shingle_lists or not all(shingle_lists):
        raise ValueError(
            f"there must be templates, each of at least {SHINGLE_WORDS} words"
        )
    banding = LshBanding.guaranteeing(
        min(jaccard_lower_bound(len(s), min_containment) for s in shingle_lists),
        miss_rate,
    )
    vocabulary = sorted({shingle for shingles in shingle_lists for shingle in shingles})

    segments = templates.select(
        "template", F.explode(let(F.col("shingles"), _split_segments)).alias("segment")
    )
    lsh_index = segments.select(
        "template", F.explode(banding.keys(F.col("segment"))).alias("key")
    ).distinct()
    window_struct = let(
        _extract_shingles(sanitized_text()),
        lambda shingles: _build_sliding_windows(shingles, vocabulary),
    )
    windows = docs.select("doc_id", F.inline(F.array(window_struct))).withColumn(
        "window", F.explode("windows")
    )
    probes = windows.select(
        "doc_id", "found", F.explode(banding.keys(F.col("window"))).alias("key")
    )
    candidates = (
        probes.join(broadcast_if_small(lsh_index), "key")
        .select("doc_id", "template", "found")
        .distinct()
    )

    template_lookup = broadcast_if_small(
        templates.withColumn("shingles", F.array_distinct("shingles"))
    )
    containment = F.size(F.array_intersect("shingles", "found")) / F.size("shingles")
    scores = (
        candidates.join(template_lookup, "template")
        .groupBy("doc_id", "license")
        .agg(F.max(containment).alias("containment"))
    )
    return scores.filter(F.col("containment") >= min_containment)


def aggregate_licenses_by_document(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per distinct ``doc_id`` with its sorted ``licenses`` and their highest ``containment``."""
    all_docs = matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
    return all_docs.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.max("containment").alias("containment"),
    )
