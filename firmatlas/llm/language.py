"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is the element-wise product of its letter vectors, each
rotated by its position. A text is the sum of its trigrams, and a language prototype is the sum of its texts.
Texts are compared with prototypes by cosine similarity.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.llm.arrays import split_batches_by_size, to_python_list, splitmix64
from firmatlas.llm.expressions import sanitized_text
from firmatlas.llm.sharing import share

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
CODE_POINT_BITS = 21
CHARS_PER_STEP = 1 << 19
TRIGRAMS_PER_STEP = 8192
TRIGRAMS_PER_PRODUCT = 512
TEXTS_PER_STEP = 128


class _TrigramEncoder:
    """Encodes texts as vectors. Letter vectors are derived from code points, so any script works without training."""

    def __init__(self, dimensions: int) -> None:
        self.dimensions = dimensions
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letter_or_zero = np.where(
            np.char.isalpha(code_points.view("U1")), code_points, 0
        ).astype(np.int64)

    def _trigram_bits(self, trigrams: np.ndarray) -> np.ndarray:
        """Return bit-packed trigram vectors. A set bit represents -1, so XOR is element-wise multiplication."""
        n_words = self.dimensions // 64
        packed = np.zeros((len(trigrams), n_words), np.uint64)
        for position in range(3):
            letters = (trigrams >> (position * CODE_POINT_BITS)) & (
                (1 << CODE_POINT_BITS) - 1
            )
            alphabet, inverse = np.unique(letters, return_inverse=True)
            packed ^= np.roll(
                splitmix64(alphabet[:, None] * n_words + np.arange(n_words)),
                position,
                axis=1,
            )[inverse]
        return packed.view(np.uint8)

    def _add(self, sums: np.ndarray, group_ids: list[int], chunks: list[str]) -> None:
        letters = self._letter_or_zero[
            np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        ]
        sizes = [len(chunk) for chunk in chunks]
        ends = np.cumsum(sizes)
        is_middle = letters != 0
        is_middle[ends - sizes] = is_middle[ends - 1] = False
        codes = (
            (letters[:-2] << 2 * CODE_POINT_BITS)
            | (letters[1:-1] << CODE_POINT_BITS)
            | letters[2:]
        )
        trigrams = pa.array(codes[is_middle[1:-1]]).dictionary_encode()
        groups, rows = np.unique(group_ids, return_inverse=True)
        flat_idx = (
            trigrams.indices.to_numpy() * np.int64(len(groups))
            + np.repeat(rows, sizes)[is_middle]
        )
        for start in range(0, len(trigrams.dictionary), TRIGRAMS_PER_STEP):
            bits = self._trigram_bits(
                trigrams.dictionary.to_numpy()[start : start + TRIGRAMS_PER_STEP]
            )
            size = len(bits) * len(groups)
            counts = (
                np.bincount(flat_idx[flat_idx < size], minlength=size)
                .reshape(len(bits), -1)
                .astype(np.float32)
            )
            flat_idx = flat_idx[flat_idx >= size] - size
            blocks = (
                slice(i, i + TRIGRAMS_PER_PRODUCT)
                for i in range(0, len(bits), TRIGRAMS_PER_PRODUCT)
            )
            n_negative = sum(
                counts[block].T @ np.unpackbits(bits[block], axis=1).astype(np.float32)
                for block in blocks
            )
            sums[groups] += (counts.sum(axis=0)[:, None] - 2 * n_negative).astype(
                np.int64
            )

    def bundle(
        self, texts: Iterable[str], group_ids: Iterable[int], n_groups: int
    ) -> np.ndarray:
        """Return the sum of trigram vectors per group, with one trigram centred on each letter of its texts.

        All non-letter characters are treated as the same word boundary.
        """
        sums = np.zeros((n_groups, self.dimensions), np.int64)
        pending_ids = []
        pending_chunks = []
        pending_chars = 0
        for group_id, text in zip(group_ids, texts):
            padded = f" {text.lower()} "
            for start in range(0, len(padded) - 2, CHARS_PER_STEP):
                pending_ids.append(group_id)
                pending_chunks.append(padded[start : start + CHARS_PER_STEP + 2])
                pending_chars += len(pending_chunks[-1])
                if pending_chars >= CHARS_PER_STEP:
                    self._add(sums, pending_ids, pending_chunks)
                    pending_ids = []
                    pending_chunks = []
                    pending_chars = 0
        if pending_chunks:
            self._add(sums, pending_ids, pending_chunks)
        return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels, with one row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between unrelated vectors."""
        return 3 / math.sqrt(self.prototypes.shape[1])

    def nearest(self, vectors: np.ndarray) -> pa.StructArray:
        cosines = _l2_normalize(vectors) @ _l2_normalize(self.prototypes).T
        # Column 0 is UNDETERMINED, selected only if the text has no letters or there are no language profiles.
        label_idx = np.column_stack(
            [np.where(vectors.any(axis=1), -2, 2), cosines]
        ).argmax(axis=1)
        labels = pa.array([UNDETERMINED, *self.languages]).take(label_idx)
        scores = pa.array(cosines.max(axis=1, initial=0).clip(0, 1))
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_language_profiles(
    labelled_docs: DataFrame, dimensions: int = 2048
) -> LanguageProfiles:
    """Fit one prototype per language from the full ``text`` of every row with a non-null ``lang``.

    Integer sums make the result independent of partitioning.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, totals = _TrigramEncoder(dimensions), {}
        for batch in split_batches_by_size(batches):
            labels = batch["lang"].dictionary_encode()
            if (
                len(totals.keys() | set(to_python_list(labels.dictionary)))
                > MAX_LANGUAGES
            ):
                raise ValueError(
                    f"the lang column holds more than {MAX_LANGUAGES} languages"
                )
            sums = encoder.bundle(
                to_python_list(batch["text"]),
                labels.indices.to_numpy(),
                len(labels.dictionary),
            )
            for lang, vector in zip(to_python_list(labels.dictionary), sums):
                totals[lang] = totals.get(lang, 0) + vector
        if totals:
            yield pa.record_batch(
                {"lang": list(totals), "vector": list(totals.values())}
            )

    texts = labelled_docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text()
    )
    dim_sums = texts.mapInArrow(
        sum_partition, "lang string, vector array<long>"
    ).select("lang", F.posexplode("vector"))
    dim_sums = dim_sums.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    vectors = dim_sums.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    )
    rows = vectors.take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"the lang column holds more than {MAX_LANGUAGES} languages")
    prototypes = {lang: vector for lang, vector in sorted(rows) if any(vector)}
    return LanguageProfiles(
        tuple(prototypes),
        np.array(list(prototypes.values()), np.int64).reshape(-1, dimensions),
    )


def predict_language(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    """Return a struct column of ``lang_pred`` and ``score``, computed from the ``text`` column alone."""
    shared_profiles = share(spark, profiles)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _TrigramEncoder(shared_profiles.value.prototypes.shape[1])
        for texts in batches:
            chunks = (
                texts.slice(start, TEXTS_PER_STEP)
                for start in range(0, max(len(texts), 1), TEXTS_PER_STEP)
            )
            vectors = (
                encoder.bundle(to_python_list(chunk), range(len(chunk)), len(chunk))
                for chunk in chunks
            )
            yield pa.concat_arrays(
                [shared_profiles.value.nearest(chunk) for chunk in vectors]
            )

    return F.arrow_udf(predict, "lang_pred string, score double")(sanitized_text())


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every (``doc_id``, ``text``) row, including duplicates.

    The score is the cosine similarity to the nearest prototype, clipped at 0; ties go to the first label.
    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if ``profiles`` is empty.
    """
    predictions = docs.select(
        "doc_id", predict_language(docs.sparkSession, profiles).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame, profiles: LanguageProfiles, allowlist: Iterable[str] | None = None
) -> DataFrame:
    """Keep rows whose predicted language is in ``allowlist`` and scores above chance.

    By default, every language in ``profiles`` is allowed. All columns are preserved.
    """
    prediction = predict_language(docs.sparkSession, profiles)
    languages = [
        lang
        for lang in (profiles.languages if allowlist is None else allowlist)
        if lang != UNDETERMINED
    ]
    return docs.filter(
        prediction["lang_pred"].isin(languages)
        & (prediction["score"] > profiles.chance_score)
    )
