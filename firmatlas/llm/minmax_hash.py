"""Word shingling and min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, two sets have the same minimum with a probability equal to their Jaccard similarity,
and the same holds for the maximum. Keeping both gives two unbiased samples per permutation. The samples are
negatively correlated, so their mean has lower variance than that of two independent permutations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from firmatlas.llm.arrays import (
    binary_array,
    get_byte_buffer,
    list_array,
    to_python_list,
    run_start_mask,
    splitmix64,
)

SHINGLES_PER_STEP = 2048
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near duplicates if the Jaccard similarity of their word shingle sets is at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs at least one word"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingles of each text as sorted 64-bit hashes.

        Splitting on whitespace and lowercasing are ASCII-only. A non-blank text with fewer than ``shingle_words``
        words produces a single shingle.
        """
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(trimmed)
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_python_list(words.dictionary)), np.uint64
        )
        hashes = hashes[words.indices.to_numpy()]
        for (start, stop), n_bytes in zip(
            pairwise(word_lists.offsets.to_numpy()),
            pc.binary_length(trimmed).to_numpy(),
        ):
            width = min(self.shingle_words, stop - start)
            n_shingles = stop - start - width + 1 if n_bytes else 0
            shingles = hashes[start : start + n_shingles].copy()
            for offset in range(start + 1, start + width):
                shingles *= ODD_MULTIPLIER
                shingles += hashes[offset : offset + n_shingles]
            shingles.sort()
            yield shingles[run_start_mask(shingles)]

    def alike(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of near-duplicate pairs, comparing full shingle sets with integer arithmetic."""
        shingle_sets = list(self.shingle_sets(texts))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        text_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
        order = np.argsort(shingles)
        is_run_start = run_start_mask(shingles[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        text_indices = text_indices[order[is_shared]]
        columns = np.cumsum(is_run_start[is_shared]) - 1

        overlap = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
        for first_column in range(
            0, int(columns.max(initial=-1)) + 1, SHINGLES_PER_STEP
        ):
            start, stop = np.searchsorted(
                columns, [first_column, first_column + SHINGLES_PER_STEP]
            )
            incidence = np.zeros(
                (len(shingle_sets), columns[stop - 1] - first_column + 1), np.float32
            )
            incidence[text_indices[start:stop], columns[start:stop] - first_column] = 1
            overlap += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlap, sizes)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (overlap > 0) & (
            overlap * threshold.denominator
            >= (sizes[:, None] + sizes - overlap) * threshold.numerator
        )


def _binomial_quantile(trials: int, p_success: float, quantile: float) -> int:
    """Return the largest k such that P(X < k) <= ``quantile``, where X ~ Binomial(``trials``, ``p_success``)."""
    log_coeffs = accumulate(
        (math.log((trials - k) / (k + 1)) for k in range(trials)), initial=0.0
    )
    pmf = (
        math.exp(
            log_coeff + k * math.log(p_success) + (trials - k) * math.log1p(-p_success)
        )
        for k, log_coeff in enumerate(log_coeffs)
    )
    return sum(cdf <= quantile for cdf in accumulate(pmf))


class MinMaxHasher:
    """Computes LSH signatures, sized so that a pair at the threshold shares no band with probability ``miss_rate``.

    Minima and maxima fill separate bands, so the rows of a band come from independent permutations.
    """

    SCHEMA = "n_shingles long, set_key binary, bands array<long>, sketch binary"

    def __init__(self, similarity: SimilarityConfig, miss_rate: float = 1e-6) -> None:
        threshold = min(similarity.threshold, 0.99)
        self.similarity = similarity
        # Use as many rows per band as possible, up to 8, while a pair at the threshold still collides 25% of the time.
        self.band_rows = max(1, min(8, int(math.log(0.25) / math.log(threshold))))
        self.bands = 2 * math.ceil(
            math.log(miss_rate) / math.log1p(-(threshold**self.band_rows)) / 2
        )
        self.length = self.bands * self.band_rows
        self.least_agreement = _binomial_quantile(self.length, threshold, miss_rate)
        factors, self._shifts = (
            splitmix64(np.arange(self.length)).astype(np.uint32).reshape(2, -1, 1)
        )
        self._factors = factors | np.uint32(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minima of a shingle set under all permutations, followed by its maxima."""
        hashes = (splitmix64(shingles) >> np.uint64(32)).astype(np.uint32)
        minima = np.full(self.length // 2, np.iinfo(np.uint32).max, np.uint32)
        maxima = np.zeros_like(minima)
        for start in range(0, len(hashes), SHINGLES_PER_STEP):
            permuted = self._factors * hashes[start : start + SHINGLES_PER_STEP]
            permuted += self._shifts
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def describe(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's shingle count, set digest, band keys and sketch (the low byte of each signature value)."""
        shingle_sets = list(self.similarity.shingle_sets(texts))
        signatures = np.stack([self.signature(shingles) for shingles in shingle_sets])
        band_keys = splitmix64(np.arange(self.bands))
        for row in range(self.band_rows):
            band_keys = splitmix64(band_keys ^ signatures[:, row :: self.band_rows])
        row_offsets = np.arange(len(shingle_sets) + 1)
        return {
            "n_shingles": pa.array(
                [len(shingles) for shingles in shingle_sets], pa.int64()
            ),
            "set_key": pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ]
            ),
            "bands": list_array(
                band_keys.ravel().view(np.int64), row_offsets * self.bands
            ),
            "sketch": binary_array(
                signatures.astype(np.uint8).ravel(), row_offsets * self.length
            ),
        }

    def may_be_alike(self, sketches: pa.Array) -> np.ndarray:
        """Return a boolean matrix of candidate pairs, whose sketches match in at least ``least_agreement`` positions.

        A pair at the threshold is rejected with probability ``miss_rate``.
        """
        values = get_byte_buffer(sketches)[0].reshape(len(sketches), self.length)
        chunk_starts = range(0, len(values), 32)
        match_counts = [
            (values[start : start + 32, None] == values).sum(axis=2, dtype=np.uint16)
            for start in chunk_starts
        ]
        return np.concatenate(match_counts) >= self.least_agreement
