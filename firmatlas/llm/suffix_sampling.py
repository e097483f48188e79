"""Minimizer sampling of the suffixes a sparse suffix array needs to find every long duplicate substring.

A *window* is a substring of the minimum duplicate length, identified by its start offset. Each window samples its
*minimizer*, the suffix whose leading bytes hash lowest (Grabowski and Raniszewski, 2015). This depends only on the
window's content, so equal windows sample suffixes with the same prefix. About one suffix in 85 covers all windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from firmatlas.llm.arrays import run_start_mask

HASHED_BYTES = 8
WINDOWS_PER_STEP = 1 << 16
SUFFIXES_PER_PART = 1 << 17
OFFSET_MASK = np.uint64((1 << 24) - 1)


class SuffixSample(NamedTuple):
    """Sampled suffixes: their source ``row``, their ``offset``, and the windows ``start:stop`` they represent."""

    row: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    stop: np.ndarray


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling parameters: the minimum duplicate length (``min_bytes``) and the sort key length in bytes (``depth``)."""

    min_bytes: int = 200
    depth: int = 32

    def __post_init__(self) -> None:
        if not HASHED_BYTES <= self.depth <= self.min_bytes <= WINDOWS_PER_STEP:
            raise ValueError(
                f"it must hold that {HASHED_BYTES} <= depth <= min_bytes <= {WINDOWS_PER_STEP}"
            )

    def _lowest_suffixes(self, data: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the minimizer offsets of windows ``start:stop``, relative to ``start``. Ties go to the leftmost."""
        num_candidates = self.min_bytes - self.depth + 1
        prefixes = np.ndarray(
            stop - start + num_candidates - 1, "<u8", data, start, (1,)
        )
        sort_keys = ~prefixes * np.uint64(0x9E3779B97F4A7C15)
        sort_keys &= ~OFFSET_MASK
        sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
            width = width + step
        return (sort_keys & OFFSET_MASK).view(np.int64)

    def sample(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[SuffixSample]:
        """Yield sampled suffixes of concatenated texts in chunks of bounded size. No window crosses a text boundary."""
        num_windows = len(data) - self.min_bytes + 1
        text_stops = bounds[1:] - self.min_bytes + 1
        split_points = np.sort(np.concatenate([bounds, text_stops]))
        buffer, count = [], 0
        for step_start in range(0, num_windows, WINDOWS_PER_STEP):
            step_stop = min(step_start + WINDOWS_PER_STEP, num_windows)
            minimizers = self._lowest_suffixes(data, step_start, step_stop)
            is_run_start = run_start_mask(minimizers)
            is_run_start[
                split_points[
                    slice(*np.searchsorted(split_points, [step_start, step_stop]))
                ]
                - step_start
            ] = True
            starts = step_start + np.flatnonzero(is_run_start)
            rows = np.searchsorted(bounds, starts, "right") - 1
            columns = np.stack(
                [
                    rows,
                    step_start + minimizers[starts - step_start],
                    starts,
                    np.append(starts[1:], step_stop),
                ]
            )
            buffer.append(columns[:, starts < text_stops[rows]])
            count += buffer[-1].shape[1]
            if count >= SUFFIXES_PER_PART or (count and step_stop == num_windows):
                yield SuffixSample(*np.concatenate(buffer, axis=1))
                buffer, count = [], 0
