"""Helpers for locating tokenizer files and encoding each distinct word once instead of at every occurrence."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmatlas.llm.arrays import binary_array, get_byte_buffer

IDS_TYPE = pa.list_(pa.int32())
# Possible lead bytes of a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def split_into_fragments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into roughly word-sized fragments, and return them with the offsets delimiting each text's fragments.

    Splits occur only where word-splitting tokenizers also split, regardless of context: before the last character
    of a whitespace run that is followed by more text, and between an ASCII letter and a comma or full stop.
    """
    data, text_offsets = get_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_non_whitespace = ~np.isin(np.arange(256), list(WHITESPACE_LEAD_BYTES))
    whitespace_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[whitespace_idx] = is_non_whitespace[data[whitespace_idx + 1]]
    punctuation_idx = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    prev_lower = data[punctuation_idx - 1] | 0x20
    is_boundary[punctuation_idx] = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return binary_array(data, offsets).view(
        pa.string()
    ).dictionary_encode(), np.searchsorted(offsets, text_offsets)


def gather_and_flatten(
    lists: pa.ListArray, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists at ``indices``, and remap ``offsets`` from positions in ``indices`` to the flat result."""
    selected = lists.take(indices)
    return selected.values.to_numpy(), selected.offsets.to_numpy()[offsets].astype(
        np.int64
    )


@dataclass
class Lexicon:
    """A cache of token ids by word, stored as Arrow arrays that use a fifth of the memory of a dict."""

    words: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    ids: pa.Array = field(default_factory=lambda: pa.array([], IDS_TYPE))

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of ``words``, which must be distinct, with null for cache misses.

        The hash table is built from the requested words rather than the cached ones.
        """
        query_idx = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[query_idx[query_idx >= 0]] = np.flatnonzero(query_idx >= 0)
        return self.ids.take(pa.array(cache_idx, mask=cache_idx < 0))

    def add(self, words: pa.Array, ids: pa.Array, max_bytes: int) -> None:
        """Cache the words if the total fits in ``max_bytes``. Frequent words appear early, so nothing is evicted."""
        if (
            sum(array.nbytes for array in (self.words, self.ids, words, ids))
            <= max_bytes
        ):
            self.words, self.ids = pa.concat_arrays(
                [self.words, words]
            ), pa.concat_arrays([self.ids, ids])
