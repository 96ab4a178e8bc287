"""Arrow and numpy helpers that take many texts at once apart into words.

Words are runs of characters other than ASCII white space. A batch of texts is
kept flat: the words of all texts in one array, plus the place where each text
starts, so that later steps are array operations instead of loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of a batch of texts: ``codes[starts[i]:starts[i + 1]]`` are those of text i."""

    codes: np.ndarray  # place of each word in ``distinct``
    distinct: pa.Array
    starts: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Split every text into words; a null text has none. ``lower`` lower-cases A-Z only."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = pc.fill_null(pc.list_flatten(lists), "")
    filled = np.asarray(pc.greater(pc.binary_length(flat), 0))
    lengths = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
    ends = np.concatenate([[0], np.cumsum(filled)])[np.concatenate([[0], np.cumsum(lengths)])]
    encoded = flat.filter(pa.array(filled)).dictionary_encode()
    return Words(np.asarray(encoded.indices), encoded.dictionary, ends.astype(np.int64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of the ``size`` words from each word on, and whether they lie in one text."""
    own = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False) if len(words.distinct) else np.zeros(0, np.uint64)
    per_word, n = own[words.codes], len(words.codes)
    hashed = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        hashed[: n - k] = hashed[: n - k] * _MULTIPLIER + per_word[k:]
    ends = np.repeat(words.starts[1:], np.diff(words.starts))
    return mix(hashed), np.arange(n) + size <= ends


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, words compared without ASCII case.

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; a null text or one without words has none.
    """
    words = split(texts, lower=True)
    hashed, whole = shingle_hashes(words, size)
    for start, end in zip(words.starts[:-1], words.starts[1:], strict=True):
        if end - start >= size:
            yield np.unique(hashed[start:end][whole[start:end]])
        elif end > start:
            sequence = " ".join(words.distinct.take(pa.array(words.codes[start:end])).to_pylist())
            yield mix(pd.util.hash_array(np.array([sequence], object), categorize=False))
        else:
            yield np.zeros(0, np.uint64)
