"""Words and word shingles of a text, hashed with XXH64."""

from __future__ import annotations

import numpy as np
import xxhash


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, with A-Z in lower case; ASCII white space parts words."""
    return text.encode().lower().split() if text else []


def shingle_hashes(words: list[bytes], size: int, seed: int = 42) -> np.ndarray:
    """The hash of each run of ``size`` words, repeats included.

    Fewer words give one hash of the whole sequence; no words give none.
    """
    if not words:
        return np.zeros(0, np.uint64)
    joined, hash_of = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= size:
        return np.array([hash_of(joined, seed)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-size] + 1).tolist()]
    return np.array([hash_of(joined[a:b], seed) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)], np.uint64)
