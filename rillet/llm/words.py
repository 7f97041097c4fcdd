"""Words and word shingles of a text as 64-bit hashes, for operators that run in Arrow tasks.

A word is a run of characters other than ASCII white space, with A-Z in lower case. Hashes are
the same in every process, so they can be shuffled, stored and compared.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def split_words(text: str | None) -> list[bytes]:
    """UTF-8 words of the text; ``bytes.lower`` and ``bytes.split`` touch ASCII only."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def chain_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` neighbouring words, in text order."""
    count = max(len(words) - length + 1, 0)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * _FACTOR + words[i:i + count]
    return mix(total)


def shingle_set(text: str | None, length: int = 5) -> np.ndarray:
    """Sorted distinct shingles; a text of fewer words has its whole sequence as its only one."""
    words = word_hashes(split_words(text))
    if not len(words):
        return words
    return np.unique(chain_hashes(words, min(length, len(words))))
