"""Sets of word shingles and the signatures of their minimum hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from binlake.llm.encoding import Remembered

SEED = 42
#: Minimum hashes in a signature, and the bits kept of each.
HASHES, BITS = 32, 16
_odd = np.random.default_rng(SEED).integers(0, 1 << 63, 64 + HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES, _ORDERS = _odd[:64], _odd[64:, None]
#: Shingles hashed at a time.
BLOCK = 1 << 16


def word_hashes() -> Remembered:
    """64-bit hashes of words; each worker keeps those it has met."""
    return Remembered(lambda word: xxhash.xxh64_intdigest(word, SEED))


def shingle_set(text: bytes, size: int, hashes: Remembered) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as sorted 64-bit numbers.

    ASCII letters are lower-cased, and words lie between ASCII white space. A text of fewer than ``size`` words is one
    shingle, and a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(codes))
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        total += codes[k : k + len(total)] * _PLACES[k]
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """``BITS`` bits of the smallest value that each of ``HASHES`` hash functions takes on a set that isn't empty."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), BLOCK):
        mixed = shingles[at : at + BLOCK]
        mixed = (mixed ^ mixed >> np.uint64(32)) * _PLACES[0]
        np.minimum(least, (_ORDERS * (mixed ^ mixed >> np.uint64(29))).min(axis=1), out=least)
    least = (least ^ least >> np.uint64(31)) * _PLACES[1]  # small values differ in few of their upper bits
    return (least >> np.uint64(64 - BITS)).astype(np.int64)
