"""SimHash fingerprints of whole texts."""

from __future__ import annotations

import struct

import numpy as np
import xxhash

SEED = 42
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 17


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit fingerprint, as a signed integer, of a UTF-8 text.

    The text's ASCII letters are lower-cased and it is split at ASCII white space. Every run of ``shingle_words`` words
    is hashed, repeats included; a shorter text is one shingle. A bit is set if it is set in over half the hashes. A
    text without words has the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest, joined = xxhash.xxh64_digest, b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.concatenate(([0], ends[:-1] + 1))
    if (extra := shingle_words - 1) and len(words) > extra:
        first, ends = first[:-extra], ends[extra:]
    elif extra:
        first, ends = first[:1], ends[-1:]
    total = np.zeros(64, np.int64)
    for at in range(0, len(first), BLOCK):
        spans = zip(first[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist(), strict=True)
        hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in spans]), np.uint8)
        total += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return struct.unpack(">q", np.packbits(2 * total > len(first)).tobytes())[0]
