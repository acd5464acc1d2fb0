"""64-bit SimHash fingerprints of texts, from word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

# Shingle hashes turned into bits at a time, which bounds memory for very long texts.
BLOCK = 1 << 16


def shingle_hashes(text: str, shingle: int, seed: int) -> np.ndarray:
    """XXH64 of every run of ``shingle`` words, repeats included.

    A-Z is lower-cased and words are split at ASCII white space. A text with
    fewer words counts as one shingle; a text without words has none.
    """
    # On bytes, lower() changes only A-Z and split() cuts only at ASCII white space.
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return np.array([digest(joined, seed)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
    return np.array([digest(joined[a:b], seed) for a, b in spans], np.uint64)


def simhash(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """Each bit is 1 if it is set in over half of the shingle hashes; 0 for a text without words."""
    hashes = shingle_hashes(text or "", shingle, seed)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])
