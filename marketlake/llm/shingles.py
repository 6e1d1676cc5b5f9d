"""Word shingles and MinHash signatures of whole texts, for use inside Spark tasks.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text's set holds the 64-bit
hashes of its distinct runs of ``width`` words; a text with fewer words is one shingle of all its words,
and a text without words has an empty set.
"""

from __future__ import annotations

from math import ceil, comb, log

import numpy as np
from xxhash import xxh3_64_intdigest

BLOCK = 512


def _odd_constants(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64) | np.uint64(1)


PLACE_FACTORS = _odd_constants(64, 11)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text; ``width`` is at most 64."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        runs += hashes[place : place + len(runs)] * PLACE_FACTORS[place]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0x9E3779B97F4A7C15)
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


class MinHasher:
    """Signatures of ``bands`` times ``rows`` minima, enough that a pair at ``threshold`` shares a band.

    The number of bands follows from the threshold, the rows of a band and the accepted probability of
    missing a pair whose similarity is exactly the threshold.
    """

    def __init__(self, threshold: float, rows: int, miss: float, seed: int = 7):
        self.rows = rows
        self.bands = ceil(log(miss) / log(1 - threshold**rows)) if threshold < 1 else 1
        self.factors = _odd_constants(self.bands * rows, seed)[:, None]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The 32-bit minimum of every hash function over a non-empty set."""
        least = np.full(len(self.factors), 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), BLOCK):
            np.minimum(least, (self.factors * shingles[start : start + BLOCK]).min(axis=1), out=least)
        return (least >> np.uint64(32)).astype(np.uint32)

    def band_keys(self, signature: np.ndarray) -> list[int]:
        """One signed 64-bit bucket key for each band."""
        parts = signature.reshape(self.bands, self.rows)
        return [xxh3_64_intdigest(part.tobytes(), seed=band) - 2**63 for band, part in enumerate(parts)]


def fewest_matches(compared: int, threshold: float, miss: float) -> int:
    """The fewest equal minima among ``compared`` that leave a pair in the running.

    With a uniform prior, the similarity after m matches of n follows Beta(m + 1, n - m + 1). Its chance of
    being at least the threshold is the chance of at most m successes in n + 1 draws at the threshold; below
    ``miss``, the pair is given up.
    """
    draws, chance = compared + 1, 0.0
    for matches in range(compared + 1):
        chance += comb(draws, matches) * threshold**matches * (1 - threshold) ** (draws - matches)
        if chance >= miss:
            return matches
    return compared
