"""64-bit hashes of words and word windows (n-grams)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_WINDOW_BATCH_SIZE = 16_384


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


class WindowHasher:
    """Compute `lanes` independent multilinear hashes over `width` consecutive word hashes."""

    def __init__(self, width: int, lanes: int = 1) -> None:
        seeds = [
            b"%d:%d" % (offset, lane)
            for offset in range(width)
            for lane in range(lanes)
        ]
        self._factors = hash_words(seeds).reshape(width, lanes) | np.uint64(1)
        self._offsets = np.arange(width)

    def __call__(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a hash matrix with one row per window start and one column per lane."""
        hashes = np.empty((len(starts), self._factors.shape[1]), np.uint64)
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            hashes[batch] = (
                word_hashes.take(starts[batch, None] + self._offsets) @ self._factors
            )
        return hashes
