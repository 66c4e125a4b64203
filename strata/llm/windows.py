"""Words of a text, and the positions that its own content selects."""

from __future__ import annotations

import numpy as np
import xxhash

from strata.llm.recent import Recent


def word_hashes() -> Recent:
    """64-bit hash of each word."""
    return Recent(xxhash.xxh64_intdigest, 200_000)


class Words:
    """The words of a text: runs of anything but ASCII white space."""

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        self.joined = b" ".join(self.words)
        ends = np.cumsum(np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1) - 1
        self.ends, self.starts = ends, np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends

    def grams(self, size: int, known: Recent) -> np.ndarray:
        """A hash for every ``size`` consecutive words; there are at least so many."""
        hashes = np.fromiter(map(known.__getitem__, self.words), np.uint64, len(self.words))
        count = len(hashes) - size + 1
        mixed = np.zeros(count, np.uint64)
        for k in range(size):
            mixed = (mixed ^ hashes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed


def minimisers(grams: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes the place of the smallest, the first of equal ones."""
    views = np.lib.stride_tricks.sliding_window_view(grams, width)
    places = np.empty(len(views), np.int64)
    for at in range(0, len(views), 1 << 16):
        places[at : at + (1 << 16)] = views[at : at + (1 << 16)].argmin(1)
    return places + np.arange(len(views))
