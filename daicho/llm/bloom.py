"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level up to that
level. Lookups probe successive levels until the first miss, so they may overestimate but never underestimate.
All bits of an insertion are stored in one 64-bit cell, so each probe needs a single memory access.
"""

from __future__ import annotations

import math

import numpy as np

from daicho.llm.arrays import rehash, scale_to_range

# These two settings give a false positive rate of about 1 in 90 probes.
BITS_PER_INSERTION = 12
NUM_HASH_FUNCTIONS = 5
MAX_LEVELS = 255


class Quantiser:
    """Quantise counts on a log scale: level 0 for a zero count, then one level per factor of ``base``."""

    def __init__(self, base: float = 2.0):
        if base < 1.2:
            raise ValueError("the base must be at least 1.2")
        self._lowest = np.unique(
            np.ceil(float(base) ** np.arange(math.log(2**62, base)))
        )
        self._typical = np.concatenate(
            [[0], np.sqrt(self._lowest[:-1] * (self._lowest[1:] - 1))]
        )

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._lowest, counts, side="right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate the count for each level as the geometric mean of its lower and upper bounds."""
        return self._typical.take(levels, mode="clip")


def build_filter(keys: np.ndarray, levels: np.ndarray) -> bytes:
    """Build a serialised Bloom filter, sized so that the false positive rate is independent of the number of keys."""
    cells = np.zeros(int(levels.sum()) * BITS_PER_INSERTION // 64 + 1, "<u8")
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        hashes = rehash(keys, level)
        np.bitwise_or.at(cells, scale_to_range(hashes, len(cells)), _bit_masks(hashes))
    return cells.tobytes()


def probe_levels(
    cells: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its corresponding filter, ``cells[start:end]``."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    sizes = (ends - starts).view(np.uint64)
    for level in range(MAX_LEVELS):
        hashes = rehash(keys, level)
        masks = _bit_masks(hashes)
        hits = np.flatnonzero(
            cells[starts + scale_to_range(hashes, sizes)] & masks == masks
        )
        if not len(hits):
            break
        active_indices = active_indices[hits]
        keys = keys[hits]
        starts = starts[hits]
        sizes = sizes[hits]
        levels[active_indices] = level + 1
    return levels


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros_like(hashes)
    for hash_index in range(NUM_HASH_FUNCTIONS):
        masks |= np.uint64(1) << (hashes >> 6 * hash_index & 63)
    return masks
