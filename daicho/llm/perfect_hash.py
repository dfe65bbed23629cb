"""Key counts indexed by a minimal perfect hash, without storing the keys (Limasset et al., SEA 2017).

Each level is a bit array. Keys that do not collide set their bit, and colliding keys fall through to the next
level. A key's slot is its bit's rank (the number of set bits before it), so n keys map exactly to slots 0 to n - 1.

A shard is an array of 64-bit cells with this layout:

- the number of keys;
- for each level, its cell count and then its cells: the cumulative rank in the high half, 32 level bits in the low;
- a 0 that terminates the levels;
- a 16-bit fingerprint per slot, then a 16-bit count per slot, with leading padding to fill whole cells.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from daicho.llm.arrays import lengths_to_offsets, rehash, scale_to_range

LEVEL_BITS_PER_KEY = 2
MAX_COUNT = 0xFFFF


def build_table(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build the serialized table for distinct ``keys``, under five bytes per key. Counts are capped at ``MAX_COUNT``."""
    parts, remaining_keys = [[len(keys)]], keys
    for level in count():
        num_cells = -(-len(remaining_keys) * LEVEL_BITS_PER_KEY // 32)
        parts.append([num_cells])
        if not num_cells:
            break
        positions = scale_to_range(rehash(remaining_keys, level), 32 * num_cells)
        is_unique = np.bincount(positions, minlength=32 * num_cells) == 1
        bits = np.packbits(is_unique, bitorder="little").view("<u4")
        ranks = (
            len(keys)
            - len(remaining_keys)
            + lengths_to_offsets(np.bitwise_count(bits))[:-1]
        )
        parts.append(ranks << 32 | bits)
        remaining_keys = remaining_keys[~is_unique[positions]]
    cells = np.concatenate(parts).astype("<u8")
    payload = np.empty((2, len(keys)), "<u2")
    slots = find_slots(cells, np.zeros(len(keys), np.int64), keys)
    payload[0, slots], payload[1, slots] = _fingerprints(keys), np.minimum(
        counts, MAX_COUNT
    )
    return cells.tobytes() + bytes(-payload.nbytes % 8) + payload.tobytes()


def find_slots(cells: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's slot, given its shard's start offset. A missing key gets -1 or an arbitrary slot."""
    slots = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    level_offsets = starts + 1
    for level in count():
        has_level = cells[level_offsets] > 0
        pending = pending[has_level]
        level_offsets = level_offsets[has_level]
        if not len(pending):
            return slots
        level_sizes = cells[level_offsets]
        positions = scale_to_range(rehash(keys[pending], level), 32 * level_sizes)
        cell_values = cells[level_offsets + 1 + (positions >> 5)].view(np.int64)
        bit_mask = 1 << (positions & 31)
        is_hit = cell_values & bit_mask != 0
        slots[pending[is_hit]] = (
            (cell_values >> 32) + np.bitwise_count(cell_values & (bit_mask - 1))
        )[is_hit]
        pending = pending[~is_hit]
        level_offsets = (level_offsets + 1 + level_sizes.view(np.int64))[~is_hit]


def probe_counts(
    cells: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's count. Missing keys get 0, except for fingerprint false positives (1 in 65,536)."""
    slots = find_slots(cells, starts, keys)
    cells_u16 = cells.view("<u2")
    num_keys = cells[starts].view(np.int64)
    count_idx = 4 * ends - num_keys + slots
    return np.where(
        (slots >= 0) & (cells_u16[count_idx - num_keys] == _fingerprints(keys)),
        cells_u16[count_idx],
        0,
    )


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint16)
