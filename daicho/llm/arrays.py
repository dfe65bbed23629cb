"""Helpers for ragged arrays (flat values plus offsets), which tasks use to represent a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(8)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rehash(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each key with the independent hash function selected by ``seed``."""
    return mix64(keys + np.uint64(int(GOLDEN_RATIO_64) * (seed + 1) % 2**64))


def scale_to_range(hashes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Map hashes uniformly to integers in ``[0, sizes)``, preserving order. ``sizes`` must fit in 32 bits."""
    return ((hashes >> 32) * np.asarray(sizes, np.uint64) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def span_indices(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. ``np.unique`` uses hashing instead and is several times slower on random keys."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray, missing: pa.Array | None = None
) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``, using ``missing`` as the null mask."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=missing)


def null_unless(condition: np.ndarray | pa.Array, values: pa.Array) -> pa.Array:
    """Null out ``values`` where ``condition`` is false. Arrow's ``if_else`` with a null corrupts sliced string arrays."""
    return values.take(pa.array(np.arange(len(values)), mask=~np.asarray(condition)))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list column. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = (lengths >> 3) + 1
    offsets = lengths_to_offsets(block_counts)
    block_indices = span_indices(0, block_counts)
    blocks = uint64_view[np.repeat(starts, block_counts) + 8 * block_indices]
    blocks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[lengths & 7]
    block_hashes = mix64(
        mix64(blocks) + (block_indices + 1).view(np.uint64) * GOLDEN_RATIO_64
    )
    return mix64(segment_sums(block_hashes, offsets) + lengths.astype(np.uint64))
