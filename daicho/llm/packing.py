"""Integer bit packing to reduce the shuffle size of keys and lookup results.

Raw hashes are incompressible, but sorted hashes can be delta-encoded. Truncating them to just enough bits to
keep collisions rare makes the deltas smaller still.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from daicho.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    span_indices,
    run_offsets,
    scale_to_range,
)

RUN_SCHEMA = "shard long, first long, gaps binary"
# A truncated key collides with another key with probability less than 2 ** -SPARE_BITS.
SPARE_BITS = 8

_POWERS_OF_TWO = np.uint64(1) << np.arange(64, dtype=np.uint64)
_HEADER_DTYPE = np.dtype([("length", "<i4"), ("width", "<i2"), ("shift", "<u2")])


def key_mask(expected_keys: int) -> np.uint64:
    """Return a high-bit mask sized for ``expected_keys`` hashes. Collisions may occasionally inflate a count."""
    return np.uint64(2**64 - 2 ** max(0, 64 - expected_keys.bit_length() - SPARE_BITS))


def pack_keys(keys: np.ndarray, num_shards: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """Delta-encode ascending ``keys`` as one run per non-empty shard. Return the runs and their offsets in ``keys``."""
    offsets = run_offsets(scale_to_range(keys, num_shards))
    first_keys = keys[offsets[:-1]]
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[offsets[:-1]] = 0
    runs = {
        "shard": scale_to_range(first_keys, num_shards),
        "first": first_keys.view(np.int64),
        "gaps": pack_numbers(deltas, offsets),
    }
    return pa.record_batch(runs), offsets


def unpack_keys(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``runs``, returning the concatenated keys and the run offsets."""
    deltas, offsets = unpack_numbers(runs["gaps"])
    keys = np.cumsum(deltas, out=deltas)
    keys += np.repeat(
        runs["first"].to_numpy().view(np.uint64) - keys[offsets[:-1]], np.diff(offsets)
    )
    return keys, offsets


def pack_numbers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Bit-pack each sequence of unsigned ``values`` into one binary value. Sequences must be non-empty.

    The encoding uses 64-bit words: a header, then the values with their common leading and trailing zero bits removed.
    """
    values = values.astype(np.uint64)
    used_bits = np.bitwise_or.reduceat(values, offsets[:-1])
    headers = np.empty(len(used_bits), _HEADER_DTYPE)
    headers["length"], headers["shift"] = np.diff(offsets), np.bitwise_count(
        ~used_bits & (used_bits - 1)
    )
    headers["width"] = np.searchsorted(
        _POWERS_OF_TWO, used_bits >> headers["shift"], side="right"
    )
    word_offsets = lengths_to_offsets(
        1 + (np.diff(offsets) * headers["width"] + 63) // 64
    )
    word_indices, bit_offsets = _bit_positions(headers, word_offsets[:-1])
    values >>= np.repeat(headers["shift"], headers["length"])
    buffer = np.zeros(word_offsets[-1] + 2, "<u8")
    np.add.at(buffer, word_indices, values << bit_offsets)
    np.add.at(buffer[1:], word_indices, values >> (64 - bit_offsets))
    buffer[word_offsets[:-1]] = headers.view("<u8")
    return to_binary_array(buffer, word_offsets)


def unpack_numbers(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_numbers``, returning the concatenated values and the sequence offsets."""
    data, byte_offsets = flatten_bytes(packed)
    buffer = np.pad(data.view("<u8"), (0, 2))
    header_indices = byte_offsets[:-1] // 8
    headers = buffer[header_indices].view(_HEADER_DTYPE)
    word_indices, bit_offsets = _bit_positions(headers, header_indices)
    values = buffer[word_indices] >> bit_offsets
    values |= buffer[1:][word_indices] << (64 - bit_offsets)
    values &= np.repeat(
        (1 << headers["width"].astype(np.uint64)) - 1, headers["length"]
    )
    values <<= np.repeat(headers["shift"], headers["length"])
    return values, lengths_to_offsets(headers["length"])


def _bit_positions(
    headers: np.ndarray, header_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the 64-bit word where each value starts and its bit offset within that word."""
    lengths = headers["length"]
    positions = span_indices(0, lengths)
    positions *= np.repeat(headers["width"], lengths)
    positions += np.repeat(64 * (header_indices + 1), lengths)
    return positions >> 6, positions.astype(np.uint8) & 63
