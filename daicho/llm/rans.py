"""Static range asymmetric numeral system (rANS) coding with interleaved lanes (Duda 2013; Giesen 2014).

A block of ids is encoded as one frame, which can be decoded with only the shared frequency table. A frame is split
into chunks. Within a chunk, ids are assigned round-robin to ``LANES`` coders that share one stream of 32-bit
words. Each chunk has a checkpoint, so chunks can be decoded in parallel or individually.

Frame layout (little-endian):

- the magic bytes ``rANS``, the CRC-32 of the frequency table (4 bytes), and the number of ids (8 bytes);
- for each chunk, the position of its first word (4), the CRC-32 of its ids (4), and its lane states (8 each);
- the words;
- the CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from daicho.llm.arrays import lengths_to_offsets

PRECISION_BITS = 20
TOTAL_FREQUENCY = 1 << PRECISION_BITS
LANES, STEPS = 32, 1024
CHUNK_SIZE = LANES * STEPS

_MAGIC = b"rANS"
_HEADER_FORMAT = "<4sIQ"
_CHECKPOINT_DTYPE = np.dtype(
    [("position", "<u4"), ("checksum", "<u4"), ("states", "<u8", LANES)]
)
# Lower bound L of the normalization interval: between steps, L <= state < 2 ** 32 * L.
_STATE_LOWER_BOUND = 1 << 31


class CorruptFrameError(ValueError):
    """Raised when a frame is corrupt or was encoded with a different frequency table."""


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to ``TOTAL_FREQUENCY``, with at least 1 for every nonzero count."""
    seen = counts > 0
    if seen.sum() > TOTAL_FREQUENCY:
        raise ValueError(f"a table holds at most {TOTAL_FREQUENCY} different ids")
    frequencies = seen + (
        counts / max(counts.sum(), 1) * (TOTAL_FREQUENCY - seen.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes frames using a fixed table of per-id frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self._checksum = _checksum(frequencies)
        # An extra id pads the last chunk. Its frequency spans the full range, so it leaves the state unchanged.
        self._filler = len(frequencies)
        self._sizes = np.append(frequencies, TOTAL_FREQUENCY).astype(np.uint64)
        self._starts = np.append(lengths_to_offsets(frequencies)[:-1], 0).astype(
            np.uint64
        )
        self._id_at = np.repeat(
            np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))),
            frequencies,
        )

    def encode(self, ids: np.ndarray) -> bytes:
        num_chunks, num_steps = _chunk_shape(len(ids))
        padded_ids = np.full((num_chunks, num_steps, LANES), self._filler)
        padded_ids.ravel()[: len(ids)] = ids
        states = np.full((num_chunks, LANES), _STATE_LOWER_BOUND, np.uint64)
        words = np.empty(padded_ids.shape, "<u4")
        is_emitted = np.empty(padded_ids.shape, bool)
        for step in reversed(range(num_steps)):
            symbols = padded_ids[:, step].copy()
            frequencies = self._sizes[symbols]
            if not frequencies.all():
                raise ValueError("an id has no frequency in the table")
            is_emitted[:, step] = needs_renorm = (
                states >> (63 - PRECISION_BITS) >= frequencies
            )
            words[:, step] = states
            states >>= needs_renorm * np.uint64(32)
            states += (
                states // frequencies * (TOTAL_FREQUENCY - frequencies)
                + self._starts[symbols]
            )

        checkpoints = np.empty(num_chunks, _CHECKPOINT_DTYPE)
        checkpoints["position"] = lengths_to_offsets(is_emitted.sum(axis=(1, 2)))[:-1]
        checkpoints["checksum"] = _chunk_checksums(ids)
        checkpoints["states"] = states
        header = struct.pack(_HEADER_FORMAT, _MAGIC, self._checksum, len(ids))
        frame = header + checkpoints.tobytes() + words[is_emitted].tobytes()
        return frame + struct.pack("<I", zlib.crc32(frame))

    def decode(
        self, frame: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the ids in the range ``[start, end)``, decoding only the chunks that contain them."""
        num_ids, checkpoints, words = self._open(frame)
        end = num_ids if end is None else min(end, num_ids)
        chunk_start = start - start % CHUNK_SIZE
        checkpoints = checkpoints[start // CHUNK_SIZE : -(-end // CHUNK_SIZE)]
        states = checkpoints["states"].copy()
        last_read = checkpoints["position"][:, None].astype(np.int64) - 1
        padded_ids = np.empty(
            (len(checkpoints), _chunk_shape(num_ids)[1], LANES), "<u4"
        )
        for step in range(padded_ids.shape[1]):
            slots = states & (TOTAL_FREQUENCY - 1)
            padded_ids[:, step] = symbols = self._id_at[slots.view(np.int64)].astype(
                np.intp
            )
            states = (
                self._sizes[symbols] * (states >> PRECISION_BITS)
                + slots
                - self._starts[symbols]
            )
            needs_renorm = states < _STATE_LOWER_BOUND
            last_read = last_read[:, -1:] + np.cumsum(needs_renorm, axis=1)
            states = np.where(
                needs_renorm, states << 32 | words.take(last_read, mode="clip"), states
            )

        ids = padded_ids.ravel()[: num_ids - chunk_start]
        if _chunk_checksums(ids) != checkpoints["checksum"].tolist():
            raise CorruptFrameError("the decoded ids do not match their checksum")
        return ids[start - chunk_start : end - chunk_start]

    def _open(self, frame: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        if (
            not frame.startswith(_MAGIC)
            or struct.pack("<I", zlib.crc32(frame[:-4])) != frame[-4:]
        ):
            raise CorruptFrameError("the frame does not match its checksum")
        _, table_checksum, num_ids = struct.unpack_from(_HEADER_FORMAT, frame)
        if table_checksum != self._checksum:
            raise CorruptFrameError(
                "the frame was written with another frequency table"
            )
        checkpoints = np.frombuffer(
            frame,
            _CHECKPOINT_DTYPE,
            _chunk_shape(num_ids)[0],
            struct.calcsize(_HEADER_FORMAT),
        )
        return (
            num_ids,
            checkpoints,
            np.frombuffer(
                frame,
                "<u4",
                offset=struct.calcsize(_HEADER_FORMAT) + checkpoints.nbytes,
            ),
        )


def _chunk_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of chunks needed for ``num_ids`` ids and the number of steps in the longest chunk."""
    return -(-num_ids // CHUNK_SIZE), min(STEPS, -(-num_ids // LANES))


def _chunk_checksums(ids: np.ndarray) -> list[int]:
    return [
        _checksum(ids[start : start + CHUNK_SIZE])
        for start in range(0, len(ids), CHUNK_SIZE)
    ]


def _checksum(values: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(values, "<u4"))
