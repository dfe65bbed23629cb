"""The words of a batch of texts as 64-bit hashes, within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daicho.llm.arrays import flatten_bytes, hash_spans


class HashedWords(NamedTuple):
    """The words of a batch of texts: where each lies among the batch's bytes, and which belong to each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Hash the words of ``texts`` with A-Z lower-cased."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return hash_runs(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def hash_runs(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> HashedWords:
    """Hash each run of bytes marked ``in_word``. No run reaches from one text into the next."""
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    ends = np.flatnonzero(in_word & ~joined[1:]) + 1
    return HashedWords(
        hash_spans(data, starts, ends - starts),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )
