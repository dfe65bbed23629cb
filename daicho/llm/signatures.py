"""Word shingle sets and their prefix-filter signatures, built from token combinations (Wang et al., SIGMOD 2016).

Shingles are sorted by corpus frequency, rarest first, and grouped into frequency classes. A rare shingle is a
signature on its own. In a frequent class, a signature is a combination of k shingles, which is far more selective
than any single one. To limit the number of combinations, each class is hash-partitioned into bins of a few
shingles, and only shingles in the same bin are combined.

If a set has n shingles in a bin and another set shares no signature from that bin, the other set is missing at
least n - k + 1 of them. The prefix is extended until the sum of these lower bounds exceeds the number of shingles
a similar set can be missing. Similar sets therefore always share a signature, regardless of the frequencies, as
long as all sets use the same frequencies.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from daicho.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    span_indices,
    rehash,
    run_offsets,
    scale_to_range,
    segment_sums,
)
from daicho.llm.word_hashes import hash_words

# Minimum frequency levels for combining shingles into pairs and triples: over 16 and over 512 documents.
CLASS_LEVELS = (5, 10)
SHINGLES_PER_BIN = 3
SKETCH_WORDS = 4


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and the per-text offsets.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = hash_words(texts)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width), 0)
    starts = span_indices(
        words.offsets[:-1] + width * np.arange(len(shingle_counts)), shingle_counts
    )
    hashes = padded[starts]
    for position in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[starts + position]
    hashes = mix64(hashes)
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )


def max_missing_shingles(
    size: int | np.ndarray, threshold: Fraction
) -> int | np.ndarray:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    return size * (threshold.denominator - threshold.numerator) // threshold.denominator


def sketch_sets(
    shingles: np.ndarray, levels: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmap sketch and a slack value for each set.

    The Hamming distance between the sketches of similar sets is at most the sum of their slacks. Each shingle
    that may occur in other sets flips one bit, so the distance is a lower bound on the number of such shingles
    in which two sets differ (Sandes et al., 2020). The slack is a set's share of the difference allowed by the
    threshold, minus the number of shingles unique to that set.
    """
    sizes = np.diff(offsets)
    num_bits = 64 * SKETCH_WORDS
    bit_indices = np.repeat(np.arange(len(sizes)) * num_bits, sizes) + (
        shingles % num_bits
    ).view(np.int64)
    sketches = np.packbits(
        np.bincount(bit_indices[levels > 0], minlength=len(sizes) * num_bits) % 2
    ).view(np.int64)
    # The epsilon prevents rounding errors from dropping a pair exactly at the threshold.
    slacks = (
        sizes * float((1 - threshold) / (1 + threshold))
        - segment_sums(levels == 0, offsets)
        + 1e-6
    )
    return sketches.reshape(-1, SKETCH_WORDS), slacks


def compute_signatures(
    shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return one set's signatures and a size bound for each, given each shingle's frequency level.

    The bound is the size of the largest set that can be similar if this is the first signature the two share.
    A level 0 shingle occurs in no other set, so it counts toward the prefix's missing shingles but is not a signature.
    """
    order = np.argsort(levels, kind="stable")
    shingles, levels, size = shingles[order], levels[order], len(shingles)
    max_missing = max_missing_shingles(size, threshold)
    # Both sets must use the same number of bins, so they use the smaller set's bin count.
    scales = range(math.ceil(threshold * size).bit_length(), size.bit_length() + 1)
    signatures, missing_counts, prefix_complete = zip(
        *(_prefix_signatures(shingles, levels, max_missing, scale) for scale in scales),
        strict=True,
    )
    if not all(prefix_complete):
        # Fall back to single-shingle prefixes to match two sets that both run out of shingles before completing a prefix.
        prefix_indices = np.flatnonzero(levels[: max_missing + 1])
        signatures = (*signatures, shingles[prefix_indices])
        missing_counts = (*missing_counts, prefix_indices)
    overlaps = size - np.concatenate(missing_counts)
    size_bounds = (
        overlaps * (threshold.denominator + threshold.numerator) // threshold.numerator
        - size
    )
    unique_signatures, first_indices = np.unique(
        np.concatenate(signatures), return_index=True
    )
    return unique_signatures, size_bounds[first_indices]


def _prefix_signatures(
    shingles: np.ndarray, levels: np.ndarray, max_missing: int, scale: int
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the prefix signatures, their missing counts, and whether there were enough shingles to complete the prefix.

    A signature's missing count is the minimum number of shingles missing from a set that shares no earlier signature.
    """
    classes = np.searchsorted(CLASS_LEVELS, levels, side="right")
    bin_count = max(1, (1 << scale - 1) // SHINGLES_PER_BIN)
    bins = classes * bin_count + scale_to_range(shingles, bin_count)
    bin_order = np.argsort(bins, kind="stable")
    positions = np.argsort(bin_order)
    rank_in_bin = span_indices(0, np.diff(run_offsets(bins[bin_order])))
    # Each of these shingles completes combinations with earlier shingles in its bin and adds one to the missing count.
    completing_indices = np.flatnonzero(rank_in_bin[positions] >= classes)[
        : max_missing + 1
    ]

    signatures, missing_counts = [], []
    for class_index in range(len(CLASS_LEVELS) + 1):
        missing = np.flatnonzero(
            (classes[completing_indices] == class_index)
            & (levels[completing_indices] > 0)
        )
        hashes = shingles[completing_indices[missing]]
        last_positions = positions[completing_indices[missing]]
        for _ in range(class_index if len(hashes) else 0):
            num_choices = rank_in_bin[last_positions]
            last_positions = span_indices(last_positions - num_choices, num_choices)
            missing = np.repeat(missing, num_choices)
            hashes = (
                np.repeat(rehash(hashes, scale), num_choices)
                + shingles[bin_order[last_positions]]
            )
        signatures.append(hashes)
        missing_counts.append(missing)
    return (
        np.concatenate(signatures),
        np.concatenate(missing_counts),
        len(completing_indices) > max_missing,
    )
