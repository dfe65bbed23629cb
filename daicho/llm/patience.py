"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

type Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Words that occur exactly once in each sequence are anchors, and their longest common subsequence is kept.
    Gaps between anchors are aligned the same way, since more words become unique within a smaller range.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_start, text_end, template_start, template_end = gaps.pop()
        # Extend matches outward from adjacent anchors, even if the words are not unique.
        while (
            0 < text_start < text_end
            and template_start < template_end
            and text[text_start] == template[template_start]
        ):
            pairs.append((text_start, template_start))
            text_start, template_start = text_start + 1, template_start + 1
        while (
            text_start < text_end < len(text)
            and template_start < template_end
            and text[text_end - 1] == template[template_end - 1]
        ):
            text_end, template_end = text_end - 1, template_end - 1
            pairs.append((text_end, template_end))
        if text_start == text_end or template_start == template_end:
            continue
        anchors = [
            (text_start + i, template_start + j)
            for i, j in longest_increasing_subsequence(
                _find_anchors(
                    text[text_start:text_end], template[template_start:template_end]
                )
            )
        ]
        if anchors:
            pairs += anchors
            boundaries = [
                (text_start - 1, template_start - 1),
                *anchors,
                (text_end, template_end),
            ]
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in pairwise(boundaries)
            ]
    return sorted(pairs)


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Locate words that occur once in each sequence, falling back to first occurrences of the rarest shared words."""
    text_counts = Counter(text)
    template_counts = Counter(template)
    shared_counts = {
        word: text_counts[word] + template_counts[word]
        for word in text_counts
        if word in template_counts
    }
    min_count = min(shared_counts.values(), default=0)
    return [
        (text.index(word), template.index(word))
        for word, count in shared_counts.items()
        if count == min_count
    ]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with strictly increasing second elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        pile_tops[pile_index : pile_index + 1] = [pair[1]]
        piles[pile_index : pile_index + 1] = [
            (pair, piles[pile_index - 1] if pile_index else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
