"""Detect license texts and notices in documents by aligning them with templates.

Texts are tokenised into ASCII-lowercased runs of letters and digits, so punctuation, comment markers and line
breaks are ignored. Each template is matched within a sliding window of twice its length, so words scattered across
a long document do not add up to a match. Windows with too few template words are pruned for a whole batch at once,
and only the rest are aligned. No shuffle is required.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from statistics import median_low
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, zeroifnull

from daicho.llm.arrays import flatten_bytes, lengths_to_offsets
from daicho.llm.license_templates import TEMPLATES, Template
from daicho.llm.patience import Pair, align
from daicho.llm.tasks import select_id_and_text, map_chunks, cache_per_worker
from daicho.llm.word_hashes import HashedWords, hash_runs

# UTF-8 (lead byte, sequence length) for Latin-1 symbols and for general punctuation and symbols.
_PUNCTUATION = ((0xC2, 2), (0xE2, 3))
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each document's ``matches``, best first, and the ``license`` and ``coverage`` of the best match.

    Coverage is the fraction of a template's words that were aligned. ``start`` (inclusive) and ``end`` (exclusive)
    are zero-based code point offsets. Matches are scored as aligned words minus missing and inserted words; ties go
    to the earlier match, then the earlier template. Where matches overlap, only the best is kept.
    Texts with no match, including null or empty ones, get a null license and a coverage of 0. Long texts are not
    truncated, duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    get_scanner = cache_per_worker(
        docs.sparkSession,
        _LicenseScanner,
        [tuple(template) for template in templates],
        min_coverage,
    )
    scanned = map_chunks(
        select_id_and_text(docs),
        lambda chunk: pa.record_batch(
            {"doc_id": chunk["doc_id"], "matches": get_scanner().scan(chunk["text"])}
        ),
        "doc_id long, matches array<struct<license string, coverage double, start long, end long>>",
    )
    best_match = get("matches", 0)
    return scanned.select(
        "doc_id",
        best_match["license"].alias("license"),
        zeroifnull(best_match["coverage"]).alias("coverage"),
        "matches",
    )


def _hash_normalized_words(texts: pa.Array) -> HashedWords:
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    for lead_byte, length in _PUNCTUATION:
        in_word.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(length),
            False,
            mode="clip",
        )
    return hash_runs(data, offsets, in_word)


class _Match(NamedTuple):
    """A template match spanning word positions ``first`` to ``last`` (inclusive) in a batch."""

    license: str
    coverage: float
    merit: int
    first: int
    last: int


class _TemplateMatcher:
    """Matches one template against a batch of texts, both encoded as token ids."""

    def __init__(
        self, license: str, words: list[int], required: list[int], min_coverage: float
    ):
        self.license = license
        self.words = words
        self.required = set(required)
        self.counts = Counter(words)
        self.needed = max(1, math.ceil(round(min_coverage * len(words), 9)))
        self.width = 2 * len(words)

    def openings(self, positions: np.ndarray) -> np.ndarray:
        """Return the template word ``positions`` that start a window with enough template words to match."""
        ends = positions[self.needed - 1 :]
        return positions[: len(ends)][ends - positions[: len(ends)] < self.width]

    def search(
        self, token_ids: np.ndarray, offsets: np.ndarray, window_starts: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield (text index, match) for each match in the windows beginning at ``window_starts``."""
        next_start = last_match_end = 0
        text_indices = np.searchsorted(offsets, window_starts, side="right") - 1
        for start, text_index in zip(
            window_starts.tolist(), text_indices.tolist(), strict=True
        ):
            if start < next_start:
                continue
            min_start = max(last_match_end, offsets[text_index])
            end = offsets[text_index + 1]
            window = token_ids[start : min(start + self.width, end)].tolist()
            # Advancing by one word adds at most one template word, so skip ahead by the shortfall.
            if (shortfall := self.needed - (Counter(window) & self.counts).total()) > 0:
                next_start = min(start + shortfall, end)
                continue
            pairs = self._align(token_ids, start, end)
            if len(pairs) < len(self.words):
                # The window may have truncated the match, so also try a window centred on it.
                centred_start = (
                    median_low(i - j for i, j in pairs) - len(self.words) // 2
                )
                pairs = max(
                    pairs,
                    self._align(token_ids, max(min_start, centred_start), end),
                    key=len,
                )
            if len(pairs) >= self.needed and self.required <= {
                self.words[j] for _, j in pairs
            }:
                first, last = pairs[0][0], pairs[-1][0]
                missing = len(self.words) - len(pairs)
                inserted = last + 1 - first - len(pairs)
                coverage = len(pairs) / len(self.words)
                yield text_index, _Match(
                    self.license, coverage, len(pairs) - missing - inserted, first, last
                )
                next_start = last_match_end = last + 1
            else:
                next_start = min(start + self.needed - len(pairs), end)

    def _align(self, token_ids: np.ndarray, start: int, end: int) -> list[Pair]:
        return [
            (start + i, j)
            for i, j in align(
                token_ids[start : min(start + self.width, end)].tolist(), self.words
            )
        ]


class _LicenseScanner:
    def __init__(self, templates: Sequence[tuple[str, str, str]], min_coverage: float):
        def hash_words(text: str) -> np.ndarray:
            return _hash_normalized_words(pa.array([text])).hashes

        def encode(text: str) -> list[int]:
            return self._terms.get_indexer(hash_words(text)).tolist()

        self._terms = pd.Index(
            np.unique(hash_words(" ".join(text for _, text, _ in templates)))
        )
        self._patterns = [
            _TemplateMatcher(license, encode(text), encode(required), min_coverage)
            for license, text, required in templates
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = _hash_normalized_words(texts)
        token_ids = self._terms.get_indexer(words.hashes)
        positions = np.flatnonzero(token_ids >= 0)
        known_ids = token_ids[positions]
        matches_by_text = defaultdict(list)
        for matcher in self._patterns:
            window_starts = matcher.openings(
                positions[np.isin(known_ids, matcher.words)]
            )
            for text_index, match in matcher.search(
                token_ids, words.offsets, window_starts
            ):
                matches_by_text[text_index].append(match)

        data, offsets = flatten_bytes(texts)
        results = [[] for _ in range(len(texts))]
        for text_index, matches in matches_by_text.items():
            code_point_offsets = lengths_to_offsets(
                data[offsets[text_index] : offsets[text_index + 1]] & 0xC0 != 0x80
            )
            for match in _select_non_overlapping(matches):
                start, end = code_point_offsets[
                    [words.starts[match.first], words.ends[match.last]]
                    - offsets[text_index]
                ]
                results[text_index].append((match.license, match.coverage, start, end))
        return pa.array(results, pa.list_(_MATCH_TYPE))


def _select_non_overlapping(matches: Sequence[_Match]) -> Iterator[_Match]:
    covered_positions = set()
    for match in sorted(matches, key=lambda match: (-match.merit, match.first)):
        span = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            yield match
