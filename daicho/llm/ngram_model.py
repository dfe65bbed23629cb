"""An n-gram language model with counts stored in a log-frequency Bloom filter.

Texts are split into words with A-Z lower-cased, followed by an end-of-sequence (EOS) token that also serves as the
first word's history. A null or empty text contains only EOS. Tokens are represented by 64-bit hashes. The filter
uses truncated keys, whose collision rate is below the filter's own error rate.

All n-grams in the training texts are counted. Each order is interpolated with the next lower order::

    P(w | h) = (max(c(h w) - discount, 0) + t(h) * P(w | shorter h)) / (c(h) + t(h))

down to add-one unigrams. This is Witten-Bell smoothing, with t(h), the number of distinct words following a
history, estimated by Heaps' law so the filter only has to store counts. The default discount of 1 prevents a
training text's own n-grams from inflating its score, and n-grams discounted to 0 use no storage. The discounted
probability mass is not redistributed, so with a discount the probabilities sum to less than 1.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from daicho.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    lengths_to_offsets,
    span_indices,
    segment_sums,
)
from daicho.llm.bloom import Quantiser, build_filter, probe_levels
from daicho.llm.counting import count_keys, estimate_num_shards, count_text_bytes
from daicho.llm.packing import key_mask
from daicho.llm.sharded_index import BROADCAST_BYTES, ShardedIndex, write_index
from daicho.llm.tasks import select_id_and_text, cache_per_worker
from daicho.llm.word_hashes import hash_words
from daicho.llm.words import BYTES_PER_WORD
from daicho.operators.joins import join_summary
from daicho.storage.scratch import materialize, materialize_measured

# Heaps' law: a text of n words contains about FACTOR * n ** EXPONENT distinct words.
HEAPS_FACTOR, HEAPS_EXPONENT = 10.0, 0.7
# Upper bound on the number of common words: those with a relative frequency of at least 1 / MOST_COMMON_WORDS.
MOST_COMMON_WORDS = 1 << 22

_EOS_HASH = GOLDEN_RATIO_64


@dataclass(frozen=True)
class SmoothingConfig:
    """Maximum n-gram ``order``, log ``base`` for count quantisation, and ``discount`` for orders above unigrams."""

    order: int = 3
    base: float = 2.0
    discount: int = 1


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the Bloom filter, keyed by hashes truncated with ``mask``, and total and distinct token counts.

    ``vocabulary`` holds each token's full hash (``word``) and exact count (``seen``).
    """

    index: ShardedIndex
    mask: np.uint64
    vocabulary: DataFrame
    smoothing: SmoothingConfig
    tokens: int
    distinct_tokens: int


def train_ngram_model(
    docs: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> NgramModel:
    """Count all n-grams and build the Bloom filter, one shard per group. Empty input produces an empty model."""
    docs = select_id_and_text(docs)
    vocabulary, totals = materialize_measured(
        _count_tokens(docs),
        {"tokens": zeroifnull(F.sum("seen")), "distinct_tokens": count("*")},
    )
    expected_keys = smoothing.order * totals["tokens"]
    num_shards = estimate_num_shards(expected_keys)
    mask = key_mask(expected_keys)
    quantiser = Quantiser(smoothing.base)

    def extract_keys(chunk: pa.RecordBatch) -> np.ndarray:
        return _Ngrams(chunk["text"], smoothing.order, mask).keys

    def build_shard(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
        discounted = np.where(
            keys & _unigram_flag_bit(mask), counts, counts - smoothing.discount
        )
        return {"cells": build_filter(keys, quantiser.levels(discounted))}

    index = write_index(
        count_keys(docs, extract_keys, num_shards, build_shard, "cells binary"),
        num_shards,
        probe_levels,
    )
    return NgramModel(index, mask, vocabulary, smoothing, **totals)


def score_documents(
    docs: DataFrame, model: NgramModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Compute each document's ``n_tokens`` and ``score``, the log10 probability of its full text.

    Also returns two baseline metrics from exact counts: ``n_known``, the number of tokens seen in training, and
    ``base_score``, the log10 probability under add-one unigrams. An empty model scores every text as 0.
    A null or empty text contains only EOS. Duplicate rows are counted and scored separately, other columns are
    ignored, and empty input returns no rows.
    """
    smoothing = model.smoothing
    mask = model.mask
    vocabulary = model.vocabulary
    denominator = model.tokens + model.distinct_tokens + 1
    is_common = col("seen") >= model.tokens / MOST_COMMON_WORDS
    common_arrays = [
        column.to_numpy() for column in vocabulary.where(is_common).toArrow().columns
    ]
    get_common_words = cache_per_worker(docs.sparkSession, _CommonWords, *common_arrays)

    def score_chunk(
        chunk: pa.RecordBatch, ngrams: _Ngrams, levels: np.ndarray
    ) -> pa.RecordBatch:
        scores = np.log10(
            _compute_probabilities(ngrams, levels, smoothing, denominator)
        )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(ngrams.offsets),
                "score": np.add.reduceat(scores, ngrams.offsets[:-1]),
                **get_common_words().split(
                    ngrams.tokens.view(np.int64), ngrams.offsets
                ),
            }
        )

    def prepare_lookup(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, Callable[[np.ndarray], pa.RecordBatch]]:
        ngrams = _Ngrams(chunk["text"], smoothing.order, mask)
        return ngrams.keys, partial(score_chunk, chunk, ngrams)

    schema = "doc_id long, n_tokens long, score double, common_weight double, rare array<long>"
    scored = model.index.answer(
        select_id_and_text(docs), prepare_lookup, schema, broadcast_bytes
    )
    scored = materialize(
        scored.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        )
    )
    # Common words were already looked up within each task, so words frequent in training cannot skew this join.
    rare_tokens = scored.select("row", explode("rare").alias("word"))
    rare_stats = (
        join_summary(rare_tokens, vocabulary.where(~is_common), ["word"], "inner")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("seen") + 1)).alias("rare_weight"),
        )
    )
    log_count_sum = col("common_weight") + zeroifnull("rare_weight")
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - col("n_rare") + zeroifnull("rare_known")).alias("n_known"),
        (log_count_sum - col("n_tokens") * log10(lit(denominator))).alias("base_score"),
        "score",
    )


def _count_tokens(docs: DataFrame) -> DataFrame:
    shard_counts = count_keys(
        docs,
        lambda chunk: _hash_tokens(chunk["text"])[0],
        estimate_num_shards(count_text_bytes(docs) / BYTES_PER_WORD),
        lambda keys, counts: {"word": keys.view(np.int64), "seen": counts},
        "word array<long>, seen array<long>",
    )
    return shard_counts.select(inline(arrays_zip("word", "seen")))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts)
    return np.insert(
        words.hashes, words.offsets[1:], _EOS_HASH
    ), words.offsets + np.arange(len(words.offsets))


def _unigram_flag_bit(mask: np.uint64) -> np.uint64:
    """Return the lowest key bit, which is set for unigrams and clear for higher-order n-grams."""
    return ~mask + 1


class _Ngrams:
    """Hashed n-grams for a batch of texts. ``fits[n - 1]`` marks the positions where an n-gram of length n ends."""

    def __init__(self, texts: pa.Array, order: int, mask: np.uint64):
        self.tokens, self.offsets = _hash_tokens(texts)
        self.fits = (
            span_indices(0, np.diff(self.offsets)) >= np.arange(-1, order - 1)[:, None]
        )
        hashes = self.tokens
        keys = [self.tokens | _unigram_flag_bit(mask)]
        for _ in range(1, order):
            hashes = mix64(np.roll(hashes, 1) * GOLDEN_RATIO_64 + self.tokens)
            keys.append(hashes & ~_unigram_flag_bit(mask))
        self.keys = np.stack(keys)[self.fits] & mask


def _compute_probabilities(
    ngrams: _Ngrams, levels: np.ndarray, smoothing: SmoothingConfig, denominator: int
) -> np.ndarray:
    stored_counts = np.zeros(ngrams.fits.shape)
    stored_counts[ngrams.fits] = Quantiser(smoothing.base).counts(levels)
    lower_order_counts = stored_counts[0]
    probabilities = np.minimum((lower_order_counts + 1) / denominator, 1)
    for discounted, is_valid in zip(stored_counts[1:], ngrams.fits[1:], strict=True):
        history_counts = np.roll(lower_order_counts, 1) * is_valid
        # An n-gram cannot be more frequent than its prefix or suffix, so clipping corrects most Bloom filter errors.
        discounted = np.clip(
            np.minimum(history_counts, lower_order_counts) - smoothing.discount,
            0,
            discounted,
        )
        distinct_successors = (
            HEAPS_FACTOR * np.maximum(history_counts, 1) ** HEAPS_EXPONENT
        )
        probabilities = (discounted + distinct_successors * probabilities) / (
            history_counts + distinct_successors
        )
        lower_order_counts = np.where(
            discounted > 0, discounted + smoothing.discount, 0
        )
    return probabilities


class _CommonWords:
    def __init__(self, words: np.ndarray, counts: np.ndarray):
        self._words = pd.Index(words)
        self._weights = np.append(np.log10(counts + 1), 0)

    def split(self, tokens: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
        """Return each text's sum of log10(count + 1) over common tokens and a list of its remaining tokens."""
        indices = self._words.get_indexer(tokens)
        return {
            "common_weight": np.add.reduceat(self._weights[indices], offsets[:-1]),
            "rare": to_list_array(
                tokens[indices < 0],
                lengths_to_offsets(segment_sums(indices < 0, offsets)),
            ),
        }
