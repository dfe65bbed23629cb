"""Language identification with a byte-level convolutional neural network.

The network is trained on a bounded sample of labelled windows. For inference, each text is split into overlapping
windows of the same length that cover all its bytes, and their predicted probabilities are averaged. Only the
training sample is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    substring,
    xxhash64,
)

from daicho.llm.arrays import flatten_bytes, lengths_to_offsets, span_indices
from daicho.llm.byte_cnn import ByteCNN, train_network
from daicho.llm.tasks import select_id_and_text, map_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class TrainingConfig:
    """Network hyperparameters and training sample limits.

    The sample holds about ``documents_per_language`` documents per language and at most ``most_documents`` in
    total. Each contributes ``windows_per_document`` windows of ``window`` bytes, for at most 50 MB by default.
    """

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 32
    documents_per_language: int = 1000
    most_documents: int = 50_000
    windows_per_document: int = 8
    steps: int = 400
    batch: int = 48
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteCNN | None
    training: TrainingConfig


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on documents with a non-null ``lang`` and at least one letter. The same rows produce the same model."""
    sample = _sample_windows(docs, config).toArrow()
    if not len(sample):
        return LanguageModel([], None, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flatten_bytes(sample["windows"].combine_chunks().flatten())
    windows = _extract_windows(data, offsets[:-1], np.diff(offsets), config.window)
    labels = np.repeat(labels, config.windows_per_document)
    network = train_network(
        windows,
        labels,
        config.widths,
        config.filters,
        config.steps,
        config.batch,
        config.seed,
    )
    return LanguageModel(languages.tolist(), network, config)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's most likely language (``lang_pred``) and its mean probability (``score``).

    Ties go to the language that sorts first. Texts that are null or contain no letters get ``und`` and a score of
    0, as do all texts if the model had no training data. Long texts are not truncated, duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    rows = select_id_and_text(docs, _has_letter().alias("has_letter"))
    if model.network is None:
        return rows.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    window_size = model.training.window
    stride = window_size - max(model.training.widths) + 1

    def predict_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(chunk["text"])
        lengths = np.diff(offsets)
        last_starts = np.maximum(lengths - window_size, 0)
        n_windows = -(-last_starts // stride) + 1
        starts = np.minimum(
            stride * span_indices(0, n_windows), np.repeat(last_starts, n_windows)
        )
        windows = _extract_windows(
            data,
            np.repeat(offsets[:-1], n_windows) + starts,
            np.repeat(lengths, n_windows),
            window_size,
        )
        mean_probs = (
            np.add.reduceat(
                model.network.probabilities(windows), lengths_to_offsets(n_windows)[:-1]
            )
            / n_windows[:, None]
        )
        has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": pa.array([UNDETERMINED, *model.languages]).take(
                    has_letter * (mean_probs.argmax(axis=1) + 1)
                ),
                "score": has_letter * np.minimum(mean_probs.max(axis=1), 1),
            }
        )

    return map_chunks(
        rows, predict_chunk, "doc_id long, lang_pred string, score double"
    )


def _has_letter() -> Column:
    return col("text").cast("string").rlike(r"\p{L}").eqNullSafe(True)


def _sample_windows(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample documents by hash, stratified by ``lang``, and extract evenly spaced ``windows`` from each."""
    labelled = select_id_and_text(docs, col("lang").cast("string").alias("lang"))
    labelled = labelled.filter(col("lang").isNotNull() & _has_letter())
    lang_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    quota = min(
        config.documents_per_language, config.most_documents / max(len(lang_counts), 1)
    )
    sample_rates = map_from_arrays(
        lit([*lang_counts]).cast("array<string>"),
        lit([quota / count for count in lang_counts.values()]),
    )

    text_bytes = col("text").cast("binary")
    n_windows = config.windows_per_document
    stride = greatest(length(text_bytes) - config.window, lit(0)) / max(
        n_windows - 1, 1
    )
    windows = array(
        *(
            substring(text_bytes, (stride * i).cast("int") + 1, config.window)
            for i in range(n_windows)
        )
    )
    return (
        labelled.withColumn(
            "draw", xxhash64(lit(config.seed), "doc_id", "text") / 2.0**64 + 0.5
        )
        .filter(col("draw") <= sample_rates[col("lang")])
        .select("draw", "lang", windows.alias("windows"))
        .orderBy("draw", "lang")
        .limit(config.most_documents)
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    """Extract ``window_size`` bytes at each start offset, ASCII-lowercased and zero-padded beyond each row's length."""
    windows = _LOWER_CASE[
        sliding_window_view(
            np.append(data, np.zeros(window_size, np.uint8)), window_size
        )[starts]
    ]
    windows[np.arange(window_size) >= lengths[:, None]] = 0
    return windows
