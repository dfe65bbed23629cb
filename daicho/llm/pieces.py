"""SentencePiece encoding with sampled segmentations (subword regularisation), and lossless decoding.

Texts are not normalised. Out-of-vocabulary text uses byte fallback, as does a literal U+2581, which represents a
space inside a piece. Every text therefore round-trips exactly. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from daicho.llm.arrays import flatten_bytes, flatten_lists, to_list_array, null_unless
from daicho.llm.piece_lattice import PieceTable
from daicho.llm.tasks import select_id_and_text, map_chunks, cache_per_worker

SPACE_MARKER = "▁"
# Zipf-Mandelbrot offset, added to every rank to flatten the head of the distribution.
ZIPF_RANK_OFFSET = 10


@dataclass(frozen=True)
class PieceModel:
    """The bytes and log probability of each piece id. Byte pieces and control symbols have NaN log probability."""

    surfaces: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: list[int]
    leading_space: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model with byte fallback.

    Unigram models provide log probabilities. BPE models only provide ranks, so theirs are derived from Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(path))
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte pieces, so it cannot encode every text")
    ids = range(model.get_piece_size())
    special_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    is_normal = np.array(
        [not any(check(piece_id) for check in special_checks) for piece_id in ids]
    )
    surfaces = [
        (
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()
            if is_normal[piece_id]
            else b""
        )
        for piece_id in ids
    ]
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    scores = np.where(
        is_normal, [model.get_score(piece_id) for piece_id in ids], np.nan
    )
    if (scores[is_normal] % 1 == 0).all():
        weights = 1 / (np.arange(is_normal.sum()) + ZIPF_RANK_OFFSET)
        scores[is_normal] = np.log(weights / weights.sum())
    return PieceModel(
        surfaces,
        scores,
        byte_ids,
        model.encode("a", out_type=str)[0].startswith(SPACE_MARKER),
    )


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Encode each document as ``piece_ids``, with a ``lossless`` flag for whether they decode to the original text.

    Segmentations are sampled in proportion to their probability to the power ``alpha``; 0 samples uniformly.
    Sampling depends only on the text, ``seed`` and the row's ``key``, so it is deterministic across retries,
    partitionings and duplicate rows. Null keys are valid. Empty text yields no ids, and null text yields null.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    get_table = cache_per_worker(
        docs.sparkSession,
        PieceTable,
        model.surfaces,
        alpha * model.log_probabilities,
        model.byte_ids,
    )
    leading_space = model.leading_space

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts = prefixed = chunk["text"].cast(pa.binary())
        if leading_space:
            prefixed = pc.if_else(
                pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        ids, offsets = get_table().sample(
            *flatten_bytes(prefixed), chunk["seed"].to_numpy().view(np.uint64)
        )
        decoded = _decode(get_table(), ids, offsets, leading_space)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "piece_ids": to_list_array(ids, offsets, missing=texts.is_null()),
                "lossless": pc.equal(decoded, texts).fill_null(True),
            }
        )

    seeded_df = select_id_and_text(docs, xxhash64(lit(seed), key).alias("seed"))
    return map_chunks(
        seeded_df, encode_chunk, "doc_id long, piece_ids array<int>, lossless boolean"
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``piece_ids`` into ``text``.

    A null array yields null. Control symbols, null elements and out-of-vocabulary ids are skipped.
    """
    get_table = cache_per_worker(
        encoded_df.sparkSession,
        PieceTable,
        model.surfaces,
        model.log_probabilities,
        model.byte_ids,
    )
    leading_space = model.leading_space

    def decode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts = _decode(get_table(), *flatten_lists(chunk["ids"]), leading_space)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": null_unless(chunk["ids"].is_valid(), texts),
            }
        )

    valid_ids = F.filter(
        "piece_ids", lambda piece_id: piece_id.between(0, len(model.surfaces) - 1)
    )
    ids_df = encoded_df.select(
        col("doc_id").cast("long").alias("doc_id"), valid_ids.alias("ids")
    )
    return select_id_and_text(
        map_chunks(ids_df, decode_chunk, "doc_id long, text binary", by="ids")
    )


def _decode(
    table: PieceTable, ids: np.ndarray, offsets: np.ndarray, leading_space: bool
) -> pa.Array:
    texts = table.join(ids, offsets)
    if not leading_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
