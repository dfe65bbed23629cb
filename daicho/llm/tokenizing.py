"""Document tokenization with the ``tokenizers`` library.

A byte-level tokenizer never merges across word boundaries, so texts are split into words and each word's token
ids are cached. This produces the same ids about ten times as fast. All other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from daicho.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from daicho.llm.tasks import select_id_and_text, map_chunks, cache_per_worker

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 64
CHUNK_SIZE = 6 << 20

# Byte class flags for word boundary detection: space or newline, punctuation, letter, and any visible character.
_GAP, _MARK, _LETTER, _VISIBLE = 1, 2, 2, 1
_BOUNDARY_RIGHT_FLAGS = np.array(
    [_GAP * (byte in b" \n") + _MARK * (byte in b".,;:!?") for byte in range(256)],
    np.uint8,
)
_BOUNDARY_LEFT_FLAGS = np.array(
    [
        _VISIBLE * (byte > 0x20) + _LETTER * bytes([byte]).isalpha()
        for byte in range(256)
    ],
    np.uint8,
)


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Tokenize each document into ``ids``, appending ``end_id`` if given.

    Ids are little-endian unsigned integers of ``id_bytes`` bytes each: 2 if the whole vocabulary fits, otherwise 4.
    The tokenizer adds no special tokens. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession,
        _WordEncoder if _preserves_word_boundaries(tokenizer_json) else _Encoder,
        tokenizer_json,
    )
    max_id = max(end_id or 0, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_id < 1 << 16 else 4

    def encode(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = get_encoder().encode(chunk["text"])
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "ids": to_binary_array(ids.astype(f"<u{id_bytes}"), offsets),
            }
        )

    cleaned_docs = select_id_and_text(docs).withColumn(
        "text", make_valid_utf8(coalesce("text", lit("")))
    )
    return map_chunks(
        cleaned_docs, encode, "doc_id long, ids binary", CHUNK_SIZE
    ).withColumn("id_bytes", lit(id_bytes))


def _preserves_word_boundaries(tokenizer_json: str) -> bool:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]

    def is_split_safe(token: dict) -> bool:
        has_boundary = _find_word_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
        return (
            not (
                has_boundary
                or token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
            )
            and token["content"].isascii()
        )

    return (
        {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer.items()
        and model.get("type") == "BPE"
        and not any(map(config.get, ("normalizer", "truncation", "padding")))
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where a space or newline follows a visible character, or punctuation follows a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        _BOUNDARY_LEFT_FLAGS[data[:-1]] & _BOUNDARY_RIGHT_FLAGS[data[1:]]
    )
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes, so characters that do are never treated as visible.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_boundary


class _Encoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        ids = [self._ids_of(text) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _ids_of(self, text: str) -> Sequence[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class _WordEncoder(_Encoder):
    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token string has one character per byte.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        # Dictionary encoding assigns indices in order of first occurrence, so cached words keep their indices.
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
        )
        # Cache the words seen first, which tend to be the most frequent.
        self._words, self._word_ids = (
            dict_encoded.dictionary[:REMEMBERED_WORDS],
            word_ids[:REMEMBERED_WORDS],
        )
        ids, id_offsets = flatten_bytes(
            word_ids.take(dict_encoded.indices[num_cached:])
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Adjacent words that the tokenizer would split anyway are batched into one call."""
        data, offsets = flatten_bytes(words)
        is_batch_boundary = ~_find_word_boundaries(data)[offsets]
        is_batch_boundary[::WORDS_PER_CALL] = True
        ids, _ = super().encode(
            to_binary_array(data, offsets[is_batch_boundary]).cast(pa.string())
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
