"""Test parity with the tokenizer library, codec and token file round trips, and corruption detection."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from daicho.llm import queries
from daicho.llm.rans import (
    CHUNK_SIZE,
    TOTAL_FREQUENCY,
    RansCodec,
    CorruptFrameError,
    scale_frequencies,
)
from daicho.llm.token_files import read_token_files, write_token_files
from daicho.llm.tokenizing import tokenize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_by_id,
    create_documents_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import bag

TOKEN_IDS = np.random.default_rng(0).zipf(1.3, 3 * CHUNK_SIZE + 77) % 70_000
CODER = RansCodec(scale_frequencies(np.bincount(TOKEN_IDS)))


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("counts", [[0], [5], [0, 10**17, 1, 0, 1], [1] * 1000])
def test_scaled_frequencies_sum_to_total_and_cover_observed_ids(counts):
    frequencies = scale_frequencies(np.array(counts))
    assert frequencies.sum() == TOTAL_FREQUENCY
    assert (frequencies[np.array(counts) > 0] > 0).all()


@pytest.mark.parametrize(
    "count", [0, 1, 31, 33, CHUNK_SIZE, CHUNK_SIZE + 1, len(TOKEN_IDS)]
)
def test_encode_decode_round_trip(count):
    assert (
        CODER.decode(CODER.encode(TOKEN_IDS[:count])).tolist()
        == TOKEN_IDS[:count].tolist()
    )


def test_frame_size_is_close_to_entropy():
    probabilities = np.bincount(TOKEN_IDS)[TOKEN_IDS] / len(TOKEN_IDS)
    assert len(CODER.encode(TOKEN_IDS)) < 1.02 * -np.log2(probabilities).sum() / 8
    single_symbol_codec = RansCodec(scale_frequencies(np.array([0, 9])))
    assert (
        single_symbol_codec.decode(
            single_symbol_codec.encode(np.ones(50_000, int))
        ).tolist()
        == [1] * 50_000
    )


@pytest.mark.parametrize(
    ("start", "end"),
    [
        (5, 9),
        (CHUNK_SIZE - 1, CHUNK_SIZE + 1),
        (CHUNK_SIZE, CHUNK_SIZE),
        (98_304, 10**9),
    ],
)
def test_decoding_can_start_at_any_checkpoint(start, end):
    assert (
        CODER.decode(CODER.encode(TOKEN_IDS), start, end).tolist()
        == TOKEN_IDS[start:end].tolist()
    )


# The frames are intentionally corrupted for this test.
def test_corruption_is_detected_and_isolated_to_its_chunk():
    frame = bytearray(CODER.encode(TOKEN_IDS))
    frame[2000] ^= 1
    for corrupt_frame in (frame, frame[:-8], b""):
        with pytest.raises(CorruptFrameError, match="frame does not match"):
            CODER.decode(bytes(corrupt_frame))
    frame_with_valid_crc = bytes(frame[:-4]) + struct.pack("<I", zlib.crc32(frame[:-4]))
    with pytest.raises(CorruptFrameError, match="decoded ids"):
        CODER.decode(frame_with_valid_crc)
    assert (
        CODER.decode(frame_with_valid_crc, CHUNK_SIZE).tolist()
        == TOKEN_IDS[CHUNK_SIZE:].tolist()
    )


def test_codec_requires_matching_frequency_table():
    other_codec = RansCodec(scale_frequencies(np.array([1, 0, 1])))
    with pytest.raises(CorruptFrameError, match="another frequency table"):
        other_codec.decode(CODER.encode(TOKEN_IDS[:10]))
    with pytest.raises(ValueError, match="no frequency"):
        other_codec.encode(np.array([1]))


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_library_encoding_of_full_text(spark, name, monkeypatch):
    monkeypatch.setattr("daicho.llm.tokenizing.CHUNK_SIZE", 5000)
    monkeypatch.setattr("daicho.llm.tokenizing.REMEMBERED_WORDS", 300)
    rng = random.Random(0)
    fragments = [
        *"ab1 \n\t\r.,'!é… \u0085 　 \x1f🙂",
        " ",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ]
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(name))
    actual = collect_by_id(
        tokenize(
            with_conflicting_columns(
                create_documents_df(spark, make_document_rows(texts))
            ),
            queries.resolve_tokenizer_path(name),
        )
    )
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(actual[doc_id]["ids"], f"<u{actual[doc_id]['id_bytes']}")
        assert (
            ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
        ), repr(text)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write a multi-file, multi-block token dataset and return its path and sorted rows with start offsets."""
    rows = [
        (None, [7]),
        *((doc_id, TOKEN_IDS[doc_id : 4 * doc_id].tolist()) for doc_id in range(60)),
        (59, [0]),
        (59, [0]),
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0], pack_token_ids(row[1])))
    path = tmp_path_factory.mktemp("tokens") / "files"
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    session = spark.newSession()
    session.conf.set(conf_key, "false")
    table = pa.table(
        {
            "doc_id": [doc_id for doc_id, _ in rows[::-1]],
            "ids": [pack_token_ids(ids) or None for _, ids in rows[::-1]],
        }
    )
    tokens_df = session.createDataFrame(table).selectExpr("*", "4 AS id_bytes")
    write_token_files(with_conflicting_columns(tokens_df), str(path), block_bytes=800)
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    return path, [
        (doc_id, offset, pack_token_ids(ids))
        for (doc_id, ids), offset in zip(rows, offsets, strict=False)
    ]


def test_token_files_are_sorted_and_support_range_reads(spark, written):
    path, rows = written
    files = sorted(path.glob("blocks/*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for block in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, *_ in rows]
    assert bag(read_token_files(spark, str(path))) == dict.fromkeys(rows, 1)
    assert bag(read_token_files(spark, str(path), between=(3, 20))) == dict.fromkeys(
        rows[4:22], 1
    )


# Copies of the files are intentionally corrupted for this test.
@pytest.mark.parametrize(
    ("column", "change"),
    [("offset", "offset + 1"), ("frame", "overlay(frame, x'FF', 20)")],
)
def test_corrupt_block_fails_job(spark, written, tmp_path, column, change):
    for table in ("frequencies", "parts", "blocks"):
        df = spark.read.parquet(str(written[0] / table))
        df = df.selectExpr(
            *(f"{change} AS {name}" if name == column else name for name in df.columns)
        )
        df.write.parquet(str(tmp_path / table))
    with pytest.raises(Exception, match="does not match its checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_files_query_matches_library_encoding(spark, corpus, no_documents):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    expected, offset = {}, 0
    for row in sorted(read_rows(corpus), key=lambda row: row["doc_id"]):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        expected[row["doc_id"], offset, len(ids), zlib.crc32(pack_token_ids(ids))] = 1
        offset += len(ids)
    assert bag(queries.token_files(spark, corpus)) == expected
    assert queries.token_files(spark, no_documents).count() == 0
