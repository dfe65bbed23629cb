"""Predefined jobs over a data directory's ``documents`` and ``embeddings`` tables, with production parameters.

Each takes ``(spark, data_dir)``, reads its full table and returns a DataFrame. Constants ending in ``_SQL`` are
DuckDB reference SQL for a result, or for the columns expressible in SQL, and are not designed to scale.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    zeroifnull,
)

from daicho.llm.jaccard import cluster_similar_documents
from daicho.llm.language_id import identify_languages, train_language_model
from daicho.llm.licenses import scan_licenses
from daicho.llm.line_dedup import drop_common_lines
from daicho.llm.mixing import MixConfig, plan_mix
from daicho.llm.neighbours import build_index, search
from daicho.llm.ngram_model import score_documents, train_ngram_model
from daicho.llm.pieces import load_piece_model, sample_pieces
from daicho.llm.quality import evaluate_quality
from daicho.llm.token_files import read_token_files, write_token_files
from daicho.llm.tokenizing import ID_TYPE, tokenize
from daicho.storage.scratch import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TRAINING_MIX = MixConfig(weights=(5, 2, 1), share=1.5, most_copies=2)

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
# Bitwise CRC-32 of the id's digits; the first constant is the reflected polynomial.
_ID_CRC32_SQL = """xor(list_reduce(
    flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295), 4294967295)"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def _is_held_out(folds: int, fold: int = 2) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = train_ngram_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, {_ID_CRC32_SQL} % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}), ' ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, n AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and return a digest of each document's remaining text."""
    cleaned_df = drop_common_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), min_documents=10
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


KEPT_LINES_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines, string_split({_LOWERCASE_TEXT_SQL}, chr(10)) AS lowered
    FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no,
           regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM split),
common AS (SELECT key, true AS dropped FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY doc_id
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and notices in every document, and report the best-matching license."""
    return scan_licenses(read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on three quarters of the labelled documents."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def encode_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    encoded_df = sample_pieces(
        docs, load_piece_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    )
    return encoded_df.withColumn(
        "n_pieces", zeroifnull(array_size("piece_ids")).cast("long")
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of every document, seeded by its id, and check that it decodes to the original text."""
    return encode_pieces(read_documents(spark, data_dir), tokenizer_dir)


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids to compressed files, then read back each document's offset, token count and checksum."""
    path = scratch_folder(spark, "token-files").path
    tokens = tokenize(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        end_id=2,
    )
    write_token_files(tokens, path)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the five nearest neighbours (excluding self) of each id divisible by 50."""
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 50 = 0"), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a training mix 1.5 times the corpus size, with at most two copies of each document."""
    plan_df = plan_mix(read_documents(spark, data_dir), TRAINING_MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "expected_copies"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fixed quality rules to every document, and detect outliers per language and source."""
    return evaluate_quality(read_documents(spark, data_dir))


BASE_RULES_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS eight FROM words),
repeated AS (
    SELECT doc_id, place FROM windows WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place - back) AS covered FROM repeated, range(8) AS steps(back) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    return cluster_similar_documents(read_documents(spark, data_dir))


SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM words QUALIFY place >= least(n, 5)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
reached AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
