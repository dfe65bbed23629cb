"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results are
materialised as Parquet on the cluster's shared storage, so losing an executor only requires recomputing the
current stage. Every stage except the last preserves its input columns, including any extra ones. See each operator
for how it handles nulls, empty texts and duplicate rows; empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from daicho.llm.jaccard import drop_near_duplicates
from daicho.llm.line_dedup import without_common_lines
from daicho.llm.mixing import mix_documents
from daicho.llm.quality import filter_by_quality
from daicho.llm.queries import TRAINING_MIX, encode_pieces, read_documents
from daicho.session import start_session
from daicho.storage.scratch import materialize, passing_scratch, scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive, or outliers for their language and source."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, keeping every row and recomputing ``n_chars`` if present."""
    cleaned_df = without_common_lines(docs, min_documents=10)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to meet per-source targets. Texts with no words are dropped."""
    return mix_documents(docs, TRAINING_MIX)


def sampled_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, seeded by document id, and verify that they decode to the input text."""
    return encode_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("sampled_pieces", sampled_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, deleting each stage's output once the next one is written."""
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        with passing_scratch():
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the encoded mix")
    arguments = parser.parse_args()
    run(start_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
