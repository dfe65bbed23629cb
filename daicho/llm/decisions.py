"""Join decisions computed from compact per-document features back to the original documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64


def build_join_key(docs: DataFrame, *columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``columns``, which distinguishes rows that share an id."""
    content_hash = xxhash64(*(docs[name] for name in columns))
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"), content_hash.alias("content")
    )


def join_decisions(
    docs: DataFrame, join_key: Column, decisions_df: DataFrame, how: str
) -> DataFrame:
    """Join ``docs`` to ``decisions_df`` by matching ``join_key`` to the ``identity`` column.

    The decisions table grows with the corpus, so it is not broadcast. Within each partition it is much smaller
    than the texts, so a shuffle hash join uses it as the build side and streams the texts without sorting them.
    """
    return docs.join(
        decisions_df.hint("shuffle_hash"), join_key == decisions_df["identity"], how
    )
