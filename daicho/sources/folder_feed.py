"""Read files in a folder as deliveries, using the same columns as a delivery table."""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    get,
    least,
    lit,
    parse_url,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    url_decode,
    xxhash64,
    zeroifnull,
)

from daicho.sources.csv_files import hash_text_files
from daicho.storage.folders import Folder
from daicho.storage.scratch import materialize

_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


def read_archive_folder(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read all files under ``folder``, or the URIs in ``only``, as deliveries timestamped by modification time.

    The source system is the file's top-level subfolder, or ``folder`` itself for files directly under it.
    A file whose size or modification time changes is treated as a new delivery with a new ID.
    """
    paths = (
        [folder]
        if only is None
        else [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in only]
    )
    files_df = _read_binary_files(spark, paths)
    all_files_df = _with_empty_files(
        files_df.select(*_METADATA_COLUMNS, "content"), files_df, content=lit(b"")
    )
    return _files_to_deliveries(all_files_df, Folder(spark, folder), "content")


def describe_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_archive_folder`` for text files of any size: ``size_bytes`` and ``hash_sha256`` replace content."""
    lines_df = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(folder)
    # Like empty files, files containing only a byte order mark (BOM) produce no lines.
    bom_only_df = _read_binary_files(spark, [folder]).filter(
        (col("length") == len(BOM_UTF8)) & (col("content") == BOM_UTF8)
    )
    hashes_df = materialize(
        hash_text_files(lines_df).union(
            bom_only_df.select(*_METADATA_COLUMNS, sha2("content", 256))
        )
    )
    all_hashes_df = _with_empty_files(
        hashes_df, lines_df, hash_sha256=sha2(lit(b""), 256)
    )
    metadata_df = all_hashes_df.withColumn("size_bytes", zeroifnull("file_size"))
    return _files_to_deliveries(
        metadata_df, Folder(spark, folder), "size_bytes", "hash_sha256"
    )


def _read_binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )


def _with_empty_files(
    scanned_df: DataFrame, source_df: DataFrame, **defaults: Column
) -> DataFrame:
    """Add a row with ``defaults`` for each zero-byte input file of ``source_df``, since Spark scans skip them.

    Otherwise a source that delivered only an empty file would be silently omitted from a full load.
    """
    spark = source_df.sparkSession
    jvm = source_df.sparkSession._jvm
    # Convert the scan's file listing to a DataFrame inside the JVM, avoiding a round trip through Python.
    paths = (
        getattr(jvm, "scala.Predef")
        .genericWrapArray(source_df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    non_empty_df = scanned_df.select("*", _normalize_uri("file_path"))
    empty_files_df = (
        paths_df.select(_normalize_uri("value"))
        .join(non_empty_df, "source_uri", "left_anti")
        .withColumns(defaults)
    )
    return non_empty_df.unionByName(empty_files_df, allowMissingColumns=True)


def _normalize_uri(column: str) -> Column:
    """Normalize ``file:///a``, as returned by file listings, to ``file:/a``, as returned by scans."""
    return regexp_replace(column, r"\A([^:/]+):///", "$1:/").alias("source_uri")


def _files_to_deliveries(
    files_df: DataFrame, root: Folder, *extra_columns: str
) -> DataFrame:
    path = parse_url("source_uri", lit("PATH"))
    segments = split(url_decode(replace(path, lit("+"), lit("%2B"))), "/")
    since_epoch = "make_dt_interval(0, 0, 0, CAST(nvl(unix_millis(file_modification_time), 0) AS DECIMAL(15)) / 1000)"
    return files_df.select(
        xxhash64("source_uri", "file_size", "file_modification_time").alias(
            "archive_id"
        ),
        get(segments, least(lit(root.depth + 1), size(segments) - 2)).alias(
            "source_system"
        ),
        element_at(segments, -1).alias("file_name"),
        "source_uri",
        expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch}").alias(
            "delivered_at"
        ),
        *extra_columns,
    )
