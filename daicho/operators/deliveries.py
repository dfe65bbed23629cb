"""Tracking, deduplication and validation of file deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from daicho.functions.csv_dialect import ENCODING_ERROR, is_valid_line
from daicho.functions.names import (
    FULL_FILE,
    OTHER,
    file_kind,
    file_month,
    run_file_names,
    version_date,
)
from daicho.operators.ordered import with_rank, with_running_aggregates
from daicho.schemas import DIFF, FULL
from daicho.sources.archives import (
    detect_archive_error,
    explode_blocks,
    repartition_blocks,
    unzip,
)
from daicho.storage.scratch import materialize

FILE_KEY = ["source_system", "file_name"]
ARRIVAL_ORDER = ["delivered_at", "archive_id"]
MISSING, OK = "missing", "ok"


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest ``archive_id`` and the number of ``deliveries`` per source and file name.

    Does not read the ``content`` column.
    """
    latest_id = F.max(struct(*ARRIVAL_ORDER))["archive_id"]
    return deliveries.groupBy(*FILE_KEY).agg(
        latest_id.alias("archive_id"), count("*").alias("deliveries")
    )


def get_expected_deliveries(
    deliveries: DataFrame, file_names: Sequence[str]
) -> DataFrame:
    """Return the latest delivery of each named file for every known source, with a null ``archive_id`` if missing."""
    sources = deliveries.select("source_system").distinct()
    expected = sources.withColumn("file_name", explode(lit(list(file_names))))
    latest = get_latest_deliveries(
        deliveries.filter(col("file_name").isin(*file_names))
    )
    return expected.join(latest, FILE_KEY, "left").fillna(0, ["deliveries"])


def filter_deliveries(deliveries: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the deliveries whose ``archive_id`` appears in ``selected``."""
    return deliveries.join(
        selected.select("archive_id").dropna(), "archive_id", "left_semi"
    )


def list_delivered_months(deliveries: DataFrame) -> list[date]:
    """Collect the months with any add or del file, in ascending order. The file name format allows at most 1,200."""
    months = deliveries.select(
        version_date(file_month(col("file_name"))).alias("month")
    )
    return sorted(month for (month,) in months.dropna().distinct().collect())


def with_digest(deliveries: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``size_bytes`` and ``hash_sha256``."""
    return deliveries.withColumns(
        {
            "size_bytes": expr("bigint(octet_length(content))"),
            "hash_sha256": sha2("content", 256),
        }
    ).drop("content")


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's kind, month and per-file sequence number, and whether it is the latest."""
    file_name = col("file_name")
    ranked = with_rank(
        deliveries.select(*FILE_KEY, *ARRIVAL_ORDER),
        FILE_KEY,
        ARRIVAL_ORDER,
        "delivery_no",
    )
    latest = get_latest_deliveries(deliveries).select("archive_id", "deliveries")
    return ranked.join(latest, "archive_id", "left").select(
        "archive_id",
        *FILE_KEY,
        file_kind(file_name).alias("kind"),
        file_month(file_name).alias("yymm"),
        version_date(file_month(file_name)).alias("version_date"),
        "delivery_no",
        isnotnull("deliveries").alias("is_current"),
    )


def build_manifest(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's size, digest and change type relative to the file's previous delivery with content."""
    digests = materialize(with_digest(deliveries))
    hour_bucket = expr(
        "timestampdiff(HOUR, TIMESTAMP_NTZ '2000-01-01 00:00:00', delivered_at)"
    )
    non_null_digest = when(
        isnotnull("hash_sha256"), struct(*ARRIVAL_ORDER, "hash_sha256")
    )
    change_type = """CASE WHEN hash_sha256 IS NULL THEN 'none'
                      WHEN previous IS NULL THEN 'first'
                      WHEN previous.hash_sha256 = hash_sha256 THEN 'repeat' ELSE 'changed' END"""
    return with_running_aggregates(
        digests,
        FILE_KEY,
        ARRIVAL_ORDER,
        maxima={"previous": non_null_digest},
        slices=hour_bucket,
    ).selectExpr(
        "archive_id",
        "source_uri",
        "file_name",
        "size_bytes",
        "hash_sha256",
        f"{change_type} AS novelty",
    )


def extract_lines(deliveries: DataFrame) -> DataFrame:
    """Extract numbered lines from every archive. An invalid archive yields a single row with its ``error``."""
    lines = explode_blocks(
        repartition_blocks(unzip(deliveries.select("archive_id", "content")))
    )
    error = coalesce("problem", when(isnull("line_text"), ENCODING_ERROR))
    return lines.filter("line_no IS NOT NULL OR problem IS NOT NULL").select(
        "archive_id",
        "member",
        "line_no",
        "byte_offset",
        "line_text",
        error.alias("error"),
    )


def judge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Validate each source's snapshot, and its files for every month that any source delivered."""
    months = list_delivered_months(deliveries)
    file_names = [
        FULL_FILE,
        *(name for month in months for name in run_file_names(DIFF, month).values()),
    ]
    # Few deliveries are superseded, so validating those too is cheaper than shuffling every archive's content.
    validated = _filter_feed_files(deliveries).select(
        *FILE_KEY, "archive_id", detect_archive_error(col("content")).alias("problem")
    )
    status = when(isnull("archive_id"), MISSING).otherwise(coalesce("problem", lit(OK)))
    return (
        get_expected_deliveries(deliveries, file_names)
        .join(validated, [*FILE_KEY, "archive_id"], "left")
        .select(*FILE_KEY, "archive_id", status.alias("verdict"), "deliveries")
    )


def count_lines(blocks: DataFrame, archive_columns: Sequence[str]) -> DataFrame:
    """Return ``line_count`` and ``faulty_lines`` per archive. Both are null if the archive has a ``problem``."""
    is_valid_archive = isnull("problem")
    line_count = count("line_no")
    valid_count = count_if(is_valid_line(col("line_text")))
    return (
        explode_blocks(blocks)
        .groupBy(*archive_columns, "problem")
        .agg(
            when(is_valid_archive, line_count).alias("line_count"),
            when(is_valid_archive, line_count - valid_count).alias("faulty_lines"),
        )
    )


def count_loadable_rows(deliveries: DataFrame) -> DataFrame:
    """Count the rows each file's latest archive would load, with totals per snapshot or month.

    File loads are all-or-nothing, so a single invalid line makes the file's count 0.
    """
    feed_files = _filter_feed_files(deliveries)
    line_counts = count_lines(
        repartition_blocks(
            unzip(feed_files.select(*FILE_KEY, *ARRIVAL_ORDER, "content"))
        ),
        [*FILE_KEY, *ARRIVAL_ORDER],
    )
    latest = line_counts.groupBy(*FILE_KEY).agg(
        F.max(struct(*ARRIVAL_ORDER, "line_count", "faulty_lines")).alias("latest")
    )
    row_counts = materialize(
        latest.select(*FILE_KEY, "latest.*").select(
            "archive_id",
            *FILE_KEY,
            coalesce(file_month(col("file_name")), lit(FULL)).alias("batch"),
            "line_count",
            "faulty_lines",
            expr("IF(faulty_lines = 0, line_count, 0) AS landed_rows"),
        )
    )
    # Safe to broadcast: the file name format allows at most 1,201 batches.
    totals = broadcast(
        row_counts.groupBy("batch").agg(F.sum("landed_rows").alias("batch_rows"))
    )
    return row_counts.join(totals, "batch").select(*row_counts.columns, "batch_rows")


def _filter_feed_files(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(file_kind(col("file_name")) != OTHER)
