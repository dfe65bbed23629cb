"""Backup retention policy: keep the latest N backups of each table in a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, when

from daicho.functions.names import backup_label
from daicho.operators.joins import join_summary
from daicho.operators.ordered import with_rank

LIVE, BACKUP = "live", "backup"


def plan_expiry(versions: DataFrame, retention_count: int) -> DataFrame:
    """Label each backup by date, and mark all but the latest ``retention_count`` per table as ``expired``."""
    backups = (
        versions.filter(col("state") == BACKUP)
        .select(
            "version_id",
            "table_name",
            "size_bytes",
            coalesce("replaced_at", "created_at").alias("since"),
        )
        .withColumn("label", backup_label(col("table_name"), col("since")))
    )
    labels = backups.groupBy("label").agg((count("*") > 1).alias("label_shared"))
    ranked = with_rank(
        backups, ["table_name"], [desc("since"), desc("version_id")], "age_rank"
    )
    is_expired = col("age_rank") > retention_count
    return join_summary(ranked, labels, ["label"], "inner").select(
        "version_id",
        "table_name",
        "label",
        "label_shared",
        "age_rank",
        is_expired.alias("expired"),
        when(is_expired, col("size_bytes")).otherwise(0).alias("freed_bytes"),
    )
