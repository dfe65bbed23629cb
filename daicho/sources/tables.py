"""Read tables stored as ``<table name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daicho.schemas import TableSpec


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(spec.schema).parquet(f"{data_dir}/{spec.name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, data_dir, spec) for spec in specs]
