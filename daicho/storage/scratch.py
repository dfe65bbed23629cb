"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from daicho.storage.folders import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPED_FOLDERS: ContextVar[list[ManagedFolder]] = ContextVar("scratch folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daicho-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a scratch folder retained until application exit, since lazy DataFrames may still read from it."""
    folder = ManagedFolder(spark, shared_folder(spark), f"daicho-{label}")
    folder.remove_at_exit()
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def passing_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. No result may depend on them afterwards."""
    token = _SCOPED_FOLDERS.set(created_folders := [])
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[ManagedFolder]:
    """Yield a temporary folder that is deleted when the block exits."""
    folder = ManagedFolder(spark, shared_folder(spark), f"daicho-{label}")
    try:
        yield folder
    finally:
        folder.remove()


def observe(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are collected while ``rows`` is written, avoiding an extra pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize(
    rows: DataFrame,
    folder: Folder | None = None,
    *,
    partition_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Compute ``rows`` once, write the result as Parquet with ``options``, and read it back.

    This truncates the lineage and gives the planner accurate size statistics, so later joins broadcast
    the result only if it is actually small. The output is partitioned by the ``partition_by`` column,
    if given, to enable partition pruning. That column is last in the returned schema.
    """
    path = (folder or scratch_folder(rows.sparkSession, "rows")).path_of(
        uuid.uuid4().hex
    )
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame,
    metrics: Mapping[str, Column],
    folder: Folder | None = None,
    *,
    partition_by: str | None = None,
    **options: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the aggregate metrics collected during the write."""
    observed_df, observation = observe(rows, metrics)
    return (
        materialize(observed_df, folder, partition_by=partition_by, **options),
        observation.get,
    )
