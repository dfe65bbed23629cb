"""Process a queue of sync requests for many independent feeds, each with its own master.

Requests are not executed sequentially. Whether a request's archives are valid does not depend on the master, and
a month's effect on a key depends only on that key's earlier changes since the last snapshot. All requests for all
sources can therefore be processed in one batch.

Only a request without options depends on the whole master, because it does a full load if the master is empty.
Those modes are estimated first, then corrected from the resulting row counts until they converge. Each iteration
fixes at least the earliest wrong estimate per source, and an estimate is wrong only when a source's monthly
deltas leave its master empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from daicho.functions.error_documents import DOWNLOAD, LOAD, UNZIP, errors_to_json
from daicho.functions.names import OTHER, file_kind, resolve_yymm, version_date
from daicho.operators.deliveries import count_lines, with_digest
from daicho.operators.ids import generate_bucketed_id
from daicho.operators.joins import join_summary, join_tiled, split_by_candidate_keys
from daicho.operators.landing import parse_lines
from daicho.operators.layout import range_partition_by_key, target_file_count
from daicho.operators.merge import (
    HAS_EFFECTIVE_CHANGE,
    Order,
    compact_monthly_deltas,
    merge_delta,
    project_addresses,
    split_master,
    aggregate_changes,
)
from daicho.operators.ordered import (
    slice_by_position,
    with_rank,
    with_running_aggregates,
)
from daicho.operators.requests import list_required_files
from daicho.schemas import (
    ADD,
    ADDRESS_COLUMNS,
    DIFF,
    FAILED,
    FILES,
    FULL,
    KEY_COLUMNS,
    READING_COLUMNS,
    RUNS,
    SUCCEEDED,
    TEXT,
    Layout,
    TableSpec,
    required,
)
from daicho.session import run_concurrently
from daicho.sources.archives import BLOCK_FILE_OPTIONS, explode_blocks, unzip
from daicho.storage.folders import Folder
from daicho.storage.scratch import materialize, materialize_measured, passing_folder
from daicho.storage.table import Table, replace_table

MONTH = "month"
SOURCE_MASTERS = TableSpec(
    "source_masters", required(TEXT, "source_system", *ADDRESS_COLUMNS)
)

_SOURCE_KEY = ["source_system"]
_SOURCE_LAYOUT = Layout((*_SOURCE_KEY, *KEY_COLUMNS), READING_COLUMNS)
_OUTCOME_COLUMNS = (
    "request_id",
    *_SOURCE_KEY,
    "mode",
    "failed_stage",
    "landed_rows",
    "master_rows",
)
_FILE_STAGES = (DOWNLOAD, UNZIP, LOAD)


@dataclass(frozen=True)
class QueueResult:
    """The ``outcomes`` of all requests, the final ``masters``, and the ledger, which uses request ids as run ids."""

    outcomes: Table
    masters: Table
    runs: Table
    files: Table


def process_queue(requests: DataFrame, deliveries: DataFrame, root: str) -> QueueResult:
    """Process ``requests`` chronologically, starting from empty masters, and overwrite the four tables under ``root``.

    Each request reads the archives that were current at request time. A failed request changes nothing.
    """
    spark = requests.sparkSession
    with passing_folder(spark, "queue") as scratch:
        (archives, lines, line_count), ranked_requests = run_concurrently(
            spark,
            partial(_extract_archives, deliveries, scratch),
            partial(_rank_requests, requests, scratch),
        )
        files, mode_results = _evaluate_modes(
            ranked_requests, deliveries, archives, scratch
        )
        was_empty = _estimate_was_empty(mode_results)
        while True:
            resolved_requests, delta, outcomes, mismatch_count = _simulate_requests(
                mode_results, was_empty, files, lines, scratch
            )
            if not mismatch_count:
                break
            was_empty = outcomes.selectExpr(
                "request_id", "rows_before = 0 AS was_empty"
            )

        fetched = files.filter("size_bytes IS NOT NULL").join(
            outcomes, ["request_id", "mode"], "left_semi"
        )
        file_id = generate_bucketed_id(
            ["request_id", "file_name"], 0, 2 * ranked_requests.count()
        )
        masters = _build_final_masters(
            resolved_requests, delta, archives, lines, scratch
        )
        outputs = [
            ("call_outcomes", outcomes.select(*_OUTCOME_COLUMNS)),
            (
                SOURCE_MASTERS,
                range_partition_by_key(
                    masters, target_file_count(line_count), _SOURCE_LAYOUT
                ),
            ),
            (RUNS, _outcomes_to_runs(outcomes)),
            (
                FILES,
                fetched.withColumns({"file_id": file_id, "run_id": col("request_id")}),
            ),
        ]
        return QueueResult(
            *run_concurrently(
                spark, *(partial(replace_table, root, *output) for output in outputs)
            )
        )


def _extract_archives(
    deliveries: DataFrame, scratch: Folder
) -> tuple[DataFrame, DataFrame, int]:
    """Return the feed archives with their digests and counts, all valid lines, and the number of valid lines."""
    feed_files = deliveries.withColumn("kind", file_kind(col("file_name"))).filter(
        col("kind") != OTHER
    )
    lineage_columns = ("archive_id", *_SOURCE_KEY, "kind")
    blocks = materialize(
        unzip(feed_files.select(*lineage_columns, "content")),
        scratch,
        **BLOCK_FILE_OPTIONS,
    )
    digests = with_digest(
        feed_files.select("archive_id", "kind", "source_uri", "content")
    )
    lines = project_addresses(
        parse_lines(explode_blocks(blocks), *lineage_columns), *lineage_columns
    )
    archives, (lines, metrics) = run_concurrently(
        deliveries.sparkSession,
        partial(
            materialize,
            digests.join(count_lines(blocks, ["archive_id"]), "archive_id"),
            scratch,
        ),
        partial(materialize_measured, lines, {"lines": count("*")}, scratch),
    )
    return archives, lines, metrics["lines"]


def _rank_requests(requests: DataFrame, scratch: Folder) -> DataFrame:
    with_month = requests.withColumn(
        "data_month", resolve_yymm(col("requested_at"), col("yymm"))
    )
    return materialize(
        with_rank(with_month, _SOURCE_KEY, ["requested_at", "request_id"], "place"),
        scratch,
    )


def _evaluate_modes(
    requests: DataFrame, deliveries: DataFrame, archives: DataFrame, scratch: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return each request's required files and its result for every ``mode`` it could run in."""
    candidate_modes = requests.withColumn(
        "mode",
        explode(
            array_distinct(array(_resolve_mode(lit(True)), _resolve_mode(lit(False))))
        ),
    )
    required_files = list_required_files(candidate_modes, deliveries, base_uri="").drop(
        "source_uri"
    )
    files = materialize(join_summary(required_files, archives, ["archive_id"]), scratch)
    stage_index_sql = f"""min(CASE WHEN nvl(size_bytes, 0) = 0 THEN 0 WHEN problem IS NOT NULL THEN 1
                         WHEN faulty_lines > 0 OR mode = '{FULL}' AND line_count = 0 THEN 2 END)"""
    file_summary = files.groupBy("request_id", "mode").agg(
        get(lit(list(_FILE_STAGES)), expr(stage_index_sql)).alias("failed_stage"),
        expr(f"IF({stage_index_sql} IS NULL, sum(line_count), 0) AS landed_rows"),
        expr(
            f"{stage_index_sql} IS NULL AND any(kind IN ('{FULL}', '{ADD}') AND line_count > 0) AS brings_rows"
        ),
        expr(
            f"IF({stage_index_sql} IS NULL AND mode = '{FULL}', max(archive_id), NULL) AS loads"
        ),
    )
    mode_results = candidate_modes.join(
        file_summary, ["request_id", "mode"], "left"
    ).fillna({"landed_rows": 0, "brings_rows": False})
    failed_stage = when(isnull("data_month"), MONTH).otherwise(col("failed_stage"))
    return files, materialize(
        mode_results.withColumn("failed_stage", failed_stage), scratch
    )


def _resolve_mode(was_empty: Column) -> Column:
    return when(col("force_full") | (isnull("yymm") & was_empty), FULL).otherwise(DIFF)


def _estimate_was_empty(mode_results: DataFrame) -> DataFrame:
    """Assume each master is empty until the first request that would populate an empty master."""
    results_if_empty = mode_results.filter(
        col("mode") == _resolve_mode(lit(True))
    ).select("request_id", *_SOURCE_KEY, "place", "brings_rows")
    flagged = _accumulate_over_requests(
        results_if_empty, _SOURCE_KEY, maxima={"filled": col("brings_rows")}
    )
    return flagged.selectExpr("request_id", "filled IS NOT TRUE AS was_empty")


def _simulate_requests(
    mode_results: DataFrame,
    was_empty: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    scratch: Folder,
) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Return the resolved requests, their delta and outcomes, and the number of mode mismatches, given ``was_empty``.

    A request's ``base`` is the latest snapshot loaded as of that request, if any.
    """
    selected = mode_results.join(was_empty, "request_id").filter(
        col("mode") == _resolve_mode(col("was_empty"))
    )
    snapshot_load = when(isnotnull("loads"), struct("place", "loads", "landed_rows"))
    resolved_requests = _accumulate_over_requests(
        materialize(selected, scratch), _SOURCE_KEY, maxima={"base": snapshot_load}
    )
    base = coalesce(snapshot_load, "base")
    resolved_requests = materialize(
        resolved_requests.withColumns(
            {"base": base, "since": zeroifnull(base["place"])}
        ),
        scratch,
    )
    delta = materialize(_build_request_deltas(resolved_requests, files, lines), scratch)

    with_growth = resolved_requests.join(
        _compute_row_growth(resolved_requests, delta, lines),
        [*_SOURCE_KEY, "place"],
        "left",
    ).fillna(0, ["growth"])
    with_counts = _accumulate_over_requests(
        materialize(with_growth, scratch),
        [*_SOURCE_KEY, "since"],
        sums={"grown": col("growth")},
    )
    with_counts = materialize(
        with_counts.withColumn(
            "master_rows", expr("nvl(base.landed_rows, 0) + grown + growth")
        ),
        scratch,
    )
    outcomes = _accumulate_over_requests(
        with_counts, _SOURCE_KEY, maxima={"previous": struct("place", "master_rows")}
    )
    outcomes, metrics = materialize_measured(
        outcomes.withColumn("rows_before", zeroifnull("previous.master_rows")),
        {"wrong": count_if(col("mode") != _resolve_mode(col("rows_before") == 0))},
        scratch,
    )
    return resolved_requests, delta, outcomes, metrics["wrong"]


def _build_request_deltas(
    resolved_requests: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the effective change per key for each successful incremental request."""
    diff_requests = resolved_requests.filter(
        f"mode = '{DIFF}' AND failed_stage IS NULL"
    )
    request_files = diff_requests.join(
        files.filter("line_count > 0"), ["request_id", "mode"]
    )
    join_sizes = request_files.groupBy("archive_id").agg(
        count("*").alias("left_rows"), F.max("line_count").alias("right_rows")
    )
    request_files = request_files.selectExpr(
        *_SOURCE_KEY,
        "since",
        "base.loads AS snapshot_id",
        "place AS version_date",
        "archive_id",
    )
    layout = Layout((*_SOURCE_LAYOUT.key, "since", "snapshot_id"), READING_COLUMNS)
    changes = join_tiled(
        request_files,
        lines.filter(col("kind") != FULL).drop(*_SOURCE_KEY),
        "archive_id",
        join_sizes,
    )
    delta = aggregate_changes(changes, layout).filter(HAS_EFFECTIVE_CHANGE)
    return delta.selectExpr(*layout.key, "version_date AS place", "del_rows", "added")


def _compute_row_growth(
    resolved_requests: DataFrame, delta: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute the net change in master row count for each request.

    Each key's snapshot row count is prepended to its changes, so the same window also replaces a join.
    A snapshot may be loaded several times, and only the changes ``since`` the latest load count.
    """
    group_columns = [*_SOURCE_LAYOUT.key, "snapshot_id"]
    snapshots = (
        lines.filter(col("kind") == FULL)
        .withColumnRenamed("archive_id", "snapshot_id")
        .select(*group_columns)
    )
    candidates, _ = split_by_candidate_keys(snapshots, delta.select(*group_columns))
    initial_counts = (
        candidates.groupBy(*group_columns).count().withColumn("place", lit(0))
    )
    # Requests before the first full load ignore the initial count, so they can share any snapshot's group.
    timeline = (
        delta.drop("added")
        .fillna(0, ["snapshot_id"])
        .unionByName(initial_counts, allowMissingColumns=True)
    )
    is_delete = col("del_rows") > 0
    position = col("place")
    running_maxima = {
        "held": col("count"),
        "last_del": when(is_delete, position),
        "last_add": when(~is_delete, position),
    }
    multi_slice_sources = resolved_requests.filter(
        slice_by_position("place") > 0
    ).select(*_SOURCE_KEY)
    changes = _accumulate_over_requests(
        timeline, group_columns, multi_slice_sources, maxima=running_maxima
    ).filter("place > 0")
    rows_before_sql = "greatest(IF(since = 0 OR last_del > since, 0, held), int(nvl(last_add, 0) > greatest(last_del, since)))"
    growth = expr(
        f"sum(IF(del_rows > 0, 0, greatest({rows_before_sql}, 1)) - {rows_before_sql}) AS growth"
    )
    return changes.groupBy(*_SOURCE_KEY, "place").agg(growth)


def _build_final_masters(
    resolved_requests: DataFrame,
    delta: DataFrame,
    archives: DataFrame,
    lines: DataFrame,
    scratch: Folder,
) -> DataFrame:
    latest_loads = resolved_requests.groupBy(*_SOURCE_KEY).agg(
        F.max("since").alias("since"), F.max("base")["loads"].alias("archive_id")
    )
    latest_loads = materialize(latest_loads, scratch)
    delta_since_load, _ = split_by_candidate_keys(
        delta, latest_loads.select(*_SOURCE_KEY, "since")
    )
    delta_since_load = join_summary(
        delta_since_load, latest_loads, [*_SOURCE_KEY, "since"], "left_semi"
    ).withColumnRenamed("place", "version_date")
    net_delta = materialize(
        compact_monthly_deltas(delta_since_load, layout=_SOURCE_LAYOUT), scratch
    )
    null_ids = dict.fromkeys(("id", "run_id"), lit(None).cast("long"))
    candidates, untouched = split_master(
        _select_snapshot_lines(latest_loads, archives, lines).withColumns(null_ids),
        net_delta,
        _SOURCE_LAYOUT,
    )
    merged = merge_delta(
        candidates, net_delta, Order.DELETE_FIRST, layout=_SOURCE_LAYOUT
    )
    return (
        untouched.unionByName(merged)
        .filter("NOT deleted")
        .select(*SOURCE_MASTERS.columns)
    )


def _select_snapshot_lines(
    snapshots: DataFrame, archives: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the lines of the given ``snapshots``. Only lines that may belong to another snapshot need a join."""
    other_snapshots = archives.filter(col("kind") == FULL).join(
        snapshots, "archive_id", "left_anti"
    )
    ambiguous, confirmed = split_by_candidate_keys(
        lines.filter(col("kind") == FULL), other_snapshots.select("archive_id")
    )
    ambiguous, _ = split_by_candidate_keys(ambiguous, snapshots.select("archive_id"))
    return confirmed.unionByName(
        join_summary(ambiguous, snapshots, ["archive_id"], "left_semi")
    )


def _outcomes_to_runs(outcomes: DataFrame) -> DataFrame:
    is_failed = isnotnull("failed_stage")
    error = struct(
        col("failed_stage").alias("stage"),
        lit("an archive cannot be used").alias("message"),
    )
    return outcomes.filter("data_month IS NOT NULL").withColumns(
        {
            "run_id": col("request_id"),
            "version_date": version_date(col("data_month")),
            **dict.fromkeys(("started_at", "finished_at"), col("requested_at")),
            "status": when(is_failed, FAILED).otherwise(SUCCEEDED),
            "notes": to_json(struct("master_rows")),
            "errors": errors_to_json(when(is_failed, array(error))),
        }
    )


def _accumulate_over_requests(
    df: DataFrame,
    group_columns: list[str],
    spanning: DataFrame | None = None,
    **aggregates: dict[str, Column],
) -> DataFrame:
    return with_running_aggregates(
        df,
        group_columns,
        ["place"],
        slices=slice_by_position("place"),
        spanning=spanning,
        **aggregates,
    )
