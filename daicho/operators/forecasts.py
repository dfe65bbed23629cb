"""Run duration and failure models, trained on runs before a cutoff and applied to later runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from daicho.functions.times import moment_literal, seconds_between
from daicho.operators.health import SOURCE_KEY, get_completed_runs
from daicho.operators.joins import join_summary
from daicho.operators.ordered import with_running_aggregates
from daicho.schemas import FULL, SUCCEEDED
from daicho.storage.scratch import materialize_measured

# A source's own history outweighs the prior once it has more runs than this.
PRIOR_RUNS = 4
PRIOR_FAILURE_RATE = 0.2
RIDGE_PENALTY = 1e-3

# Cap predictions, which could overflow when extrapolating far beyond the training data.
MAX_PREDICTED_DURATION = timedelta(days=365)


def predict_durations(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``actual_seconds`` and ``predicted_seconds`` for successful runs started at or after ``cutoff``.

    Durations are fitted on a log scale to limit the influence of stalled runs. The model has one curve
    over row count for full loads and one for other modes, multiplied by a per-source speed factor.
    """
    seconds = seconds_between(col("started_at"), col("finished_at"))
    log_rows = log1p(greatest("landed_rows", lit(0)))
    is_full = (col("mode") == FULL).cast("double")
    timed_runs = runs.filter((col("status") == SUCCEEDED) & (seconds > 0)).withColumn(
        "actual_seconds", seconds
    )
    predictions = _fit_and_predict(
        timed_runs,
        cutoff,
        family="gaussian",
        label=log("actual_seconds"),
        features=[log_rows, log_rows * log_rows, is_full, is_full * log_rows],
        carried=["run_id", *SOURCE_KEY, "actual_seconds"],
        uninformed=0.0,
    )
    shrinkage = count("*") / (count("*") + PRIOR_RUNS)
    source_effects = (
        predictions.filter("is_past")
        .groupBy(*SOURCE_KEY)
        .agg(
            (
                percentile_approx(col("label") - col("prediction"), 0.5) * shrinkage
            ).alias("slowness")
        )
    )
    duration_sql = f"least(exp(prediction + nvl(slowness, 0)), {MAX_PREDICTED_DURATION.total_seconds()})"
    return join_summary(
        predictions.filter("NOT is_past"), source_effects, SOURCE_KEY
    ).selectExpr("run_id", "actual_seconds", f"{duration_sql} AS predicted_seconds")


def predict_failures(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the failure ``risk`` of each run started at or after ``cutoff``, as of its start time.

    Uses logistic regression on the source's historical failure rate, its last outcome and the run's mode.
    """
    smoothed_rate = (col("failures") + PRIOR_RUNS * PRIOR_FAILURE_RATE) / (
        col("outcomes") + PRIOR_RUNS
    )
    predictions = _fit_and_predict(
        _with_outcome_history(get_completed_runs(runs)),
        cutoff,
        family="binomial",
        label=col("failed"),
        features=[
            log(smoothed_rate / (1 - smoothed_rate)),
            coalesce("last.failed", lit(False)),
            col("mode") == FULL,
        ],
        carried=["run_id", "failed"],
        uninformed=PRIOR_FAILURE_RATE,
    )
    return predictions.filter("NOT is_past").selectExpr(
        "run_id", "failed", "prediction AS risk"
    )


def _with_outcome_history(completed_runs: DataFrame) -> DataFrame:
    """Add the source's ``outcomes`` and ``failures`` counts and ``last`` outcome as of each run's start.

    End events are never dated before their own start, and starts sort before ends at the same timestamp.
    This prevents label leakage for runs with a zero or negative duration.
    """
    starts = completed_runs.selectExpr(
        "run_id",
        *SOURCE_KEY,
        "mode",
        "failed",
        "started_at AS moment",
        "false AS is_end",
    )
    ends = completed_runs.filter("finished_at IS NOT NULL").selectExpr(
        "run_id",
        *SOURCE_KEY,
        "mode",
        "failed",
        "greatest(started_at, finished_at) AS moment",
        "true AS is_end",
    )
    events = with_running_aggregates(
        starts.union(ends),
        SOURCE_KEY,
        ["moment", "is_end", "run_id"],
        sums={
            "outcomes": expr("int(is_end)"),
            "failures": expr("int(is_end AND failed)"),
        },
        maxima={"last": expr("IF(is_end, struct(moment, run_id, failed), NULL)")},
    )
    return events.filter("NOT is_end").withColumnRenamed("moment", "started_at")


def _fit_and_predict(
    runs: DataFrame,
    cutoff: datetime,
    *,
    family: str,
    label: Column,
    features: Sequence[Column],
    carried: Sequence[str],
    uninformed: float,
) -> DataFrame:
    """Fit a generalized linear model on the runs marked ``is_past`` and add its ``prediction`` to all runs.

    With no training data, predict ``uninformed``. If all training labels are equal, predict that label.
    """
    training_label = when(col("is_past"), col("label"))
    examples, label_range = materialize_measured(
        runs.select(
            *carried,
            (col("started_at") < moment_literal(cutoff)).alias("is_past"),
            label.cast("double").alias("label"),
            array(*(feature.cast("double") for feature in features)).alias("features"),
        ),
        {"lowest": F.min(training_label), "highest": F.max(training_label)},
    )
    if label_range["lowest"] == label_range["highest"]:
        return examples.withColumn(
            "prediction",
            lit(uninformed if label_range["lowest"] is None else label_range["lowest"]),
        )
    examples = examples.withColumn("features", array_to_vector(col("features")))
    model = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=1e-3
    ).fit(examples.filter("is_past"))
    return model.transform(examples)
