"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) refits the mean and covariance to the closest points
under the current estimate, which never increases the determinant. Each step is implemented as an aggregation:
moments are summed in narrow distance buckets, and the closest buckets are combined. This avoids sorting or
collecting a group, and partial aggregation reduces a skewed group to a few hundred rows per task.

Multiple initialisations run their first steps in parallel: one from the quartiles, the others from small hash-based
samples. The one with the lowest determinant is iterated to convergence, then refitted once on all its inliers.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    log2,
    percentile,
    rint,
    row_number,
    xxhash64,
)

from daicho.operators.joins import join_summary
from daicho.storage.scratch import materialize, materialize_measured

BANDS_PER_DOUBLING = 32
DRAWN_STARTS, TRIAL_STEPS, MOST_STEPS = 15, 2, 20
# Stop iterating when no group's log determinant decreases by more than this.
TOLERANCE = 0.05
REWEIGHT_QUANTILE = 0.975
GRID_RESOLUTION = 1024


def round_to_grid(value: Column) -> Column:
    """Round a feature to a fixed grid so sums are exact in any order and exact quartiles use little memory."""
    return rint(value * GRID_RESOLUTION) / GRID_RESOLUTION


def chi_squared_cdf(value: float, dof: int) -> float:
    half, shape = value / 2, dof / 2
    return math.fsum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(500)
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 500.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class RobustCovariance:
    """MCD estimator fitted on the closest ``support_fraction`` of each group's points.

    ``std_floors`` maps each feature column to a standard deviation used for ridge regularisation. This keeps the
    covariance invertible for near-constant features, and deviations far below the floor do not count as outliers.
    """

    def __init__(self, std_floors: Mapping[str, float], support_fraction: float = 0.75):
        if not 0.5 <= support_fraction < 1:
            raise ValueError("the support must be at least 0.5 and below 1")
        self.names = list(std_floors)
        self.floors = list(std_floors.values())
        self.support = support_fraction
        self._axes = range(len(std_floors))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._moments = {
            "n": "1",
            **{f"sum_{i}": name for i, name in enumerate(self.names)},
            **{
                f"sum_{i}_{j}": f"{self.names[i]} * {self.names[j]}"
                for i, j in self._pairs
            },
        }

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit one estimate per ``group``. Features must be rounded with ``round_to_grid``. Scans ``points`` repeatedly."""
        estimates = self._quartile_start(points).unionByName(
            self._drawn_starts(points).drop("earlier")
        )
        for _ in range(TRIAL_STEPS):
            estimates = self._concentrate(points, materialize(estimates))
        rank = row_number().over(
            Window.partitionBy("group").orderBy("log_det", "start")
        )
        estimates = (
            estimates.withColumn("place", rank).filter("place = 1").drop("place")
        )
        for _ in range(MOST_STEPS):
            best, metrics = materialize_measured(
                estimates, {"gain": F.max(col("earlier") - col("log_det"))}
            )
            if (metrics["gain"] or 0) <= TOLERANCE:
                break
            estimates = self._concentrate(points, best)
        inliers = self.distances(points, best).filter(
            col("distance") <= self.cutoff(REWEIGHT_QUANTILE)
        )
        return materialize(
            self._estimate(self._sum_moments(inliers), REWEIGHT_QUANTILE)
        )

    def distances(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Add each point's squared Mahalanobis ``distance``, or null if its group has no estimate."""
        centred = [f"({name} - mean_{i})" for i, name in enumerate(self.names)]
        terms = (
            f"{1 if i == j else 2} * {_cell_name(i, j)} * {centred[i]} * {centred[j]}"
            for i, j in self._pairs
        )
        return join_summary(points, estimates, ["group"]).withColumn(
            "distance", expr(" + ".join(terms))
        )

    def cutoff(self, quantile: float) -> float:
        """Return the squared distance threshold at ``quantile`` for normally distributed points."""
        return chi_squared_quantile(quantile, len(self.names))

    def _quartile_start(self, points: DataFrame) -> DataFrame:
        quartiles = [
            percentile(name, [0.25, 0.5, 0.75]).alias(name) for name in self.names
        ]
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        variances = [f"pow(({name}[2] - {name}[0]) / 1.349D, 2)" for name in self.names]
        return (
            points.groupBy("group")
            .agg(*quartiles)
            .selectExpr(
                "`group`",
                "0 AS start",
                "0D AS log_det",
                *(f"{name}[1] AS mean_{i}" for i, name in enumerate(self.names)),
                *(
                    f"{int(i == j)} / ({variances[i]} + {self._ridge(i, i)}) AS {_cell_name(i, j)}"
                    for i, j in self._pairs
                ),
            )
        )

    def _drawn_starts(self, points: DataFrame) -> DataFrame:
        """Build initial estimates from minimal samples (dimensions + 1 points), so some are likely to be outlier-free."""
        candidates = points.selectExpr(
            "*", "0D AS log_det", f"explode(sequence(1, {DRAWN_STARTS})) AS start"
        )
        candidates = candidates.withColumn("draw", xxhash64("start", *self.names))
        rank = row_number().over(Window.partitionBy("group", "start").orderBy("draw"))
        sampled = candidates.withColumn("place", rank).filter(
            col("place") <= len(self.names) + 1
        )
        return self._estimate(self._sum_moments(sampled), self.support)

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        bucket = floor(BANDS_PER_DOUBLING * log2(col("distance") + 0.01)).alias("band")
        bucket_moments = self._sum_moments(self.distances(points, estimates), bucket)
        window = Window.partitionBy("group", "start")
        preceding_fraction = (
            F.sum("n").over(window.orderBy("band")) - col("n")
        ) / F.sum("n").over(window)
        support_moments = (
            bucket_moments.withColumn("nearer", preceding_fraction)
            .filter(col("nearer") < self.support)
            .groupBy("group", "start", "earlier")
            .agg(*(F.sum(name).alias(name) for name in self._moments))
        )
        return self._estimate(support_moments, self.support)

    def _sum_moments(self, points: DataFrame, *extra_keys: Column) -> DataFrame:
        grouped = points.groupBy(
            "group", "start", col("log_det").alias("earlier"), *extra_keys
        )
        return grouped.agg(
            *(expr(f"sum({term}) AS {name}") for name, term in self._moments.items())
        )

    def _estimate(self, moments: DataFrame, fraction: float) -> DataFrame:
        """Compute means, inverse covariance and log determinant from the moments of a group's closest ``fraction``."""
        # Consistency correction: trimming distant points shrinks the covariance by a known factor.
        correction = fraction / chi_squared_cdf(
            self.cutoff(fraction), len(self.names) + 2
        )
        base_cols = ["`group`", "start", "earlier", *(f"mean_{i}" for i in self._axes)]
        df = moments.selectExpr(
            "*", *(f"sum_{i} / n AS mean_{i}" for i in self._axes)
        ).selectExpr(
            *base_cols,
            "0D AS log_det",
            *(
                f"{correction}D * (sum_{i}_{j} / n - mean_{i} * mean_{j}) + {self._ridge(i, j)} AS {_cell_name(i, j)}"
                for i, j in self._pairs
            ),
        )
        # Applying the sweep operator to every axis gives the negated inverse; the determinant is the product of the pivots.
        for k in self._axes:
            cell_exprs = (
                f"{_sweep_expr(i, j, k)} AS {_cell_name(i, j)}" for i, j in self._pairs
            )
            df = df.selectExpr(
                *base_cols, f"log_det + ln({_cell_name(k, k)}) AS log_det", *cell_exprs
            )
        return df.selectExpr(
            *base_cols,
            "log_det",
            *(f"-{_cell_name(i, j)} AS {_cell_name(i, j)}" for i, j in self._pairs),
        )

    def _ridge(self, i: int, j: int) -> str:
        return f"{self.floors[i] ** 2 if i == j else 0}D"


def _cell_name(i: int, j: int) -> str:
    return f"cell_{min(i, j)}_{max(i, j)}"


def _sweep_expr(i: int, j: int, k: int) -> str:
    if i == j == k:
        return f"-1 / {_cell_name(k, k)}"
    if k in (i, j):
        return f"{_cell_name(i, j)} / {_cell_name(k, k)}"
    return f"{_cell_name(i, j)} - {_cell_name(i, k)} * {_cell_name(k, j)} / {_cell_name(k, k)}"
