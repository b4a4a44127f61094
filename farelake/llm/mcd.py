"""Minimum covariance determinant (MCD) estimation for any number of groups, in Spark SQL.

Implements the concentration (C-step) algorithm of Rousseeuw and Van Driessen (1999) with two deterministic initial
estimates. A variance floor keeps the scatter matrix invertible when a feature is constant in clean data.
Each point has a group key ``scope`` and features ``x0``, ``x1`` and so on. Each model is a single row holding
the mean ``m0``, ``m1``... and the Cholesky factor ``l0_0``, ``l1_0``... of the scatter matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, least, lit, log1p, row_number

from farelake.operators.scaling import choose_join_strategy
from farelake.sources.scratch import stage

# Buckets per unit of log distance. Bucketing avoids sorting or collecting the points of a group.
_SHELLS_PER_LOG = 32
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class RobustScatter:
    """MCD estimator with a minimum standard deviation per feature (``floors``) and a ``support`` fraction."""

    floors: Sequence[float]
    support: float = 0.6
    max_steps: int = 20

    def __post_init__(self) -> None:
        if not 0.5 <= self.support <= 1 or min(self.floors) <= 0:
            raise ValueError("support must be from 0.5 to 1, and every floor positive")

    def fit(self, points: DataFrame, inlier_distance: float) -> DataFrame:
        """Fit and materialize one model per scope, using all of its points.

        Each C-step computes the mean and covariance of the nearest ``support`` fraction of a scope's points, until
        no determinant decreases by 1%. The initialization with the lowest determinant is selected. Because this
        subset underestimates the variance, the model is then refitted on all points within ``inlier_distance``.
        """
        models = stage(self._starts(points))
        join_strategy = choose_join_strategy(models)
        for _ in range(self.max_steps):
            models = stage(
                self._concentrated(
                    self.with_distance(points.join(models.hint(join_strategy), "scope"))
                )
            )
            if models.filter(
                col("log_det_before") - col("log_det") > _CONVERGENCE_TOLERANCE
            ).isEmpty():
                break
        rank = row_number().over(
            Window.partitionBy("scope").orderBy("log_det", "start")
        )
        best_models = models.withColumn("place", rank).filter(col("place") == 1)
        scored_points = self.with_distance(
            points.join(best_models.hint(join_strategy), "scope")
        )
        inliers = scored_points.filter(col("distance") <= inlier_distance)
        return stage(
            self._from_sums(inliers.groupBy("scope").agg(*self._sums()), "scope")
        )

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add the Mahalanobis ``distance`` between each row's point and the model joined to that row."""
        whitened_exprs = [
            f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} AS z{i}"
            for i in self._axes
        ]
        distance_expr = (
            f"sqrt({' + '.join(f'z{i} * z{i}' for i in self._axes)}) AS distance"
        )
        return df.selectExpr("*", *whitened_exprs, distance_expr).drop(
            *(f"z{i}" for i in self._axes)
        )

    @property
    def _axes(self) -> range:
        return range(len(self.floors))

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]

    @property
    def _moments(self) -> dict[str, str]:
        first_moments = {f"s{i}": f"x{i}" for i in self._axes}
        return (
            {"n": "1D"}
            | first_moments
            | {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._cells}
        )

    def _sums(self) -> list:
        return [expr(f"sum({term}) AS {name}") for name, term in self._moments.items()]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates: the classical one, and per-feature medians with ``floors`` as the scale."""
        medians = [
            expr(f"approx_percentile(x{i}, 0.5) AS median{i}") for i in self._axes
        ]
        summary = points.groupBy("scope").agg(*self._sums(), *medians)
        classical = self._from_sums(
            summary, "scope", *(f"median{i}" for i in self._axes)
        )
        return classical.selectExpr(
            "*", "explode(array('classical', 'median')) AS start"
        ).selectExpr(
            "scope",
            "start",
            *(f"if(start = 'median', median{i}, m{i}) AS m{i}" for i in self._axes),
            *(
                f"if(start = 'median', {self.floors[i] * (i == j)}D, l{i}_{j}) AS l{i}_{j}"
                for i, j in self._cells
            ),
            "double('inf') AS log_det",
        )

    def _concentrated(self, scored_points: DataFrame) -> DataFrame:
        """Run a C-step in one scan: sum moments per distance bucket, then combine the nearest up to ``support``."""
        model_keys = ["scope", "start", "log_det_before"]
        bucket = floor(log1p("distance") * _SHELLS_PER_LOG).alias("shell")
        buckets = (
            scored_points.withColumn("log_det_before", col("log_det"))
            .groupBy(*model_keys, bucket)
            .agg(*self._sums())
        )
        window = Window.partitionBy(*model_keys)
        n_remaining = (
            ceil(F.sum("n").over(window) * self.support)
            - F.sum("n").over(window.orderBy("shell"))
            + col("n")
        )
        support_buckets = buckets.withColumn(
            "weight", least(n_remaining / col("n"), lit(1.0))
        ).filter(col("weight") > 0)
        sums = support_buckets.groupBy(*model_keys).agg(
            *(expr(f"sum(weight * {name}) AS {name}") for name in self._moments)
        )
        return self._from_sums(sums, *model_keys)

    def _from_sums(self, sums: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Build a model from summed moments, including ``log_det``, the log-determinant of its scatter matrix."""
        cholesky_exprs = []
        for i, j in self._cells:
            residual = f"s{i}_{j} / n - m{i} * m{j}{''.join(f' - l{i}_{k} * l{j}_{k}' for k in range(j))}"
            entry = (
                f"sqrt({residual} + {self.floors[i] ** 2}D)"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            cholesky_exprs.append(f"{entry} AS l{i}_{j}")
        log_det = f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in self._axes)}) AS log_det"
        return sums.selectExpr(
            *passthrough_cols,
            *(f"s{i} / n AS m{i}" for i in self._axes),
            *cholesky_exprs,
            log_det,
        )
