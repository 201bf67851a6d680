"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in pure Spark SQL.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) refits a group on the rows closest to
its previous estimate, which lowers the determinant. Each step is one aggregation that sums moments by
group and narrow distance bin, so no task has to sort a group's rows or hold them in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile

from claimloom.operators.lookup import Lookup
from claimloom.operators.ranking import get_top_n_per_group
from claimloom.scratch import checkpoint, materialize, drop_materialized

# Features are quantised to this many steps per unit to bound the memory used by exact medians.
GRID_RESOLUTION = 512
BINS_PER_LOG_UNIT = 16
REWEIGHTING_COVERAGE = 0.975
# After this many C-steps, keep only the initialisation with the smallest determinant.
TRIAL_STEPS = 2


@dataclass(frozen=True)
class RobustDistance:
    """MCD estimator for rows with a ``group`` and features ``x0``, ``x1``, etc. of modest range.

    ``resolutions`` holds each feature's minimum meaningful standard deviation. Their squares regularise
    the variances (Boudt et al., 2020), since a feature may be constant in most of a group. For a group of
    n rows this term is scaled by 1 + ``prior_rows`` / n, so small groups reject only extreme outliers.
    ``support`` is the fraction of each group used for the estimate.
    """

    resolutions: Sequence[float]
    support: float = 0.75
    steps: int = 4
    prior_rows: int = 50

    def fit(self, df: DataFrame) -> Lookup:
        """Estimate each group's mean ``m<i>``, inverse covariance ``p<i>_<j>`` and ``log_determinant``.

        All rows are used: those in the same grid cell become one point weighted by ``frequency``. C-steps
        are initialised from the halves below and above each feature's median, so that some initialisations
        exclude any given outlier cluster. A final reweighting step adds back all inliers of the best fit.
        """
        rounding_exprs = (
            f"rint(x{i} * {GRID_RESOLUTION}) / {GRID_RESOLUTION} AS x{i}"
            for i in self._axes
        )
        rounded_df = df.selectExpr("group", *rounding_exprs)
        points_df = materialize(
            rounded_df.groupBy(*rounded_df.columns).agg(count("*").alias("frequency"))
        )
        model = Lookup.of(
            self._estimate(self._halves(points_df), weight="int(ring = 0)", widening=1)
        )
        preceding_count = "sum(n) OVER (PARTITION BY group, start ORDER BY ring) - n"
        support_weight = f"greatest(0, least(1, (ceil({self.support}D * size) - ({preceding_count})) / n))"
        inlier_weight = f"greatest({support_weight}, int(ring <= {_distance_bin_sql(self.cutoff(REWEIGHTING_COVERAGE))}))"
        schedule = [(support_weight, self.support)] * max(self.steps, TRIAL_STEPS) + [
            (inlier_weight, REWEIGHTING_COVERAGE)
        ]
        for step, (weight, coverage) in enumerate(schedule, start=1):
            binned_df = model.join(points_df, "group").withColumn(
                "ring", F.expr(_distance_bin_sql(self._distance()))
            )
            estimate_df = self._estimate(binned_df, weight, self._widening(coverage))
            if step == TRIAL_STEPS:
                estimate_df = get_top_n_per_group(
                    estimate_df, ["group"], ["log_determinant", "start"], 1
                ).drop("rank")
            model = model.bounding(checkpoint(estimate_df))
        drop_materialized(points_df)
        return model

    def distances(self, df: DataFrame, model: Lookup) -> DataFrame:
        """Add a Mahalanobis ``distance`` column, which is null for groups with no estimate."""
        return model.join(df, "group", "left").selectExpr(
            *df.columns, f"{self._distance()} AS distance"
        )

    def cutoff(self, coverage: float) -> float:
        """Return the distance threshold that contains a ``coverage`` fraction of normally distributed rows."""
        return math.sqrt(
            len(self._axes)
            * _cube_root_of_chi_square(len(self._axes)).inv_cdf(coverage) ** 3
        )

    @property
    def _axes(self) -> range:
        return range(len(self.resolutions))

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(self._axes, 2))

    def _distance(self) -> str:
        terms = (
            f"{1 if i == j else 2} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._pairs
        )
        return f"sqrt(abs({' + '.join(terms)}))"

    def _widening(self, coverage: float) -> float:
        """Return the covariance consistency factor for a normal distribution truncated at ``coverage``."""
        degrees_of_freedom = len(self._axes) + 2
        transformed_cutoff = (self.cutoff(coverage) ** 2 / degrees_of_freedom) ** (
            1 / 3
        )
        return coverage / _cube_root_of_chi_square(degrees_of_freedom).cdf(
            transformed_cutoff
        )

    def _halves(self, points_df: DataFrame) -> DataFrame:
        """Emit each point once per initial subset (``start``), with ``ring`` 0 if it is a member, else 1."""
        median_exprs = (
            percentile(f"x{i}", 0.5, col("frequency")).alias(f"m{i}")
            for i in self._axes
        )
        medians_df = points_df.groupBy("group").agg(*median_exprs)
        exclusion_flags = ", ".join(
            f"int(x{i} {operator} m{i})" for i in self._axes for operator in "><"
        )
        explode_expr = f"posexplode(array({exclusion_flags})) AS (start, ring)"
        return (
            Lookup.of(medians_df)
            .join(points_df, "group")
            .selectExpr(*points_df.columns, explode_expr)
        )

    def _estimate(
        self, binned_df: DataFrame, weight: str, widening: float
    ) -> DataFrame:
        """Fit a model per (group, start), weighting each bin of ``n`` rows by the SQL expression ``weight``."""
        moments = {f"m{i}": f"x{i}" for i in self._axes}
        moments |= {f"p{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs}
        sum_exprs = (
            F.expr(f"sum(frequency * {expr}) AS {name}")
            for name, expr in moments.items()
        )
        return self._inverted(
            binned_df.groupBy("group", "start", "ring")
            .agg(F.sum("frequency").alias("n"), *sum_exprs)
            .selectExpr("*", "sum(n) OVER (PARTITION BY group, start) AS size")
            .selectExpr("*", f"{weight} AS weight")
            .groupBy("group", "start", "size")
            .agg(
                *(
                    F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                    for name in moments
                )
            )
            .selectExpr(
                "group",
                "start",
                "size",
                *(f"m{i}" for i in self._axes),
                *(
                    f"{widening}D * (p{i}_{j} - m{i} * m{j}) AS p{i}_{j}"
                    for i, j in self._pairs
                ),
            )
        )

    def _inverted(self, estimate_df: DataFrame) -> DataFrame:
        """Regularise the covariance matrix ``p<i>_<j>`` and invert it with the sweep operator."""
        ridge_exprs = {
            f"p{i}_{i}": F.expr(
                f"p{i}_{i} + {resolution**2}D * (1 + {self.prior_rows} / size)"
            )
            for i, resolution in enumerate(self.resolutions)
        }
        passthrough_columns = ["group", "start", *(f"m{i}" for i in self._axes)]
        estimate_df = estimate_df.withColumns(
            {**ridge_exprs, "log_determinant": lit(0.0)}
        )
        for k in self._axes:
            sweep_exprs = (
                f"{_sweep_entry_sql(i, j, k)} AS p{i}_{j}" for i, j in self._pairs
            )
            log_determinant_expr = f"log_determinant + ln(p{k}_{k}) AS log_determinant"
            estimate_df = estimate_df.selectExpr(
                *passthrough_columns, log_determinant_expr, *sweep_exprs
            )
        negated_exprs = (f"-p{i}_{j} AS p{i}_{j}" for i, j in self._pairs)
        return estimate_df.selectExpr(
            *passthrough_columns, "log_determinant", *negated_exprs
        )


def _sweep_entry_sql(i: int, j: int, k: int) -> str:
    """Build SQL for entry (i, j) of a symmetric matrix swept on ``k``. A full sweep gives the negated inverse."""
    pivot, row, column = (f"p{min(axis, k)}_{max(axis, k)}" for axis in (k, i, j))
    if i == j == k:
        return f"-1 / {pivot}"
    return (
        f"p{i}_{j} / {pivot}"
        if k in (i, j)
        else f"p{i}_{j} - {row} * {column} / {pivot}"
    )


def _distance_bin_sql(distance: str | float) -> str:
    return f"floor({BINS_PER_LOG_UNIT} * log1p(pow({distance}, 2)))"


def _cube_root_of_chi_square(degrees_of_freedom: int) -> NormalDist:
    """Return the normal approximation to cbrt(chi-square / degrees of freedom) (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, math.sqrt(variance))
