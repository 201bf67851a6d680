"""PageRank with a guaranteed error bound, using few passes over the edges.

The scores are proportional to the solution x of x = 1 + damping * push(x), where push propagates
each node's value along its edges; normalising x to sum to 1 accounts for dangling nodes.
On graphs with tight communities, power iteration reduces the error by only a factor of ``damping``
per pass. Instead, every few passes are combined with optimal weights (restarted GMRES; Saad and
Schultz, 1986), which needs about a third as many passes.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, greatest, lit

from claimloom.operators.lookup import Lookup
from claimloom.scratch import (
    checkpoint,
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

PASSES_PER_CYCLE = 8
RESIDUAL_COLUMNS = [f"wave_{index}" for index in range(PASSES_PER_CYCLE + 1)]


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Return node, score and in_degree for edges (src, dst, share) whose shares sum to 1 per src.

    The L1 error of the scores is below ``tolerance``.
    """
    edges = materialize(
        edges.select("src", "dst", (col("share") * damping).alias("flow"))
    )
    endpoints = edges.selectExpr("posexplode(array(src, dst)) AS (is_target, node)")
    nodes = endpoints.groupBy("node").agg(F.sum("is_target").alias("in_degree"))
    state = nodes.withColumns({"mass": lit(0.0), "residual": lit(1.0)})
    error_bound, backing_table = np.inf, state
    while error_bound > tolerance:
        state, residuals, relative_residual = _run_cycle(edges, state)
        drop_materialized(backing_table)
        error_bound = 2 * relative_residual / (1 - damping)
        backing_table = residuals
    masses = state.withColumn("mass", _estimate(col("mass"), col("residual")))
    score = col("mass") / masses.select(F.sum("mass")).scalar()
    return masses.select("node", score.alias("score"), "in_degree")


def _run_cycle(
    edges: DataFrame, state: DataFrame
) -> tuple[DataFrame, DataFrame, float]:
    """Propagate the residual for several passes and add the best linear combination to the mass.

    The fitted weights are compared with an unweighted sum, so a cycle never does worse than power
    iteration. Returns the new state, the materialized table backing it, and the L1 norm of its
    residual relative to its mass.
    """
    current = Lookup.of(state.withColumnRenamed("residual", RESIDUAL_COLUMNS[0]))
    all_passes = current.table
    for previous, name in zip(RESIDUAL_COLUMNS, RESIDUAL_COLUMNS[1:]):
        contributions = current.select(col("node").alias("src"), previous).join(
            edges, "src"
        )
        inflow = F.sum(col("flow") * col(previous)).alias(name)
        # The initial residual has a row for every node, so it bounds the size of every later one.
        current = current.bounding(
            checkpoint(contributions.groupBy(col("dst").alias("node")).agg(inflow))
        )
        all_passes = all_passes.unionByName(current.table, allowMissingColumns=True)
    sums = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("in_degree", "mass", *RESIDUAL_COLUMNS)
    ]
    dot_products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(RESIDUAL_COLUMNS, 2)
    )
    residuals, metrics = materialize_with_metrics(
        all_passes.groupBy("node").agg(*sums),
        nodes=count("*"),
        gram=expr(f"array({dot_products})"),
    )
    if not metrics["nodes"]:
        return state, residuals, 0.0

    candidates = [
        _apply_extrapolation(weights)
        for weights in (
            _fit_extrapolation_weights(metrics["gram"]),
            np.ones(PASSES_PER_CYCLE),
        )
    ]
    totals = residuals.select(
        *(
            array(F.sum(F.abs(residual)), F.sum(_estimate(mass, residual)))
            for mass, residual in candidates
        )
    ).first()
    best = min(range(len(candidates)), key=lambda index: totals[index][0])
    mass, residual = candidates[best]
    next_state = residuals.select(
        "node", "in_degree", mass.alias("mass"), residual.alias("residual")
    )
    return next_state, residuals, totals[best][0] / totals[best][1]


def _fit_extrapolation_weights(upper_triangle: list[float]) -> np.ndarray:
    """Return the per-pass weights that minimise the sum of squared residuals."""
    gram = np.zeros((len(RESIDUAL_COLUMNS), len(RESIDUAL_COLUMNS)))
    gram[np.triu_indices(len(RESIDUAL_COLUMNS))] = upper_triangle
    gram += np.triu(gram, 1).T
    diff_matrix = -np.diff(np.eye(len(RESIDUAL_COLUMNS)), axis=0)
    return np.linalg.lstsq(
        diff_matrix @ gram @ diff_matrix.T, diff_matrix @ gram[0], rcond=1e-14
    )[0]


def _apply_extrapolation(pass_weights: np.ndarray) -> tuple[Column, Column]:
    """Return the mass and residual after adding the residual vectors weighted by ``pass_weights``.

    Each vector moved into the mass is replaced in the residual by the next pass's vector.
    """

    def weighted_sum(weights: np.ndarray) -> Column:
        return expr(
            " + ".join(
                f"{weight:.17e} * {name}"
                for weight, name in zip(weights, RESIDUAL_COLUMNS)
            )
        )

    return col("mass") + weighted_sum(pass_weights), weighted_sum(
        np.append(1.0, pass_weights) - np.append(pass_weights, 0.0)
    )


def _estimate(mass: Column, residual: Column) -> Column:
    """Estimate the solution x, clamped to its known lower bound of 1."""
    return greatest(mass + residual, lit(1.0))
