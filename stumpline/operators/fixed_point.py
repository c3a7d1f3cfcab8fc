"""Accelerated fixed-point iteration that solves ``value = step(value)`` with one value per row."""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    col,
    expr,
    lit,
    zip_with,
)

from stumpline.sources.workspace import materialised

logger = logging.getLogger(__name__)


def solve_fixed_point(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: float,
    history_size: int = 16,
    max_steps: int = 2000,
) -> DataFrame:
    """Iterate ``step`` until no row's error exceeds ``tolerance``, and return the converged rows.

    ``start`` holds an initial ``value`` and a positive ``weight`` per row. ``step`` must keep all
    columns and add ``proposal``, an improved estimate, and ``error``, an error bound for ``value``.

    Each iteration is a Spark job, so Anderson acceleration (Walker and Ni, 2011) is used to reduce
    their number: the next value is the linear combination of the last ``history_size`` proposals
    that minimises the weighted residual. Only that many sums are sent to the driver per iteration.
    """
    empty_array = array().cast("array<double>")
    state = start.withColumns({"_proposals": empty_array, "_changes": empty_array})
    gram_matrix = np.zeros((history_size, history_size))
    metric_exprs = [
        F.max("error").alias("error"),
        array(*(_residual_inner_product(lag) for lag in range(history_size))).alias(
            "overlaps"
        ),
    ]
    residual = col("proposal") - col("value")
    history = {
        "_proposals": F.slice(
            array_prepend("_proposals", col("proposal")), 1, history_size
        ),
        "_changes": F.slice(array_prepend("_changes", residual), 1, history_size),
    }

    for iteration in range(1, max_steps + 1):
        observation = Observation()
        state = materialised(
            step(state).withColumns(history).observe(observation, *metric_exprs)
        )
        metrics = observation.get
        logger.info(
            "Step %s leaves an error of at most %s", iteration, metrics["error"]
        )
        if (metrics["error"] or 0.0) <= tolerance:
            return state.select(*start.columns)

        gram_matrix[1:, 1:] = gram_matrix[:-1, :-1]
        gram_matrix[0, :] = gram_matrix[:, 0] = metrics["overlaps"]
        num_residuals = min(iteration, history_size)
        weights = _solve_mixing_weights(gram_matrix[:num_residuals, :num_residuals])
        terms = zip_with(
            "_proposals", lit(weights.tolist()), lambda value, weight: value * weight
        )
        next_value = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
        state = state.withColumn("value", next_value).drop("proposal", "error")

    raise ArithmeticError(f"No solution within {tolerance} after {max_steps} steps")


def _residual_inner_product(lag: int) -> Column:
    """Return the weighted inner product of the latest residual and the one ``lag`` steps back."""
    return expr(f"coalesce(sum(weight * get(_changes, 0) * get(_changes, {lag})), 0)")


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights that sum to 1 and minimise the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
