"""Fit a multiplicative rate model, with one factor per dimension, that matches all marginal totals.

Uses raking (iterative proportional fitting): each dimension in turn is rescaled to match its
margins until convergence. Dimensions may have any number of levels. Small, sparse tables can take
thousands of iterations, so a table that fits in one task is warm-started with Newton's method. The
solution is unique, so the starting point only affects the speed of convergence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcost.operators.joins import lookup_join
from floorcost.workspace import materialize, materialize_and_measure

TOLERANCE = 1e-10
MAX_RAKING_ITERATIONS = 10_000
CELLS_IN_ONE_TASK = 500_000

NEWTON_STEPS = 200
CONJUGATE_GRADIENT_STEPS = 2_000
# Maximum change in a log rate per Newton step.
MAX_STEP = 4.0


def fit_margins(
    cells: DataFrame, dimensions: Sequence[str], exposure: str, amount: str
) -> DataFrame:
    """Add ``fitted_rate`` such that ``exposure * fitted_rate`` sums to ``amount`` in every level.

    ``cells`` must have one row per combination of ``dimensions``, with positive exposure and amount.
    Null is treated as its own level.
    """
    initial_cols = {
        "_amount": F.col(amount).cast("double"),
        "_fitted": F.col(exposure).cast("double"),
    }
    fit, metrics = materialize_and_measure(
        cells.withColumns(initial_cols), cells=F.count("*")
    )
    if metrics["cells"] <= CELLS_IN_ONE_TASK:
        fit = materialize(_newton_start(fit, dimensions))
    for _ in range(MAX_RAKING_ITERATIONS):
        fit, metrics = materialize_and_measure(
            _rake(fit, dimensions), miss=F.max("_miss")
        )
        if (metrics["miss"] or 0) <= TOLERANCE:
            rate = F.col("_fitted") / F.col(exposure)
            return fit.select(*cells.columns, rate.alias("fitted_rate"))
    raise ArithmeticError(
        f"margins are still off by {metrics['miss']:.1e} after {MAX_RAKING_ITERATIONS} sweeps"
    )


def _rake(fit: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Run one raking iteration. ``_miss`` is the largest relative error among a cell's margins."""
    factor = F.col("_factor")
    updated_cols = {
        "_fitted": F.col("_fitted") * factor,
        "_miss": F.greatest("_miss", F.abs(factor - 1)),
    }
    fit = fit.withColumn("_miss", F.lit(0.0))
    for name in dimensions:
        factors = fit.groupBy(name).agg(
            F.expr("sum(_amount) / sum(_fitted) AS _factor")
        )
        fit = (
            lookup_join(fit, factors, name, nulls_match=True)
            .withColumns(updated_cols)
            .drop("_factor")
        )
    return fit


def _newton_start(fit: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Warm-start the fit with Newton-CG Poisson regression, in memory linear in the cell count."""

    def solve(table: pa.Table) -> pa.Table:
        encoded_cols = [
            table[name].combine_chunks().dictionary_encode("encode")
            for name in dimensions
        ]
        offsets = np.cumsum([0, *(len(column.dictionary) for column in encoded_cols)])
        levels = np.array(
            [
                column.indices.to_numpy() + offset
                for column, offset in zip(encoded_cols, offsets)
            ]
        )
        amount, fitted = table["_amount"].to_numpy(), table["_fitted"].to_numpy()

        def sum_by_level(values: np.ndarray) -> np.ndarray:
            return np.bincount(levels.ravel(), np.tile(values, len(levels)))

        def compute_newton_step(residual: np.ndarray) -> np.ndarray:
            diagonal = sum_by_level(fitted)
            step = np.zeros(len(fitted))
            direction = residual / diagonal
            norm_sq = initial_norm_sq = residual @ direction
            for _ in range(CONJUGATE_GRADIENT_STEPS):
                cell_direction = direction[levels].sum(axis=0)
                # The factors are only identifiable up to scale, so add a small damping term.
                hessian_product = (
                    sum_by_level(fitted * cell_direction) + 1e-12 * diagonal * direction
                )
                step_size = norm_sq / (direction @ hessian_product)
                step = step + step_size * cell_direction
                residual = residual - step_size * hessian_product
                prev_norm_sq = norm_sq
                norm_sq = residual @ (residual / diagonal)
                if norm_sq <= 1e-10 * initial_norm_sq:
                    break
                direction = residual / diagonal + norm_sq / prev_norm_sq * direction
            return step / max(1.0, np.abs(step).max() / MAX_STEP)

        for _ in range(NEWTON_STEPS):
            for level in levels:
                fitted = fitted * (sum_by_level(amount) / sum_by_level(fitted))[level]
            residual = sum_by_level(amount - fitted)
            if np.abs(residual / sum_by_level(amount)).max() <= TOLERANCE / 1_000:
                break
            step = compute_newton_step(residual)
            while amount @ step < fitted @ np.expm1(step) and np.abs(step).max() > 1e-3:
                step /= 2
            fitted = fitted * np.exp(step)
        return table.drop_columns("_fitted").append_column("_fitted", [fitted])

    return fit.groupBy().applyInArrow(solve, fit.schema)
