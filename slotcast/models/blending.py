"""Blend the ``pred_<model>`` columns of several models into a single prediction.

One aggregation reduces the data to a few sums of products. Any number of candidate weights can then
be scored from those statistics without another pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.errors import DataCheckError
from slotcast.functions import metrics
from slotcast.functions.numbers import clip_to_unit

RIDGE_PENALTY = 0.1

# Candidate weights in percent, in tie-breaking order.
TWO_MODEL_GRID = tuple((a, 100 - a) for a in range(0, 101, 5))
THREE_MODEL_GRID = tuple(
    percents
    for percents in product(range(20, 56, 5), range(20, 56, 5), range(0, 36, 5))
    if sum(percents) == 100
)


@dataclass(frozen=True)
class Blend:
    """A weighted sum of predictions, with its metrics on the data it was fitted to."""

    method: str
    weights: Mapping[str, float]
    intercept: float = 0.0
    squared_error: float | None = None
    r2: float | None = None

    def column(self) -> Column:
        """Return the blended demand clipped to [0, 1], or null if any prediction is null."""
        terms = (
            F.col(f"pred_{model}") * weight for model, weight in self.weights.items()
        )
        return clip_to_unit(sum(terms, F.lit(self.intercept)))


@dataclass(frozen=True)
class BlendDataset:
    """Rows with ``demand`` and every model's prediction, plus their summary statistics."""

    frame: DataFrame
    models: Sequence[str]
    n_rows: int
    mean_demand: float | None
    demand_spread: float
    error_products: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, models: Sequence[str]) -> BlendDataset:
        errors = [f"(pred_{model} - demand)" for model in models]
        products = aggregate_matrix(errors, errors, "zeroifnull(sum({} * {}))")
        row = df.agg(
            F.count("*"), F.avg("demand"), metrics.demand_spread(), products
        ).first()
        return cls(df, tuple(models), row[0], row[1], row[2], np.array(row[3]))

    def alone(self, model: str) -> Blend:
        """Return the blend that gives ``model`` all the weight."""
        return self._convex(model, [int(name == model) for name in self.models])

    def grid(self, candidates: Sequence[Sequence[int]]) -> list[Blend]:
        """Return a scored blend for each tuple of percentage weights."""
        return [
            self._convex("grid", percents_to_weights(percents))
            for percents in candidates
        ]

    def best_convex(self) -> Blend:
        """Return the lowest-error blend with non-negative weights that sum to 1.

        The optimum uses some subset of the models. On that subset only the sum constraint is
        active, so the weights solve a linear system. Every subset is tried.
        """
        products = self.error_products / (self.error_products.max() or 1)
        candidates = []
        for size in range(1, len(self.models) + 1):
            for subset in map(list, combinations(range(len(self.models)), size)):
                system = np.pad(
                    products[np.ix_(subset, subset)], (0, 1), constant_values=1
                )
                system[size, size] = 0
                solution = np.linalg.lstsq(system, np.eye(size + 1)[size], rcond=None)[
                    0
                ][:size]
                if (solution >= 0).all():
                    weights = np.zeros(len(self.models))
                    weights[subset] = solution / solution.sum()
                    candidates.append(self._convex("convex", weights.tolist()))
        return min(candidates, key=lambda blend: blend.squared_error)

    def ridge(self, penalty: float = RIDGE_PENALTY) -> Blend:
        """Fit a ridge regression on the unscaled predictions, with an unpenalised intercept.

        Weights may have any sign and the output can fall outside [0, 1], so computing the error
        after clipping takes an extra pass.
        """
        columns = [f"pred_{model}" for model in self.models]
        averages = F.array(*map(F.avg, [*columns, "demand"]))
        products = aggregate_matrix(
            columns, [*columns, "demand"], "covar_pop({}, {}) * count(*)"
        )
        means, scatter = map(np.array, self.frame.agg(averages, products).first())
        blend = solve_ridge(self.models, means, scatter, penalty)
        return self._scored(
            blend, self.frame.agg(metrics.squared_error(blend.column())).first()[0]
        )

    def _convex(self, method: str, weights: Sequence[Fraction | float]) -> Blend:
        blend = Blend(method, dict(zip(self.models, map(float, weights))))
        return self._scored(blend, blend_error(weights, self.error_products))

    def _scored(self, blend: Blend, error: float) -> Blend:
        r2 = 1 - error / self.demand_spread if self.demand_spread else None
        return replace(blend, squared_error=error, r2=r2)


def percents_to_weights(percents: Sequence[int]) -> list[Fraction]:
    return [Fraction(percent, 100) for percent in percents]


def blend_error(
    weights: Sequence[Fraction | float], error_products: np.ndarray
) -> float:
    """Return the sum of squared errors for non-negative weights that sum to 1.

    Such blends never need clipping, so the error is a quadratic form. It is evaluated with exact
    fractions so that rounding cannot break ties between interchangeable models.
    """
    exact_weights = list(map(Fraction, weights))
    products = np.ndenumerate(error_products)
    return float(
        sum(
            exact_weights[i] * exact_weights[j] * Fraction(value)
            for (i, j), value in products
        )
    )


def solve_ridge(
    models: Sequence[str], means: np.ndarray, scatter: np.ndarray, penalty: float
) -> Blend:
    """Solve for the ridge blend from the means and centred sums of products.

    ``means`` and the columns of ``scatter`` list the predictions first and demand last.
    ``scatter`` has one row per model.
    """
    weights = np.linalg.solve(
        scatter[:, :-1] + penalty * np.eye(len(models)), scatter[:, -1]
    )
    intercept = float(means[-1] - means[:-1] @ weights)
    return Blend("ridge", dict(zip(models, weights.tolist())), intercept)


def select_best_blend(blends: Sequence[Blend]) -> Blend:
    """Return the first blend with the highest R2, or the first blend if demand is constant."""
    return max(blends, key=lambda blend: blend.r2 or 0.0)


def fit_ridge_and_grid(dataset: BlendDataset) -> dict[str, Blend]:
    """Return the 'ridge' blend, the best three-model 'grid' blend, and the better one as 'final'.

    Ties go to the grid blend because it is simpler.
    """
    if not dataset.n_rows:
        raise DataCheckError("no row has both a demand and all three predictions")
    ridge = dataset.ridge()
    grid = min(dataset.grid(THREE_MODEL_GRID), key=lambda blend: blend.squared_error)
    final = ridge if ridge.squared_error < grid.squared_error else grid
    return {"ridge": ridge, "grid": grid, "final": final}


def aggregate_matrix(
    row_exprs: Sequence[str], column_exprs: Sequence[str], agg_template: str
) -> Column:
    """Build a nested array that applies the SQL ``agg_template`` to each pair of expressions."""
    matrix_rows = (
        ", ".join(agg_template.format(row, column) for column in column_exprs)
        for row in row_exprs
    )
    return F.expr(f"array({', '.join(f'array({row})' for row in matrix_rows)})")
