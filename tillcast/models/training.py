"""Unregularised logistic regression implemented as iterative Spark aggregations.

Each Newton iteration is one pass over the aggregated training cells, shared by every model being
fitted, such as all candidates of a stepwise search or all cross-validation folds. Only aggregates
whose size depends on the model are collected. A fit that does not converge raises
``ConvergenceError``.

MLlib's GLM is not used because it needs separate passes for each model, takes undamped steps that
diverge on households with extreme activity, and does not detect aliased columns, which the AIC
depends on.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillcast.models.cells import CellCounts
from tillcast.models.formula import Formula
from tillcast.models.logistic import Coefficient, LogisticFit, LogisticModel
from tillcast.models.newton import (
    Block,
    Moments,
    NewtonSolver,
    fit_block,
    find_independent_columns,
    compute_moments,
    solve_psd,
)

# The ridge penalty keeps a pilot fit finite when a rare level has only one class in its block.
_PILOT_RIDGE = 0.01


class FitRequest(NamedTuple):
    """A model to fit: a subset of the training set's terms, optionally limited to given parts."""

    terms: Collection[str]
    parts: Collection[int] | None = None


class _EvaluationRequest(NamedTuple):
    """Coefficients to evaluate, with the feature indices and the parts that they apply to."""

    columns: list[int]
    beta: np.ndarray
    parts: Collection[int] | None


class TrainingSet:
    """The complete cases for a formula, prepared for fitting any subset of its terms.

    See ``CellCounts`` for ``part`` and ``weight``.
    """

    def __init__(
        self,
        rows: DataFrame,
        formula: Formula,
        part: str | None = None,
        weight: str | None = None,
    ):
        self.formula = formula
        self._cells = CellCounts(rows, formula, part, weight)
        self._features = self._cells.features
        n_features = len(self._features)
        self._gram, self._curvature, self._pull = self._cells.total(
            _compute_pilot_sums,
            [(n_features, n_features), (n_features, n_features), (n_features,)],
        )

    def fit(self) -> LogisticFit:
        """Fit the full formula on all rows."""
        return self.fit_many([FitRequest(self.formula.terms)])[0]

    def fit_many(self, requests: Sequence[FitRequest]) -> list[LogisticFit]:
        """Fit several models in shared passes, skipping each model once it has converged."""
        formulas = [self.formula.only(request.terms) for request in requests]
        columns = [self._estimable(formula.terms) for formula in formulas]
        solvers = [
            NewtonSolver(self._start(model_columns)) for model_columns in columns
        ]
        while active := [
            index for index, solver in enumerate(solvers) if not solver.done
        ]:
            probes = [
                _EvaluationRequest(columns[i], solvers[i].beta, requests[i].parts)
                for i in active
            ]
            for index, moments in zip(active, self._evaluate(probes)):
                solvers[index].advance(moments)
        return [self._describe(*fitted) for fitted in zip(formulas, columns, solvers)]

    def estimate_aic(self, terms: Collection[str]) -> float:
        """Approximate the AIC up to a constant from the pilot fits, without scanning the data."""
        columns = self._estimable(terms)
        return 2 * len(columns) - float(self._start(columns) @ self._pull[columns])

    def _design_columns(self, terms: Collection[str]) -> list[int]:
        """Return the intercept and feature indices for ``terms``, excluding reference levels."""
        return [0] + [
            index
            for index, feature in enumerate(self._features[1:], start=1)
            if feature.column in terms
            and (
                feature.level is None
                or self._features[index - 1].column == feature.column
            )
        ]

    def _estimable(self, terms: Collection[str]) -> list[int]:
        columns = self._design_columns(terms)
        return [
            columns[i]
            for i in find_independent_columns(self._gram[np.ix_(columns, columns)])
        ]

    def _start(self, columns: list[int]) -> np.ndarray:
        """Return initial coefficients for ``columns`` that best match the pooled pilot fits."""
        return solve_psd(self._curvature[np.ix_(columns, columns)], self._pull[columns])

    def _evaluate(self, probes: list[_EvaluationRequest]) -> list[Moments]:
        """Compute the moments for every evaluation request in a single pass."""
        sizes = [len(probe.columns) for probe in probes]
        shapes = [shape for size in sizes for shape in ((), (), (size,), (size, size))]
        sums = self._cells.total(partial(_compute_block_moments, probes=probes), shapes)
        return [Moments(*sums[start : start + 4]) for start in range(0, len(sums), 4)]

    def _describe(
        self, formula: Formula, columns: list[int], solver: NewtonSolver
    ) -> LogisticFit:
        estimates = dict(zip(columns, solver.solution(formula).tolist()))
        covariance = solve_psd(solver.best.information, np.eye(len(columns)))
        std_errors = dict(zip(columns, np.sqrt(np.abs(np.diag(covariance))).tolist()))
        weights = {}
        level_weights = {factor: {} for factor in formula.factor_terms}
        for index, (column, level) in enumerate(self._features[1:], start=1):
            if column in level_weights:
                level_weights[column][level] = estimates.get(index, 0.0)
            elif column in formula.terms:
                weights[column] = estimates.get(index, 0.0)
        coefficients = tuple(
            Coefficient(
                self._features[index].name, estimates.get(index), std_errors.get(index)
            )
            for index in self._design_columns(formula.terms)
        )
        model = LogisticModel(estimates.get(0, 0.0), weights, level_weights)
        n_rows = int(solver.best.n_rows)
        deviance = float(solver.best.deviance)
        return LogisticFit(formula, model, coefficients, n_rows, deviance)


def fit_logistic(
    rows: DataFrame, formula: Formula, weight: str | None = None
) -> LogisticFit:
    """Fit ``formula`` by maximum likelihood on the rows with no nulls in its columns."""
    return TrainingSet(rows, formula, weight=weight).fit()


def _compute_pilot_sums(block: Block, _part: np.ndarray) -> list[np.ndarray]:
    """Return a block's Gram matrix and a quadratic log-likelihood approximation at its own fit.

    Pooling the approximations warm-starts the exact solver, so it converges in few passes.
    """
    beta = fit_block(block, _PILOT_RIDGE).beta
    moments = compute_moments(block, beta)
    return [
        block.x.T @ block.x,
        moments.information,
        moments.information @ beta + moments.score,
    ]


def _compute_block_moments(
    block: Block, part: np.ndarray, probes: Sequence[_EvaluationRequest]
) -> Iterator[np.ndarray]:
    x, trials, events = block
    for columns, beta, parts in probes:
        rows = slice(None) if parts is None else np.isin(part, list(parts))
        yield from compute_moments(
            Block(x[:, columns][rows], trials[rows], events[rows]), beta
        )
