"""Newton's method for maximising a logistic likelihood.

``compute_moments`` is additive over blocks of rows, so Spark can sum its results across partitions.
"""

from typing import NamedTuple

import numpy as np

MAX_STEPS = 200

# Convergence tolerances on the deviance reduction predicted for a full Newton step.
_ABSOLUTE_GAIN = 1e-11
_RELATIVE_GAIN = 1e-15
# Tolerances so that rounding error is not mistaken for a deviance increase or a higher rank.
_DEVIANCE_NOISE = 1e-12
_PIVOT_NOISE = 1e-13
_EIGENVALUE_NOISE = 1e-14
# Clip absolute log-odds so that negligible probabilities stay above 0 and preserve curvature.
_MAX_MARGIN = 100
_SETBACKS_BEFORE_RESTART = 3
# The final step is not evaluated, so it is applied only if every component is smaller than this.
_UNCHECKED_STEP = 1e-3


class ConvergenceError(ValueError):
    """Raised when a fit does not converge to the maximum likelihood."""


class Block(NamedTuple):
    """Binomial data: predictor rows ``x`` with counts of ``trials`` and positive ``events``."""

    x: np.ndarray
    trials: np.ndarray
    events: np.ndarray


class Moments(NamedTuple):
    """Deviance, score and Fisher information of ``n_rows`` rows at one set of coefficients."""

    n_rows: float
    deviance: float
    score: np.ndarray
    information: np.ndarray


def compute_moments(block: Block, beta: np.ndarray) -> Moments:
    """Compute a block's moments at ``beta``, numerically stable for probabilities near 0 or 1."""
    x, trials, events = block
    log_odds = x @ beta
    predicted_positive = log_odds > 0
    margin = np.abs(log_odds)
    error_odds = np.exp(-np.minimum(margin, _MAX_MARGIN))
    error_prob = error_odds / (1 + error_odds)
    errors = np.where(predicted_positive, trials - events, events)
    expected_errors = trials * error_prob
    return Moments(
        n_rows=trials.sum(),
        deviance=2 * (trials @ np.log1p(error_odds) + errors @ margin),
        score=x.T
        @ np.where(
            predicted_positive, expected_errors - errors, errors - expected_errors
        ),
        information=(x.T * (expected_errors * (1 - error_prob))) @ x,
    )


def solve_psd(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve a positive semi-definite system, normalising for differences in column scale.

    Eigenvalues are floored at a small positive value, so components of ``target`` in the null space
    are not discarded.
    """
    scale = np.sqrt(np.diag(matrix))
    scale = np.where(scale > 0, scale, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix / scale / scale[:, None])
    eigenvectors /= scale[:, None]
    return (
        eigenvectors
        / np.maximum(eigenvalues, _EIGENVALUE_NOISE)
        @ (eigenvectors.T @ target)
    )


class NewtonSolver:
    """Damped Newton solver. Pass the moments at ``beta`` to ``advance`` until ``done`` is true.

    If the likelihood has no finite maximum, the solver stops once the deviance converges.

    A warm start saves iterations, but it can saturate the prediction for a household with extreme
    activity, so that its curvature vanishes and steps repeatedly overshoot. After a few rejected
    steps the solver restarts from 0, where every row has maximum curvature.
    """

    def __init__(self, start: np.ndarray):
        self._begin(start)

    @property
    def done(self) -> bool:
        """Whether the solver has converged or reached ``MAX_STEPS``."""
        return self.converged or self._steps >= MAX_STEPS

    def solution(self, model_name: object) -> np.ndarray:
        """Return the fitted coefficients, or raise ``ConvergenceError`` if not converged."""
        if not self.converged:
            raise ConvergenceError(
                f"the fit of {model_name} did not converge in {MAX_STEPS} steps"
            )
        return self.beta

    def advance(self, moments: Moments) -> None:
        """Take a Newton step if ``beta`` improved the deviance; otherwise halve the last step."""
        max_deviance = (
            np.inf if self.best is None else self.best.deviance * (1 + _DEVIANCE_NOISE)
        )
        is_better = moments.deviance <= max_deviance
        is_worse_than_cold_start = (
            self.best is None and moments.deviance > 2 * np.log(2) * moments.n_rows
        )
        self._steps += 1
        self._setbacks += not is_better
        if self._is_warm and (
            is_worse_than_cold_start or self._setbacks > _SETBACKS_BEFORE_RESTART
        ):
            self._begin(np.zeros_like(self.beta))
        elif is_better:
            self.best, self._best_beta = moments, self.beta
            self.beta = self.beta + self._step(moments)
        else:
            self.beta = (self.beta + self._best_beta) / 2
            self._trusted_gain = self.best.score @ (self.beta - self._best_beta)
        if self.done and not self.converged:
            self.beta = self._best_beta

    def _begin(self, start: np.ndarray) -> None:
        self.beta = self._best_beta = start
        self.best: Moments | None = None
        self.converged = False
        self._gain = self._trusted_gain = np.inf
        self._steps = self._setbacks = 0
        self._is_warm = start.any()

    def _step(self, moments: Moments) -> np.ndarray:
        step = solve_psd(moments.information, moments.score)
        gain = moments.score @ step
        previous_gain = self._gain
        tolerance = _ABSOLUTE_GAIN + _RELATIVE_GAIN * moments.deviance
        self._gain, self.converged = gain, bool(gain <= tolerance)
        if self.converged:
            return (
                step if np.all(np.abs(step) < _UNCHECKED_STEP) else np.zeros_like(step)
            )
        # Regrow the trust region gradually after a rejected step. Gain cannot exceed the deviance.
        self._trusted_gain = min(2 * self._trusted_gain, moments.deviance)
        if gain > self._trusted_gain:
            return step * self._trusted_gain / gain
        if gain < 1 and np.isclose(gain / previous_gain, 1 / np.e, rtol=0.02):
            # Separation: a coefficient diverges by one unit per step, so extrapolate to convergence.
            return step * (1 + np.log(gain / tolerance))
        return step


def fit_block(block: Block, ridge: float = 0.0) -> NewtonSolver:
    """Fit one block with an optional L2 penalty and return the finished solver."""
    penalty = ridge * np.eye(block.x.shape[1])
    solver = NewtonSolver(np.zeros(len(penalty)))
    while not solver.done:
        n_rows, deviance, score, information = compute_moments(block, solver.beta)
        penalty_gradient = penalty @ solver.beta
        deviance += penalty_gradient @ solver.beta
        solver.advance(
            Moments(n_rows, deviance, score - penalty_gradient, information + penalty)
        )
    return solver


def find_independent_columns(gram: np.ndarray) -> list[int]:
    """Return the indices of columns linearly independent of earlier ones, given the Gram matrix."""
    residual = gram.copy()
    combinations = np.eye(len(gram))
    norms = np.sqrt(np.diag(gram))
    independent_columns = []
    for column in range(len(gram)):
        pivot = residual[column, column]
        # A residual's rounding error scales with the columns that were subtracted from it.
        if pivot > _PIVOT_NOISE * (np.abs(combinations[column]) @ norms) ** 2:
            independent_columns.append(column)
            multipliers = residual[column] / pivot
            combinations -= np.outer(multipliers, combinations[column])
            residual -= np.outer(multipliers, residual[column])
    return independent_columns
