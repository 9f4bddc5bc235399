"""A factorization machine (Rendle, 2010) for binary classification.

Each feature has a weight and a low-rank factor vector, and each pair of features adds the dot
product of their vectors to the log odds. All pairwise interactions are computed at once as half of
(square of the sum - sum of the squares), so the cost per row is linear in its number of features.
"""

from dataclasses import dataclass

import numpy as np

from tillcast.llm.arrays import lengths_to_offsets, concat_ranges
from tillcast.llm.words import TermIndex

_COMMON_TERM_ROWS = 1000
_COMMON_TERM_VALUE = 0.3
_MIN_STD = 0.01
_MAX_Z = 5
_INITIAL_STD = 0.02
_INITIAL_ACCUMULATOR = 1e-4


@dataclass(frozen=True)
class Features:
    """Per-row features: a set of hashed ``terms`` and at least one numeric value in ``statistics``."""

    terms: TermIndex
    statistics: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and hyperparameters for training with mini-batch AdaGrad.

    ``term_scale`` and ``statistic_scale`` multiply the feature values and so set the relative
    influence of terms and statistics. Each step drops a ``term_dropout`` fraction of a row's terms
    to prevent co-adaptation between terms that usually occur together.
    """

    rank: int = 8
    max_terms: int = 8192
    term_scale: float = 1.0
    statistic_scale: float = 1.0
    term_dropout: float = 0.0
    steps: int = 400
    batch_rows: int = 256
    weight_rate: float = 1.0
    factor_rate: float = 0.05
    weight_penalty: float = 0.03
    factor_penalty: float = 3.0
    seed: int = 0


@dataclass(frozen=True)
class Rows:
    """A sparse matrix in CSR format with no empty rows."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "Rows":
        """Return the rows at the given indices."""
        lengths = np.diff(self.bounds)[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return Rows(
            self.columns[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the given per-entry values by row."""
        return np.add.reduceat(entry_values, self.bounds[:-1])


class Design:
    """Builds the design matrix from standardized statistics and the terms selected in training."""

    def __init__(
        self, features: Features, labels: np.ndarray, training: TrainingConfig
    ):
        term_values = _compute_term_values(features.terms, labels)
        top_terms = np.sort(
            np.argsort(-term_values, kind="stable")[: training.max_terms]
        )
        self._hashes = features.terms.hashes[top_terms]
        self._values = training.term_scale * term_values[top_terms]
        self._centres = features.statistics.mean(axis=0)
        self._spreads = features.statistics.std(axis=0) + _MIN_STD
        self._statistic_scale = training.statistic_scale
        self.width = len(top_terms) + len(self._centres)

    def rows(self, features: Features) -> Rows:
        """Transform features into a sparse design matrix."""
        terms, (n_rows, n_statistics) = features.terms, features.statistics.shape
        column_by_code = np.full(len(terms.hashes), -1, np.int32)
        _, known_codes, columns = np.intersect1d(
            terms.hashes, self._hashes, True, return_indices=True
        )
        column_by_code[known_codes] = columns
        columns = column_by_code[terms.codes]
        known_entries = np.flatnonzero(columns >= 0)
        columns = columns[known_entries]
        offsets = np.searchsorted(known_entries, terms.bounds)

        z_scores = ((features.statistics - self._centres) / self._spreads).clip(
            -_MAX_Z, _MAX_Z
        )
        statistic_columns = np.tile(np.arange(len(self._hashes), self.width), n_rows)
        row_starts = np.repeat(offsets[:-1], n_statistics)
        return Rows(
            np.insert(columns, row_starts, statistic_columns),
            np.insert(
                self._values[columns],
                row_starts,
                self._statistic_scale * z_scores.ravel(),
            ),
            offsets + n_statistics * np.arange(n_rows + 1),
        )

    def thinned(self, rows: Rows, dropout: float, rng: np.random.Generator) -> Rows:
        """Apply dropout to the terms, rescaling the rest to preserve the expected log odds."""
        if not dropout:
            return rows
        is_term = rows.columns < len(self._hashes)
        keep_indices = np.flatnonzero(~is_term | (rng.random(len(is_term)) >= dropout))
        values = (
            np.where(is_term[keep_indices], 1 / (1 - dropout), 1)
            * rows.values[keep_indices]
        )
        return Rows(
            rows.columns[keep_indices],
            values,
            np.searchsorted(keep_indices, rows.bounds),
        )


class FactorizationMachine:
    """A factorization machine trained on labels in [0, 1] with L2-regularized logistic loss."""

    def __init__(
        self, features: Features, labels: np.ndarray, training: TrainingConfig
    ):
        rng = np.random.default_rng(training.seed)
        self.design = Design(features, labels, training)
        self.bias = np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)])
        self.weights = np.zeros(self.design.width)
        self.factors = rng.normal(0, _INITIAL_STD, (training.rank, self.design.width))

        rows = self.design.rows(features)
        param_groups = [
            (self.bias, training.weight_rate, 0.0),
            (self.weights, training.weight_rate, training.weight_penalty),
            (self.factors, training.factor_rate, training.factor_penalty),
        ]
        accumulators = [
            np.full_like(params, _INITIAL_ACCUMULATOR) for params, _, _ in param_groups
        ]
        for _ in range(training.steps):
            batch_indices = rng.choice(
                len(labels), min(training.batch_rows, len(labels)), replace=False
            )
            batch = self.design.thinned(
                rows.take(batch_indices), training.term_dropout, rng
            )
            loss_grads = self.loss_slopes(batch, labels[batch_indices])
            for (params, learning_rate, penalty), accumulator, loss_grad in zip(
                param_groups, accumulators, loss_grads
            ):
                grad = loss_grad + penalty / len(labels) * params
                accumulator += grad**2
                params -= learning_rate * grad / np.sqrt(accumulator)

    def probabilities(self, features: Features) -> np.ndarray:
        """Return each row's predicted probability of label 1."""
        return _sigmoid(self.log_odds(self.design.rows(features))[0])

    def log_odds(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and the weighted sum of its factor vectors."""
        factor_sums = np.array(
            [rows.sums(factor[rows.columns] * rows.values) for factor in self.factors]
        )
        sum_of_squares = rows.sums(
            (self.factors**2).sum(axis=0)[rows.columns] * rows.values**2
        )
        linear = self.bias + rows.sums(self.weights[rows.columns] * rows.values)
        return linear + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2, factor_sums

    def loss_slopes(self, rows: Rows, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean loss with respect to the bias, weights and factors."""

        def sum_by_column(entry_values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.columns, entry_values, self.design.width)

        log_odds, factor_sums = self.log_odds(rows)
        errors = (_sigmoid(log_odds) - labels) / len(labels)
        lengths = np.diff(rows.bounds)
        entry_grads = np.repeat(errors, lengths) * rows.values
        all_pairs_grad = np.array(
            [
                sum_by_column(entry_grads * np.repeat(total, lengths))
                for total in factor_sums
            ]
        )
        self_pairs_grad = self.factors * sum_by_column(entry_grads * rows.values)
        return (
            errors.sum(),
            sum_by_column(entry_grads),
            all_pairs_grad - self_pairs_grad,
        )


def _compute_term_values(terms: TermIndex, labels: np.ndarray) -> np.ndarray:
    """Compute each term's feature value, shrinking rare terms to prevent overfitting.

    The value grows with the term's class association beyond two standard errors. Frequent terms
    also get a small value without any association, because they may matter in interactions.
    """
    total_counts, positive_counts = np.zeros((2, len(terms.hashes)))
    for label, codes in zip(labels, np.split(terms.codes, terms.bounds[1:-1])):
        total_counts[codes] += 1
        positive_counts[codes] += label
    base_rate = (positive_counts.sum() + 1) / (total_counts.sum() + 2)
    excess = positive_counts - base_rate * total_counts
    significant_excess = np.maximum(
        np.abs(excess) - 2 * np.sqrt(total_counts * base_rate * (1 - base_rate)), 0
    )
    association = significant_excess / (
        np.where(excess > 0, 1 - base_rate, base_rate) * (total_counts + 2)
    )
    return association + _COMMON_TERM_VALUE * total_counts / (
        total_counts + _COMMON_TERM_ROWS
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
