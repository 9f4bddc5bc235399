"""Bidirectional stepwise selection of model terms by AIC."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillcast.frames import create_local_df
from tillcast.models.formula import Formula
from tillcast.models.logistic import LogisticFit
from tillcast.models.training import FitRequest, TrainingSet
from tillcast.schema import LAGS

TermSet = frozenset[str]


class SelectionStep(NamedTuple):
    """One selection step (``start``, ``add`` or ``drop``) and the resulting AIC."""

    move: str
    term: str
    aic: float


@dataclass(frozen=True)
class SelectionResult:
    """The selection path and final fit. ``fit.formula`` is the selected formula."""

    path: tuple[SelectionStep, ...]
    fit: LogisticFit

    def path_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per selection step, numbered from 0."""
        rows = [
            (step_no, *step, self.fit.n_rows) for step_no, step in enumerate(self.path)
        ]
        schema = "step_no int, move string, term string, aic double, n_rows bigint"
        return create_local_df(spark, rows, schema)


def select_terms(
    df: DataFrame,
    scope: Formula,
    keep: Collection[str] = LAGS[:1],
    weight: str | None = None,
) -> SelectionResult:
    """Starting from ``keep``, greedily add or drop one term at a time until the AIC stops improving.

    All fits use the complete cases for ``scope``, so their AICs are comparable. A factor's levels
    are added or dropped together, and ties are broken by term name. See ``CellCounts`` for
    ``weight``.
    """
    training_set = TrainingSet(df, scope, weight=weight)
    selected = frozenset(keep)
    optional_terms = sorted(set(scope.terms) - selected)
    estimate_aic = cache(training_set.estimate_aic)
    fits: dict[TermSet, LogisticFit] = {}

    moves = [("start", " + ".join(scope.only(selected).terms), selected)]
    while True:
        if not fits.keys() >= {
            selected,
            *(selected ^ {term} for term in optional_terms),
        }:
            candidates = _predict_next_candidates(
                selected, optional_terms, estimate_aic
            )
            unfitted = [terms for terms in candidates if terms not in fits]
            fits.update(
                zip(
                    unfitted,
                    training_set.fit_many([FitRequest(terms) for terms in unfitted]),
                )
            )
        term = _find_best_move(selected, optional_terms, lambda terms: fits[terms].aic)
        if term is None:
            path = tuple(
                SelectionStep(move, term_name, fits[terms].aic)
                for move, term_name, terms in moves
            )
            return SelectionResult(path, fits[selected])
        selected ^= {term}
        moves.append(("add" if term in selected else "drop", term, selected))


def _predict_next_candidates(
    selected: TermSet,
    optional_terms: Sequence[str],
    estimate_aic: Callable[[TermSet], float],
) -> list[TermSet]:
    """Use estimated AICs to predict which models the remaining steps will compare.

    Fitting these as a batch lets them share passes over the data. The estimates never affect the
    selection; if they are wrong, the missing models are fitted on demand.
    """
    candidates = [selected]
    while True:
        candidates += [selected ^ {term} for term in optional_terms]
        term = _find_best_move(selected, optional_terms, estimate_aic)
        if term is None:
            return list(dict.fromkeys(candidates))
        selected ^= {term}


def _find_best_move(
    selected: TermSet,
    optional_terms: Sequence[str],
    get_aic: Callable[[TermSet], float],
) -> str | None:
    """Return the term whose addition or removal lowers the AIC most, or None if none lowers it.

    Differences within numerical tolerance are treated as ties.
    """
    current_aic = get_aic(selected)
    aic_by_term = {term: get_aic(selected ^ {term}) for term in optional_terms}
    tolerance = 1e-8 + 1e-12 * abs(current_aic)
    best_aic = min(aic_by_term.values(), default=current_aic)
    if best_aic >= current_aic - tolerance:
        return None
    return min(
        term for term in optional_terms if aic_by_term[term] <= best_aic + tolerance
    )
