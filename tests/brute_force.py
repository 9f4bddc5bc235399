"""Reference implementations of the models in pandas, sharing no code with the library."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd

LABEL = "egg_week0"
LAGS = ["egg_week1", "egg_week2", "egg_week3"]
FINAL_TERMS = [*LAGS, "line_count"]
NUMERIC_COLUMNS = [*FINAL_TERMS, "avg_basket_discount", "avg_basket_spend"]
CATEGORICAL_COLUMNS = [
    "marital_status_code",
    "age_desc",
    "income_desc",
    "homeowner_desc",
    "hh_comp_desc",
    "household_size_desc",
    "kid_category_desc",
]


def sort_keys_by_hash(keys: pd.Series, seed: int = 42) -> list[int]:
    return sorted(
        set(keys), key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


def split(
    df: pd.DataFrame, key: str = "household_key"
) -> tuple[pd.DataFrame, pd.DataFrame]:
    sorted_keys = sort_keys_by_hash(df[key])
    is_train = df[key].isin(sorted_keys[: round(0.7 * len(sorted_keys))])
    return df[is_train], df[~is_train]


def roll_panel_forward(df: pd.DataFrame, period_col: str = "week_of") -> pd.DataFrame:
    latest = df[df[period_col] == df[period_col].max()]
    return latest.assign(
        **{lag: latest[source] for lag, source in zip(LAGS, [LABEL, *LAGS])}
    )


@dataclass
class LogisticFit:
    terms: list[str]
    levels: dict[str, list[str]]
    estimates: dict[str, float | None]
    errors: dict[str, float]
    deviance: float
    n_rows: int

    @property
    def aic(self) -> float:
        return self.deviance + 2 * len(self.errors)

    def log_odds(self, df: pd.DataFrame) -> pd.Series:
        x = _build_design_matrix(df, self.terms, self.levels)
        logits = sum(
            x[name] * (estimate or 0.0) for name, estimate in self.estimates.items()
        )
        for factor, known_levels in self.levels.items():
            logits = logits.where(df[factor].isin(known_levels))
        return logits

    def predict(self, df: pd.DataFrame) -> pd.Series:
        return 0.5 + 0.5 * np.tanh(self.log_odds(df) / 2)


def _build_design_matrix(
    df: pd.DataFrame, terms: list[str], levels: dict
) -> pd.DataFrame:
    columns = {"intercept": np.ones(len(df))}
    for term in terms:
        if term in levels:
            columns |= {
                f"{term}={level}": df[term] == level for level in levels[term][1:]
            }
        else:
            columns[term] = df[term]
    return pd.DataFrame(columns, index=df.index).astype(float)


def fit(df: pd.DataFrame, terms: list[str]) -> LogisticFit:
    """Fit a logistic regression on unaggregated rows by iteratively reweighted least squares."""
    df = df.dropna(subset=[LABEL, *terms])
    levels = {
        term: sorted(set(df[term])) for term in terms if term in CATEGORICAL_COLUMNS
    }
    design = _build_design_matrix(df, terms, levels)
    distinct = design.drop_duplicates()
    independent_cols = []
    for name in design:
        if np.linalg.matrix_rank(distinct[[*independent_cols, name]]) > len(
            independent_cols
        ):
            independent_cols.append(name)
    x = design[independent_cols].to_numpy()
    y = df[LABEL].to_numpy(float)

    def deviance(beta: np.ndarray) -> float:
        return 2 * np.logaddexp(0, (1 - 2 * y) * (x @ beta)).sum()

    beta = np.zeros(len(independent_cols))
    for _ in range(200):
        p = 0.5 + 0.5 * np.tanh(x @ beta / 2)
        sqrt_weights = np.sqrt(np.maximum(p * (1 - p), 1e-30))
        r_inv = np.linalg.inv(np.linalg.qr(x * sqrt_weights[:, None], mode="r"))
        step = r_inv @ (r_inv.T @ (x.T @ (y - p)))
        if step @ (x.T @ (y - p)) < 1e-13:
            break
        while deviance(beta + step) > deviance(beta) + 1e-9:
            step /= 2
        beta += step
    estimates = dict.fromkeys(design) | dict(
        zip(independent_cols, (beta + step).tolist())
    )
    std_errors = dict(zip(independent_cols, np.linalg.norm(r_inv, axis=1).tolist()))
    return LogisticFit(
        terms, levels, estimates, std_errors, float(deviance(beta)), len(df)
    )


def select_stepwise(
    df: pd.DataFrame, scope: list[str]
) -> tuple[list[tuple], LogisticFit]:
    df = df.dropna(subset=[LABEL, *scope])
    current = fit(df, ["egg_week1"])
    history = [(0, "start", "egg_week1", current.aic, len(df))]
    while True:
        candidates = {
            toggled: fit(
                df, [t for t in scope if (t in current.terms) != (t == toggled)]
            )
            for toggled in sorted(scope[1:])
        }
        best_term = min(candidates, key=lambda term: round(candidates[term].aic, 6))
        if candidates[best_term].aic > current.aic - 1e-6:
            return history, current
        action, current = "drop" if best_term in current.terms else "add", candidates[
            best_term
        ]
        history.append((len(history), action, best_term, current.aic, len(df)))


def accuracy(probability: pd.Series, df: pd.DataFrame) -> float:
    label = df[LABEL].astype(float)
    is_correct = ((probability >= 0.5) & (label == 1)) | (
        (probability < 0.5) & (label == 0)
    )
    return float(is_correct.mean())


def brier(probability: pd.Series, df: pd.DataFrame) -> float:
    return float(((probability - df[LABEL].astype(float)) ** 2).mean())


def kernel_weights(
    points: pd.DataFrame, train: pd.DataFrame, bandwidths: dict
) -> np.ndarray:
    """Return the Gaussian kernel weight of each training row at each query point."""
    squared_distance = sum(
        (
            (points[name].to_numpy(float)[:, None] - train[name].to_numpy(float))
            / bandwidth
        )
        ** 2
        for name, bandwidth in bandwidths.items()
    )
    return np.exp(-squared_distance / 2)


def records(df: pd.DataFrame, *columns: str) -> list[tuple]:
    """Return rows as tuples of Python values, with missing values converted to None."""
    values = [
        [None if pd.isna(v) else v for v in df[name].tolist()] for name in columns
    ]
    return list(zip(*values))
