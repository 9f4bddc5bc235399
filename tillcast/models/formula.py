"""Model specifications such as ``egg_week0 ~ egg_week1 + factor(age_desc)``."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from tillcast.schema import (
    ACTIVITY,
    BASKET_AVERAGES,
    DEMOGRAPHICS,
    LABEL,
    LAGS,
    NUMERIC_PREDICTORS,
)


class FormulaError(ValueError):
    """Raised when a formula is malformed or uses an unknown term."""


@dataclass(frozen=True)
class Formula:
    """A binary (0/1) label modeled by an intercept and additive terms, which may be factors."""

    terms: tuple[str, ...]
    factors: frozenset[str] = frozenset()
    label: str = LABEL

    @classmethod
    def from_text(
        cls,
        text: str | None,
        numeric: Sequence[str] = NUMERIC_PREDICTORS,
        categorical: Sequence[str] = DEMOGRAPHICS,
        label: str = LABEL,
        string_columns: Sequence[str] = (),
    ) -> "Formula":
        """Parse and validate ``text`` against the allowed columns, ignoring whitespace and duplicates.

        A ``categorical`` column must be wrapped in ``factor()`` unless it is in ``string_columns``.
        """
        lhs, tilde, rhs = _remove_whitespace(text).partition("~")
        if lhs != label or not tilde:
            raise FormulaError(f"a formula must begin with '{label} ~'")
        factor_columns = {f"factor({name})": name for name in categorical} | {
            n: n for n in string_columns
        }
        raw_terms = rhs.split("+")
        if unknown := [
            term
            for term in raw_terms
            if term not in numeric and term not in factor_columns
        ]:
            raise FormulaError(f"unknown or empty terms: {unknown}")
        terms = dict.fromkeys(factor_columns.get(term, term) for term in raw_terms)
        factors = frozenset(
            factor_columns[term] for term in raw_terms if term in factor_columns
        )
        return cls(tuple(terms), factors, label)

    @classmethod
    def over_columns(
        cls, text: str | None, columns: Iterable[tuple[str, str]]
    ) -> "Formula":
        """Like ``from_text``, but using a panel's ``dtypes``. String columns are implicit factors."""
        label = _remove_whitespace(text).partition("~")[0]
        dtypes = dict(columns)
        if dtypes.pop(label, None) is None:
            raise FormulaError(
                "a formula must begin with a column of the panel and '~'"
            )
        string_columns = [name for name, dtype in dtypes.items() if dtype == "string"]
        return cls.from_text(text, list(dtypes), list(dtypes), label, string_columns)

    @property
    def numeric_terms(self) -> list[str]:
        """The numeric terms, each with a single coefficient."""
        return [term for term in self.terms if term not in self.factors]

    @property
    def factor_terms(self) -> list[str]:
        """The categorical terms, each with one coefficient per level."""
        return [term for term in self.terms if term in self.factors]

    def only(self, terms: Iterable[str]) -> "Formula":
        """Return the formula restricted to ``terms``, preserving their original order."""
        selected = frozenset(terms)
        if not selected <= frozenset(self.terms):
            raise FormulaError(
                f"not terms of {self}: {sorted(selected.difference(self.terms))}"
            )
        return Formula(
            tuple(t for t in self.terms if t in selected),
            self.factors & selected,
            self.label,
        )

    def __str__(self) -> str:
        formatted_terms = [
            f"factor({term})" if term in self.factors else term for term in self.terms
        ]
        return f"{self.label} ~ {' + '.join(formatted_terms)}"


def _remove_whitespace(text: str | None) -> str:
    return "".join((text or "").split())


# The standard formulas used in the model study.
INITIAL_FORMULA = Formula((*LAGS[:2], ACTIVITY, *BASKET_AVERAGES))
NUMERIC_FORMULA = Formula(NUMERIC_PREDICTORS)
DEMOGRAPHIC_FORMULA = Formula(
    (*NUMERIC_PREDICTORS, *DEMOGRAPHICS), frozenset(DEMOGRAPHICS)
)
FINAL_FORMULA = Formula((*LAGS, ACTIVITY))
