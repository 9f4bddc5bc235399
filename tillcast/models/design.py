"""Build feature vectors, passing numeric terms through and one-hot encoding factors."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded, require_columns
from tillcast.functions.predicates import all_not_null
from tillcast.models.formula import Formula

INTERCEPT = "intercept"

# Fitting uses matrices that are quadratic in the number of features. MLlib's GLM has the same limit.
MAX_FEATURES = 4096


class Feature(NamedTuple):
    """A numeric column, or the indicator of one level of a factor."""

    column: str
    level: str | None = None

    @property
    def name(self) -> str:
        """The feature name: ``column`` or ``column=level``."""
        return self.column if self.level is None else f"{self.column}={self.level}"


@dataclass(frozen=True)
class Design:
    """The layout of a feature vector: terms in formula order, levels in code-point order."""

    features: tuple[Feature, ...]

    @classmethod
    def of(cls, df: DataFrame, formula: Formula) -> "Design":
        """Infer each factor's levels from ``df``, dropping the first as the reference level."""
        factor_values = F.array(
            *(F.col(factor).cast("string") for factor in formula.factor_terms)
        )
        return cls.with_levels(
            formula, df.select(F.posexplode(factor_values)).dropna(), skip=1
        )

    @classmethod
    def with_levels(
        cls, formula: Formula, levels: DataFrame, skip: int = 0
    ) -> "Design":
        """Build a design from (factor index, level) rows, dropping each factor's first ``skip`` levels."""
        factors = formula.factor_terms
        level_rows = (
            collect_bounded(levels.distinct(), MAX_FEATURES, "factor levels")
            if factors
            else []
        )
        features = []
        for term in formula.terms:
            if term in factors:
                term_levels = sorted(
                    level
                    for factor_index, level in level_rows
                    if factors[factor_index] == term
                )
                features += [Feature(term, level) for level in term_levels[skip:]]
            else:
                features.append(Feature(term))
        return cls(tuple(features))

    @property
    def names(self) -> list[str]:
        """The feature names in vector order."""
        return [feature.name for feature in self.features]

    def vector(self) -> Column:
        """Return a column with each row's features as an array of doubles."""
        feature_exprs = [
            F.col(column) if level is None else F.col(column).cast("string") == level
            for column, level in self.features
        ]
        return F.array(*(expr.cast("double") for expr in feature_exprs)).cast(
            "array<double>"
        )


def filter_complete_rows(df: DataFrame, formula: Formula) -> DataFrame:
    """Return the rows where the label and all terms are non-null."""
    require_columns(df, [formula.label, *formula.terms])
    return df.filter(all_not_null(formula.label, *formula.terms))


def build_design_matrix(df: DataFrame, formula: Formula) -> DataFrame:
    """Add ``label`` and ``features`` to the complete rows. See also ``feature_names``."""
    complete_df = filter_complete_rows(df, formula)
    design = Design.of(complete_df, formula)
    features = design.vector().alias(
        "features", metadata={"feature_names": design.names}
    )
    return complete_df.select("*", F.col(formula.label).alias("label"), features)


def feature_names(matrix: DataFrame) -> list[str]:
    """Return a design matrix's feature names from its schema metadata, which Parquet preserves."""
    return matrix.schema["features"].metadata["feature_names"]
