"""Fitted logistic regression models, scored with native Spark column expressions."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.frames import create_local_df
from tillcast.functions.literals import nested_literal
from tillcast.functions.numeric import clamp_to_finite, logistic
from tillcast.models.formula import Formula


@dataclass(frozen=True)
class LogisticModel:
    """Model parameters: an intercept and a weight per numeric column and known factor level."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)
    level_weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """Names of the model's input columns."""
        return [*self.weights, *self.level_weights]

    def only(self, columns: Collection[str]) -> "LogisticModel":
        """Return a copy with only the intercept and the weights for ``columns``."""
        return LogisticModel(
            self.intercept,
            {name: weight for name, weight in self.weights.items() if name in columns},
            {
                name: levels
                for name, levels in self.level_weights.items()
                if name in columns
            },
        )

    def probability(self) -> Column:
        """Return the predicted probability, or null if an input is null or an unseen level."""
        log_odds = F.lit(self.intercept)
        for column, weight in self.weights.items():
            log_odds += clamp_to_finite(F.col(column) * weight)
        for column, weights in self.level_weights.items():
            weight_map = nested_literal(dict(weights), "map<string, double>")
            log_odds += F.try_element_at(weight_map, F.col(column).cast("string"))
        return logistic(log_odds)


def predict_routed_probability(
    model_key: Column, models: Mapping[Any, LogisticModel]
) -> Column:
    """Score each row with the model selected by ``model_key``, or return null if none matches."""
    score = F.when(F.lit(False), F.lit(None).cast("double"))
    for name, model in models.items():
        score = score.when(model_key == name, model.probability())
    return score


class Coefficient(NamedTuple):
    """A term's estimate and standard error; both are None if it is aliased with earlier terms."""

    term: str
    estimate: float | None
    std_error: float | None


@dataclass(frozen=True)
class LogisticFit:
    """A maximum-likelihood fit: the model and its training statistics."""

    formula: Formula
    model: LogisticModel
    coefficients: tuple[Coefficient, ...]
    n_rows: int
    deviance: float

    @property
    def n_params(self) -> int:
        """Rank of the design matrix, including the intercept."""
        return sum(
            coefficient.estimate is not None for coefficient in self.coefficients
        )

    @property
    def aic(self) -> float:
        """Akaike's information criterion."""
        return self.deviance + 2 * self.n_params

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its estimate, standard error, z value and odds ratio."""
        coefficients_df = create_local_df(
            spark, self.coefficients, "term string, estimate double, std_error double"
        )
        return coefficients_df.withColumns(
            {
                "aliased": F.col("estimate").isNull(),
                "z_value": F.try_divide("estimate", "std_error"),
                "odds_ratio": F.exp("estimate"),
            }
        )
