"""Persistence for formulas and fitted models.

Each model is a row in a Parquet table with ``model_name``, ``intercept`` and one column per term,
which is null if the model does not use that term. Numeric terms are doubles and factors are maps
from level to weight. Models fitted by other tools can be scored by exporting them in this schema.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, MapType, StringType

from tillcast.frames import collect_bounded, create_local_df, require_columns
from tillcast.models.design import INTERCEPT, MAX_FEATURES
from tillcast.models.formula import Formula
from tillcast.models.logistic import LogisticModel
from tillcast.schema import build_schema
from tillcast.sources.outputs import write_output
from tillcast.sources.tables import write_parquet

DEFAULT_MODEL = "final"
MAX_MODELS = 1_000

_log = logging.getLogger(__name__)


def read_formula_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a formula file."""
    files_df = spark.read.text(path, wholetext=True).filter("value <> ''")
    return "".join(row.value for row in collect_bounded(files_df, 1, "formula file"))


def save_formula(spark: SparkSession, formula: Formula, path: str) -> None:
    """Write a formula as text for ``read_formula_text``, overwriting any previous output."""
    write_output(
        create_local_df(spark, [(str(formula),)], "value string").coalesce(1),
        path,
        "text",
    )


def save_models(
    spark: SparkSession, models: Mapping[str, LogisticModel], path: str
) -> None:
    """Write a model table, overwriting any previous output."""
    column_types = {"model_name": StringType(), INTERCEPT: DoubleType()}
    records = []
    for name, model in models.items():
        column_types |= dict.fromkeys(model.weights, DoubleType())
        column_types |= dict.fromkeys(
            model.level_weights, MapType(StringType(), DoubleType())
        )
        records.append(
            {
                "model_name": name,
                INTERCEPT: model.intercept,
                **model.weights,
                **model.level_weights,
            }
        )
    rows = [[record.get(column) for column in column_types] for record in records]
    write_parquet(
        create_local_df(spark, rows, build_schema(column_types)).coalesce(1), path
    )


def load_models(spark: SparkSession, path: str) -> dict[str, LogisticModel]:
    """Load all models from a model table, keyed by name."""
    return _parse_model_table(spark.read.parquet(path))


def load_model(
    spark: SparkSession, path: str, name: str = DEFAULT_MODEL
) -> LogisticModel | None:
    """Load a model by exact name, or return None if it is not in the model table."""
    models_df = spark.read.parquet(path)
    model = _parse_model_table(models_df.filter(models_df.model_name == name)).get(name)
    if model is None:
        _log.warning("%s holds no model named %r; nothing will be scored", path, name)
    return model


def _parse_model_table(models_df: DataFrame) -> dict[str, LogisticModel]:
    require_columns(models_df, ["model_name", INTERCEPT])
    models = {}
    for row in collect_bounded(models_df, MAX_MODELS, "saved models"):
        terms = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        name, intercept = terms.pop("model_name"), terms.pop(INTERCEPT)
        factors = {
            term: value for term, value in terms.items() if isinstance(value, dict)
        }
        weights = {
            term: float(value) for term, value in terms.items() if term not in factors
        }
        models[name] = LogisticModel(intercept, weights, factors)
    return models


def model_from_terms(terms_df: DataFrame, formula: Formula) -> LogisticModel:
    """Build a model for ``formula`` from ``(term, weight)`` rows.

    A term is ``intercept``, a numeric column or ``column=level``. Missing numeric terms default to
    a weight of 0, and missing factor levels are treated as unseen.
    """
    weights = dict(
        collect_bounded(terms_df.select("term", "weight"), MAX_FEATURES, "model terms")
    )
    level_weights = {factor: {} for factor in formula.factor_terms}
    for term, weight in weights.items():
        column, separator, level = term.partition("=")
        if separator and column in level_weights:
            level_weights[column][level] = weight
    numeric_weights = {term: weights.get(term, 0.0) for term in formula.numeric_terms}
    return LogisticModel(weights.get(INTERCEPT, 0.0), numeric_weights, level_weights)
