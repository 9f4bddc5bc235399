"""Score panel rows with saved models. Scoring itself is a projection and needs no shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.frames import require_columns
from tillcast.functions.predicates import any_of, cohort, all_not_null
from tillcast.models.logistic import LogisticModel, predict_routed_probability
from tillcast.operators.calendar import FIXED_WEEKS, PanelSpec
from tillcast.operators.panel import (
    deduplicate_panel,
    get_period_snapshot,
    roll_forward,
)

PROBABILITY_COL = "probability"


def score(df: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Add ``probability``, null for unscorable rows. The result is empty if ``model`` is None."""
    if model is None:
        return df.withColumn(PROBABILITY_COL, F.lit(None).cast("double")).filter(
            F.lit(False)
        )
    require_columns(df, model.columns)
    return df.withColumn(PROBABILITY_COL, model.probability())


def score_with_models(df: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Return each row once per model, with ``model_name`` and ``probability``, in a single scan."""
    scores = [
        F.struct(F.lit(name), model.probability()) for name, model in models.items()
    ]
    scores_schema = f"array<struct<model_name: string, {PROBABILITY_COL}: double>>"
    return df.select("*", F.inline(F.array(*scores).cast(scores_schema)))


def score_by_cohort(df: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Score each row with its cohort's model, and add ``cohort`` and ``status``.

    The status is ``incomplete`` if a feature is null or the cohort has no model, ``unseen_level``
    if a categorical feature has a level not seen in training, and ``scored`` otherwise.
    """
    cohort_col = F.col("cohort")
    is_complete = any_of(
        (cohort_col == name) & all_not_null(*model.columns)
        for name, model in models.items()
    )
    return (
        df.withColumn("cohort", cohort())
        .withColumn(PROBABILITY_COL, predict_routed_probability(cohort_col, models))
        .withColumn("status", scoring_status(is_complete))
    )


def scoring_status(is_complete: Column) -> Column:
    """Return each row's scoring status: ``incomplete``, ``unseen_level`` or ``scored``."""
    return (
        F.when(~is_complete, "incomplete")
        .when(F.col(PROBABILITY_COL).isNull(), "unseen_level")
        .otherwise("scored")
    )


def forecast_next_period(
    panel: DataFrame,
    model: LogisticModel | None,
    spec: PanelSpec = FIXED_WEEKS,
    period: int | None = None,
) -> DataFrame:
    """Forecast one period ahead for the entities present in ``period``, by default the latest."""
    require_columns(panel, [spec.period, *spec.flags[:-1]])
    return score(roll_forward(get_period_snapshot(panel, spec, period), spec), model)


def compute_marginal_effects(
    panel: DataFrame, model: LogisticModel, spec: PanelSpec = FIXED_WEEKS
) -> DataFrame:
    """Compute each numeric term's average marginal effect on the next period's forecast.

    With other terms held constant, a lag flag is changed from 0 to 1 and any other term is
    increased by 1. Each entity contributes its latest row in the latest period, provided that none
    of its features is null.
    """
    value_cols = [
        name for name in panel.columns if name in (*spec.flags, *model.columns)
    ]
    next_period_df = roll_forward(
        deduplicate_panel(get_period_snapshot(panel, spec), value_cols, spec), spec
    )
    scenarios = []
    for term in model.weights:
        for step in (0, 1):
            term_value = (
                F.lit(step) if term in spec.flags else F.col(term).cast("double") + step
            )
            feature_cols = (
                (term_value if name == term else F.col(name)).alias(name)
                for name in model.columns
            )
            scenarios.append(
                F.struct(
                    F.lit(term).alias("term"), F.lit(step).alias("step"), *feature_cols
                )
            )
    mean_probabilities = (
        F.avg(F.when(F.col("step") == step, F.col(PROBABILITY_COL))) for step in (0, 1)
    )
    return (
        score(
            next_period_df.filter(all_not_null(*model.columns)).select(
                F.inline(F.array(*scenarios))
            ),
            model,
        )
        .groupBy("term")
        .agg(F.sum("step"), *mean_probabilities)
        .toDF("term", "n_households", "rate_low", "rate_high")
        .withColumn("effect", F.col("rate_high") - F.col("rate_low"))
    )
