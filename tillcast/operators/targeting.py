"""Calibration, ROC AUC and gains metrics for household targeting.

Purchases are rare, so almost no score reaches 0.5 and accuracy barely distinguishes models.
These metrics are threshold-free. Rows with a null score or label are excluded.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.predicates import all_not_null
from tillcast.models.logistic import LogisticModel
from tillcast.operators.ranking import with_running_totals
from tillcast.operators.scoring import PROBABILITY_COL, score_with_models
from tillcast.schema import LABEL

# Round scores to 12 decimal places so that floating-point noise does not break ties.
_SCORE_ROUNDING_SCALE = 1e12


def compute_calibration(
    df: DataFrame, models: Mapping[str, LogisticModel], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and purchase rate for each non-empty, equal-width score bin."""
    score_bin = F.least(
        F.floor(F.col(PROBABILITY_COL) * n_bins) + 1, F.lit(n_bins)
    ).cast("int")
    return (
        _score_labelled_rows(df, models)
        .groupBy("model_name", score_bin.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(PROBABILITY_COL).alias("mean_probability"),
            F.avg(LABEL).alias("purchase_rate"),
        )
    )


def compute_roc_auc(df: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Compute the exact ROC AUC per model, counting tied positive-negative pairs as half."""
    n_negatives = F.col("n_rows") - F.col("n_purchases")
    n_positives_above = F.col("n_purchases_before") + F.col("n_purchases") / 2
    n_pairs = F.sum(n_negatives).cast("double") * F.sum("n_purchases")
    return (
        _aggregate_by_score(df, models)
        .groupBy("model_name")
        .agg(
            F.sum("n_rows").alias("n_scored"),
            F.sum("n_purchases").alias("n_purchases"),
            F.try_divide(F.sum(n_negatives * n_positives_above), n_pairs).alias("auc"),
        )
    )


def compute_gains(
    df: DataFrame, models: Mapping[str, LogisticModel], n_tiers: int = 10
) -> DataFrame:
    """Compute cumulative gains and lift per score tier, starting from the highest scores.

    Tiers differ in size by at most one row. When tied scores span several tiers, their purchases
    are allocated proportionally, matching the expected result of random tie-breaking. ``lift`` is
    a tier's purchase rate divided by the overall rate.
    """
    tier_start = F.expr(f"(tier - 1) * n_rows_total div {n_tiers}")
    tier_end = F.expr(f"tier * n_rows_total div {n_tiers}")
    start = F.col("n_rows_before")
    end = F.col("n_rows_before") + F.col("n_rows")
    rows_in_tier = F.least(end, tier_end) - F.greatest(start, tier_start)
    model_window = Window.partitionBy("model_name")
    total_purchases = F.sum("n_purchases").over(model_window)
    overall_rate = total_purchases / F.sum("n_rows").over(model_window)
    cumulative_purchases = F.sum("n_purchases").over(model_window.orderBy("tier"))
    return (
        _aggregate_by_score(df, models)
        .withColumn("tier", F.explode(F.sequence(F.lit(1), F.lit(n_tiers))))
        .filter(rows_in_tier > 0)
        .groupBy("model_name", "tier")
        .agg(
            F.sum(rows_in_tier).alias("n_rows"),
            F.sum(rows_in_tier / F.col("n_rows") * F.col("n_purchases")).alias(
                "n_purchases"
            ),
            F.min(PROBABILITY_COL).alias("min_probability"),
        )
        .withColumn(
            "lift", F.try_divide(F.col("n_purchases") / F.col("n_rows"), overall_rate)
        )
        .withColumn(
            "share_reached", F.try_divide(cumulative_purchases, total_purchases)
        )
    )


def _score_labelled_rows(
    df: DataFrame, models: Mapping[str, LogisticModel]
) -> DataFrame:
    return score_with_models(df, models).filter(all_not_null(PROBABILITY_COL, LABEL))


def _aggregate_by_score(
    df: DataFrame, models: Mapping[str, LogisticModel]
) -> DataFrame:
    """Count rows and purchases per distinct score, with running totals over higher scores."""
    rounded_score = (
        F.floor(F.col(PROBABILITY_COL) * _SCORE_ROUNDING_SCALE + 0.5)
        / _SCORE_ROUNDING_SCALE
    )
    score_counts = (
        _score_labelled_rows(df, models)
        .groupBy("model_name", rounded_score.alias(PROBABILITY_COL))
        .agg(F.count("*").alias("n_rows"), F.sum(LABEL).alias("n_purchases"))
    )
    return with_running_totals(
        score_counts, "model_name", F.desc(PROBABILITY_COL), ["n_rows", "n_purchases"]
    )
