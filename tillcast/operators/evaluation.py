"""Evaluation metrics for predicted probabilities against observed purchases.

A row counts as scored when it has both a probability and a label. Accuracy divides by all rows, so
an unscored row counts as incorrect; the confusion matrix and ``brier_scored`` exclude it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.frames import create_local_df
from tillcast.functions.literals import nested_literal
from tillcast.functions.numeric import DEFAULT_THRESHOLD, classify
from tillcast.functions.predicates import cohort, all_not_null
from tillcast.models.logistic import LogisticModel
from tillcast.operators.calendar import FIXED_WEEKS, PanelSpec
from tillcast.operators.panel import deduplicate_panel, roll_forward
from tillcast.operators.scoring import PROBABILITY_COL, score, score_with_models
from tillcast.schema import HOUSEHOLD, LABEL

# The cells of a confusion matrix, as (predicted, actual).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
METRIC_SUM_COLUMNS = (
    "n_rows",
    *CONFUSION_CELLS,
    "n_negative",
    "sum_probability",
    "sum_squared_error",
)


def build_metric_sums(
    threshold: float = DEFAULT_THRESHOLD, label: str = LABEL, weight: str | None = None
) -> list[Column]:
    """Build the additive aggregates from which all metrics are derived.

    ``weight`` names a column with the number of observations that each row represents.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    probability = F.col(PROBABILITY_COL)
    actual = F.col(label)
    predicted = classify(probability, threshold)
    summands = [
        row_weight,
        *(
            F.when((predicted == p) & (actual == a), row_weight)
            for p, a in CONFUSION_CELLS.values()
        ),
        F.when(actual == 0, row_weight),
        F.when(actual.isNotNull(), row_weight * probability),
        row_weight * (probability - actual) * (probability - actual),
    ]
    return [
        F.zeroifnull(F.sum(value)).alias(name)
        for name, value in zip(METRIC_SUM_COLUMNS, summands)
    ]


def merge_metric_sums() -> list[Column]:
    """Build the aggregates that merge metric sums across groups."""
    return [F.zeroifnull(F.sum(name)).alias(name) for name in METRIC_SUM_COLUMNS]


def with_metrics(sums_df: DataFrame) -> DataFrame:
    """Add accuracy, Brier scores and rates. ``brier`` is null unless every row is scored."""
    return sums_df.selectExpr("*", "tp + fp + fn + tn AS n_scored").selectExpr(
        "*",
        "try_divide(tp + tn, n_rows) AS accuracy",
        "try_divide(n_negative, n_rows) AS baseline_accuracy",
        "try_divide(sum_squared_error, n_scored) AS brier_scored",
        "if(n_scored = n_rows, try_divide(sum_squared_error, n_rows), NULL) AS brier",
        "try_divide(sum_probability, n_scored) AS mean_probability",
        "try_divide(tp + fn, n_scored) AS purchase_rate",
    )


def evaluate(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    *extra_aggs: Column,
    threshold: float = DEFAULT_THRESHOLD,
    label: str = LABEL,
    weight: str | None = None,
) -> DataFrame:
    """Compute all metrics, plus any ``extra_aggs``, for each non-empty group."""
    return with_metrics(
        scored_df.groupBy(*group_cols).agg(
            *build_metric_sums(threshold, label, weight), *extra_aggs
        )
    )


def compute_metrics_by_name(
    sums_df: DataFrame, name_col: str, names: Sequence[str]
) -> DataFrame:
    """Merge metric sums per name and compute the metrics, including for names with no data."""
    names_df = create_local_df(
        sums_df.sparkSession, [(name,) for name in names], f"{name_col} string"
    )
    padded_df = sums_df.unionByName(names_df, allowMissingColumns=True)
    return with_metrics(padded_df.groupBy(name_col).agg(*merge_metric_sums()))


def evaluate_models(
    df: DataFrame,
    models: Mapping[str, LogisticModel],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return one row of metrics per model, evaluated on the same data in a single scan."""
    sums_df = (
        score_with_models(df, models)
        .groupBy("model_name")
        .agg(*build_metric_sums(threshold))
    )
    return compute_metrics_by_name(sums_df, "model_name", list(models))


def evaluate_by_cohort(df: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Compute each model's metrics per non-empty cohort, plus an ``all`` rollup."""
    scored_df = score_with_models(df.withColumn("cohort", cohort()), models)
    sums_df = scored_df.groupBy("model_name", "cohort").agg(*build_metric_sums())
    rollup_df = sums_df.withColumn("cohort", F.explode(F.array("cohort", F.lit("all"))))
    return with_metrics(
        rollup_df.groupBy("model_name", "cohort").agg(*merge_metric_sums())
    )


def unpivot_confusion_matrix(
    metrics_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Unpivot each group's confusion matrix into four rows, including zero counts."""
    cells = [
        F.struct(F.lit(p), F.lit(a), F.col(name).alias("n"))
        for name, (p, a) in CONFUSION_CELLS.items()
    ]
    return metrics_df.select(
        *group_cols, F.inline(F.array(*cells)).alias("predicted", "actual", "n_rows")
    )


def filter_false_negatives(
    scored_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows with a purchase whose predicted probability is below the threshold."""
    return scored_df.filter((F.col(LABEL) == 1) & (F.col(PROBABILITY_COL) < threshold))


def sweep_thresholds(
    df: DataFrame,
    models: Mapping[str, LogisticModel],
    threshold_pcts: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute each model's confusion matrix, accuracy and false-negative rate per threshold.

    Rows are first binned by the highest threshold they meet, so only the bin counts are exploded
    across thresholds.
    """
    probability = F.col(PROBABILITY_COL)
    threshold_bin = F.when(probability.isNull(), None)
    for lower_pct, upper_pct in zip(
        [-1, *sorted(threshold_pcts)], sorted(threshold_pcts)
    ):
        threshold_bin = threshold_bin.when(probability < upper_pct / 100, lower_pct)
    bin_counts_df = (
        score_with_models(df, models)
        .groupBy(
            "model_name",
            threshold_bin.otherwise(max(threshold_pcts)).alias("reached"),
            LABEL,
        )
        .count()
    )
    names_df = create_local_df(
        df.sparkSession, [(name,) for name in models], "model_name string"
    )
    predicted = (F.col("reached") >= F.col("threshold_pct")).cast("int")
    tp, fp, fn, tn = (
        F.zeroifnull(
            F.sum(F.when((predicted == p) & (F.col(LABEL) == a), F.col("count")))
        )
        for p, a in CONFUSION_CELLS.values()
    )
    return (
        bin_counts_df.unionByName(names_df, allowMissingColumns=True)
        .withColumn(
            "threshold_pct",
            F.explode(nested_literal(sorted(set(threshold_pcts)), "array<int>")),
        )
        .groupBy("model_name", "threshold_pct")
        .agg(
            *(
                cell.alias(name)
                for name, cell in zip(CONFUSION_CELLS, (tp, fp, fn, tn))
            ),
            F.try_divide(tp + tn, F.sum("count")).alias("accuracy"),
            F.try_divide(fn, fn + tp).alias("false_negative_rate"),
        )
    )


def backtest_forecasts(panel: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Evaluate each past week's forecast against the next week's label, per forecast week.

    Duplicate household-weeks are resolved to their latest version.
    """
    week_col = "forecast_week"
    forecasts_df = score(roll_forward(panel), model)
    household_window = Window.partitionBy(HOUSEHOLD).orderBy(week_col)
    has_next_week = (
        F.lead(week_col).over(household_window)
        == F.col(week_col) + FIXED_WEEKS.period_days
    )
    labelled_df = (
        deduplicate_panel(
            forecasts_df, [PROBABILITY_COL, "last_observed"], PanelSpec(period=week_col)
        )
        .withColumn(
            LABEL, F.when(has_next_week, F.lead("last_observed").over(household_window))
        )
        .filter(all_not_null(PROBABILITY_COL, LABEL))
    )
    return evaluate(labelled_df, [week_col]).select(
        week_col,
        F.col("n_rows").alias("n_forecasts"),
        "mean_probability",
        "purchase_rate",
        "brier",
        "accuracy",
    )
