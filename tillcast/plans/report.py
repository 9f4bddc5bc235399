"""A job that runs the full model study and writes its report tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.frames import union_all
from tillcast.models.study import ModelStudy
from tillcast.operators import diagnostics
from tillcast.operators.evaluation import filter_false_negatives
from tillcast.operators.scoring import PROBABILITY_COL, score
from tillcast.operators.split import DEFAULT_FRACTION, DEFAULT_SEED
from tillcast.schema import ACTIVITY, BASKET_AVERAGES, LABEL
from tillcast.session import run_concurrently
from tillcast.sources.model_store import save_models
from tillcast.sources.tables import read_materialized_table, write_parquet


def write_model_report(
    spark: SparkSession,
    panel_path: str,
    report_path: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the model study on a panel and write each report table and the fitted logistic models.

    Returns the union of all tables in long format: ``section`` identifies the table, ``item`` the
    row, and ``measure`` and ``value`` hold one metric.
    """
    study = ModelStudy(
        read_materialized_table(spark, panel_path), fraction, seed, many_fits=True
    )
    panel, split = study.panel, study.split
    selection, pooled, initial, appended, demographic, final, _ = run_concurrently(
        spark,
        lambda: study.demographic_selection,
        lambda: study.pooled,
        lambda: study.initial,
        lambda: study.appended,
        lambda: study.with_demographics,
        lambda: study.final,
        lambda: study.trees,
    )
    fits = {
        "initial": initial,
        "appended": appended,
        "demographic": demographic,
        "selected_plain": study.plain_selection.fit,
        "selected_demographic": selection.fit,
        "pooled": pooled,
        "final": final,
    }
    save_models(
        spark, {name: fit.model for name, fit in fits.items()}, f"{report_path}/models"
    )

    def build_coefficient_table() -> DataFrame:
        tables = (
            fit.coefficient_table(spark).withColumn("model", F.lit(name))
            for name, fit in fits.items()
        )
        return union_all(tables)

    false_negatives = filter_false_negatives(score(panel, initial.model))
    histogram_cols = [PROBABILITY_COL, ACTIVITY, *BASKET_AVERAGES]
    step_keys = ["step_no", "move", "term"]
    sections: dict[str, tuple[Callable[[], DataFrame], list[str]]] = {
        "class_balance": (partial(diagnostics.class_balance, panel), [LABEL]),
        "lag_transitions": (
            partial(diagnostics.compute_transition_rates, panel),
            ["lag_no", "lag_value", "label_value"],
        ),
        "missingness": (partial(diagnostics.missingness, panel), ["column_name"]),
        "missed_histograms": (
            partial(diagnostics.compute_histograms, false_negatives, histogram_cols),
            ["feature", "bin"],
        ),
        "missed_by_second_lag": (
            partial(diagnostics.crosstab, false_negatives, "egg_week2"),
            ["egg_week2"],
        ),
        "extra_lag": (study.extra_lag_comparison, ["model_name"]),
        "demographic_gain": (study.demographic_gain, ["model_name"]),
        "cohort_sizes": (
            partial(diagnostics.cohort_sizes, panel, split),
            ["side", "cohort"],
        ),
        "plain_selection": (
            partial(study.plain_selection.path_table, spark),
            step_keys,
        ),
        "demographic_selection": (partial(selection.path_table, spark), step_keys),
        "segmented_vs_pooled": (study.segmented_vs_pooled, ["model_name"]),
        "trees_vs_logistic": (study.trees_vs_logistic, []),
        "coefficients": (build_coefficient_table, ["model", "term"]),
    }

    def write_section(name: str) -> DataFrame:
        build_table, keys = sections[name]
        return _to_long_format(
            write_parquet(build_table(), f"{report_path}/{name}"), name, keys
        )

    return union_all(
        run_concurrently(spark, *(partial(write_section, name) for name in sections))
    )


def _to_long_format(df: DataFrame, section: str, keys: Sequence[str]) -> DataFrame:
    item = F.concat_ws(", ", *(F.concat(F.lit(f"{key}="), F.col(key)) for key in keys))
    metric_cols = [
        F.col(name).cast("double").alias(name)
        for name in df.columns
        if name not in keys
    ]
    wide_df = df.select(
        F.lit(section).alias("section"), item.alias("item"), *metric_cols
    )
    return wide_df.unpivot(["section", "item"], None, "measure", "value")
