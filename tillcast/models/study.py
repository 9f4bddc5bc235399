"""Compare predictive performance across feature sets, cohorts and model types."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.frames import create_local_df
from tillcast.functions.numeric import classify, round_to_significant_digits
from tillcast.functions.predicates import DEMOGRAPHIC, PLAIN, cohort
from tillcast.models.cells import COPIES, compress_rows
from tillcast.models.formula import (
    NUMERIC_FORMULA,
    FINAL_FORMULA,
    INITIAL_FORMULA,
    DEMOGRAPHIC_FORMULA,
)
from tillcast.models.kernel import (
    add_kernel_estimates,
    build_bandwidths,
    search_bandwidths,
)
from tillcast.models.logistic import LogisticFit
from tillcast.models.stepwise import SelectionResult, select_terms
from tillcast.models.training import fit_logistic
from tillcast.models.trees import BoostedTrees, BoostingParams, fit_boosted_trees
from tillcast.operators.evaluation import (
    CONFUSION_CELLS,
    evaluate,
    evaluate_models,
    compute_metrics_by_name,
    build_metric_sums,
)
from tillcast.operators.scoring import PROBABILITY_COL, score_by_cohort
from tillcast.operators.split import DEFAULT_FRACTION, DEFAULT_SEED, Split
from tillcast.schema import HOUSEHOLD, LABEL
from tillcast.session import checkpoint, run_concurrently


class ModelStudy:
    """Model fits and comparisons for one panel. Each fit is computed lazily and cached.

    With ``many_fits``, duplicate rows are first aggregated into counts, which the train/test split
    and all logistic fits read instead of the panel.
    """

    def __init__(
        self,
        panel: DataFrame,
        fraction: float = DEFAULT_FRACTION,
        seed: int = DEFAULT_SEED,
        many_fits: bool = False,
    ):
        self.panel = panel
        self._spark = panel.sparkSession
        self._fraction = fraction
        self._seed = seed
        self._rows = (
            compress_rows(panel, [DEMOGRAPHIC_FORMULA], HOUSEHOLD)
            if many_fits
            else panel
        )
        self._weight = COPIES if many_fits else None

    @cached_property
    def initial(self) -> LogisticFit:
        """Model with two lags, activity and the basket averages, fitted on the full panel."""
        return fit_logistic(self._rows, INITIAL_FORMULA, self._weight)

    @cached_property
    def appended(self) -> LogisticFit:
        """Model with the initial terms plus the third lag, fitted on the full panel."""
        return fit_logistic(self._rows, NUMERIC_FORMULA, self._weight)

    @cached_property
    def with_demographics(self) -> LogisticFit:
        """Model with all numeric terms and the seven demographic factors, fitted on complete cases."""
        return fit_logistic(self._rows, DEMOGRAPHIC_FORMULA, self._weight)

    @cached_property
    def split(self) -> Split:
        """Train/test split by household."""
        return Split.draw(self._rows, self._fraction, self._seed)

    @cached_property
    def plain_selection(self) -> SelectionResult:
        """Stepwise selection among the numeric terms, on training rows without demographics."""
        cohort_df = self._rows.filter(cohort() == PLAIN)
        return select_terms(
            self.split.train(cohort_df), NUMERIC_FORMULA, weight=self._weight
        )

    @cached_property
    def demographic_selection(self) -> SelectionResult:
        """Stepwise selection among all terms, on training rows with demographics."""
        cohort_df = self._rows.filter(cohort() == DEMOGRAPHIC)
        return select_terms(
            self.split.train(cohort_df), DEMOGRAPHIC_FORMULA, weight=self._weight
        )

    @cached_property
    def pooled(self) -> LogisticFit:
        """Model with the terms selected for the plain cohort, refitted on all training rows."""
        formula = self.plain_selection.fit.formula
        return fit_logistic(self.split.train(self._rows), formula, self._weight)

    @cached_property
    def final(self) -> LogisticFit:
        """Model with three lags and activity, fitted on the training rows."""
        return fit_logistic(self.split.train(self._rows), FINAL_FORMULA, self._weight)

    @cached_property
    def trees(self) -> BoostedTrees:
        """Boosted-tree challenger model, fitted on the training rows."""
        return fit_boosted_trees(
            self.split.train(self.panel), BoostingParams(seed=self._seed)
        )

    def selection(self, cohort_name: str) -> SelectionResult:
        """Return the stepwise selection result for the ``plain`` or ``demographic`` cohort."""
        if cohort_name not in (PLAIN, DEMOGRAPHIC):
            raise ValueError(f"unknown cohort: {cohort_name}")
        return (
            self.plain_selection if cohort_name == PLAIN else self.demographic_selection
        )

    def extra_lag_comparison(self) -> DataFrame:
        """Compare in-sample confusion counts and accuracy with and without the third lag."""
        initial_fit, appended_fit = run_concurrently(
            self._spark, lambda: self.initial, lambda: self.appended
        )
        models = {"initial": initial_fit.model, "appended": appended_fit.model}
        accuracy_pct = (100 * F.col("accuracy")).alias("accuracy_pct")
        metrics_df = evaluate_models(self.panel, models)
        comparison_df = checkpoint(
            metrics_df.select("model_name", *CONFUSION_CELLS, accuracy_pct)
        )
        baseline = (
            comparison_df.filter(F.col("model_name") == "initial")
            .select("accuracy_pct")
            .scalar()
        )
        return comparison_df.withColumn("gain_points", F.col("accuracy_pct") - baseline)

    def demographic_gain(self) -> DataFrame:
        """Compare in-sample accuracy with and without the factors on the demographic cohort."""
        appended_fit, demographic_fit = run_concurrently(
            self._spark, lambda: self.appended, lambda: self.with_demographics
        )
        models = {"appended": appended_fit.model, "demographic": demographic_fit.model}
        metrics_df = evaluate_models(self.panel.filter(cohort() == DEMOGRAPHIC), models)
        return metrics_df.select("model_name", "n_rows", "n_scored", "accuracy")

    def pooled_coefficients(self) -> DataFrame:
        """Return each selected term's coefficient in the plain cohort and pooled models."""
        pairs = zip(
            self.plain_selection.fit.coefficients, self.pooled.coefficients, strict=True
        )
        return create_local_df(
            self._spark,
            [(plain.term, plain.estimate, pooled.estimate) for plain, pooled in pairs],
            "term string, cohort_estimate double, pooled_estimate double",
        )

    def segmented_scores(self) -> DataFrame:
        """Score each test row with the model selected for its cohort."""
        test_df = self.split.test(self.panel)
        plain, demographic = run_concurrently(
            self._spark,
            lambda: self.plain_selection,
            lambda: self.demographic_selection,
        )
        return score_by_cohort(
            test_df, {PLAIN: plain.fit.model, DEMOGRAPHIC: demographic.fit.model}
        )

    def segmented_vs_pooled(self) -> DataFrame:
        """Compare test accuracy of each cohort's model, both combined, and the pooled model."""
        scored_df = self.segmented_scores()
        pooled_probability = self.pooled.model.probability()
        scores = F.create_map(
            "cohort", PROBABILITY_COL, F.lit("pooled"), pooled_probability
        )
        model_name = F.col("model_name")
        metric_groups = F.array(model_name, F.when(model_name != "pooled", "segmented"))
        metric_sums_df = (
            scored_df.select(
                LABEL, F.explode(scores).alias("model_name", PROBABILITY_COL)
            )
            .groupBy(model_name)
            .agg(*build_metric_sums())
            .withColumn("model_name", F.explode(F.array_compact(metric_groups)))
        )
        metrics_df = compute_metrics_by_name(
            metric_sums_df, "model_name", [PLAIN, DEMOGRAPHIC, "segmented", "pooled"]
        )
        return metrics_df.select("model_name", "n_rows", "accuracy")

    def trees_vs_logistic(self) -> DataFrame:
        """Compare test accuracy of a no-purchase baseline, the final model and boosted trees."""
        test_df = self.split.test(self.panel)
        final_fit, trees = run_concurrently(
            self._spark, lambda: self.final, lambda: self.trees
        )
        predictions = {
            "baseline_accuracy": F.lit(0),
            "logistic_accuracy": classify(final_fit.model.probability()),
            "trees_accuracy": classify(F.col(PROBABILITY_COL)),
        }
        accuracy_df = trees.score(test_df).agg(
            F.count("*").alias("n_test"),
            *(
                F.try_divide(F.count_if(predicted == F.col(LABEL)), F.count("*")).alias(
                    name
                )
                for name, predicted in predictions.items()
            ),
        )
        return accuracy_df.withColumns(
            {name: round_to_significant_digits(F.col(name), 3) for name in predictions}
        )

    def kernel_vs_logistic(self) -> DataFrame:
        """Compare test metrics of kernel and logistic regression on the final formula's terms.

        Bandwidths are chosen to minimise leave-one-out error on the training rows.
        """
        train_df = self.split.train(self.panel)
        test_df = self.split.test(self.panel)
        final_fit, search_results_df = run_concurrently(
            self._spark, lambda: self.final, lambda: search_bandwidths(train_df)
        )
        best_params = search_results_df.filter("is_best").first()
        bandwidths = build_bandwidths(
            best_params.lag_bandwidth, best_params.count_bandwidth
        )
        estimates_df = add_kernel_estimates(
            train_df, test_df.select(LABEL, *FINAL_FORMULA.terms), bandwidths
        )
        scores = {
            "kernel": F.col("estimate"),
            "logistic": final_fit.model.probability(),
        }
        scored_df = estimates_df.withColumns(scores).unpivot(
            LABEL, list(scores), "model_name", PROBABILITY_COL
        )
        metrics_df = evaluate(scored_df, ["model_name"])
        return metrics_df.select(
            "model_name", "n_rows", "n_scored", "accuracy", "brier_scored"
        )
