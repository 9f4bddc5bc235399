"""Gradient-boosted trees, the challenger to the logistic model.

Trees split only at quantiles, so rows are first aggregated to counts per combination of quantile
bins. That takes two passes; MLlib then fits each tree on the aggregated table, whose size is
bounded regardless of the input size. Each tree is a Newton step on the logistic loss: it fits the
negative gradient divided by the Hessian, weighted by the Hessian.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.frames import require_columns
from tillcast.functions.literals import nested_literal
from tillcast.functions.numeric import logistic
from tillcast.functions.predicates import all_not_null
from tillcast.operators.split import DEFAULT_SEED
from tillcast.schema import HOUSEHOLD, LABEL, NUMERIC_PREDICTORS, WEEK
from tillcast.session import checkpoint

_QUANTILE_ACCURACY = 1_000
_SAMPLING_BUCKETS = 1_000_000
_MIN_HESSIAN = 1e-16


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Features are not subsampled."""

    trees: int = 2
    depth: int = 5
    learning_rate: float = 0.5
    rows_per_tree: float = 0.5
    min_leaf_curvature: float = 1.0
    bins: int = 32
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble. Tree outputs sum to log-odds, so an empty ensemble predicts 0.5."""

    binner: Bucketizer
    learning_rate: float
    trees: tuple[DecisionTreeRegressionModel, ...] = ()

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the predicted probability to every row, including rows with null predictors."""
        return self.score_binned(self.binner.transform(df), output_col).select(
            *df.columns, output_col
        )

    def score_binned(self, binned_df: DataFrame, output_col: str) -> DataFrame:
        """Add ``_features`` and the probability to binned rows. Nulls get their own lowest bin."""
        bins = [
            F.coalesce(column, F.lit(-1.0)) for column in self.binner.getOutputCols()
        ]
        scored_df = binned_df.withColumn("_features", array_to_vector(F.array(*bins)))
        log_odds = F.lit(0)
        for tree in self.trees:
            scored_df = tree.transform(scored_df)
            log_odds += self.learning_rate * F.col(tree.getPredictionCol())
        return scored_df.withColumn(output_col, logistic(log_odds))


def fit_boosted_trees(
    df: DataFrame,
    params: BoostingParams = BoostingParams(),
    predictors: Sequence[str] = NUMERIC_PREDICTORS,
    label: str = LABEL,
    row_key: Sequence[str] = (),
) -> BoostedTrees:
    """Fit boosted trees with logistic loss, each tree on its own sample of the labelled rows.

    Rows are sampled by hashing ``row_key``, which defaults to ``row_id`` if present and to
    household and week otherwise. Without a key, identical rows would all be included or excluded
    together.
    """
    row_key = row_key or (["row_id"] if "row_id" in df.columns else [HOUSEHOLD, WEEK])
    if params.rows_per_tree < 1:
        require_columns(df, row_key)
    labelled_df = df.filter(all_not_null(label))
    bucketizer = _fit_quantile_bucketizer(labelled_df, predictors, params.bins)
    count_exprs = []
    for tree_index in range(params.trees):
        is_sampled = _is_sampled(row_key, tree_index, params)
        count_exprs.append(F.count_if(is_sampled).alias(f"_trials{tree_index}"))
        count_exprs.append(
            F.count_if(is_sampled & (F.col(label) == 1)).alias(f"_events{tree_index}")
        )
    cells_df = checkpoint(
        bucketizer.transform(labelled_df)
        .groupBy(*bucketizer.getOutputCols())
        .agg(*count_exprs)
    )

    model = BoostedTrees(bucketizer, params.learning_rate)
    for tree_index in range(params.trees):
        if tree := _fit_tree(
            model.score_binned(cells_df, "_so_far"), tree_index, params
        ):
            model = replace(model, trees=(*model.trees, tree))
    return model


def _fit_quantile_bucketizer(
    df: DataFrame, predictors: Sequence[str], n_bins: int
) -> Bucketizer:
    """Fit quantile bins. The maximum is also a bin edge, so a rare flag gets its own bin."""
    fractions = nested_literal(
        [i / n_bins for i in range(1, n_bins + 1)], "array<double>"
    )
    quantiles = (
        F.percentile_approx(name, fractions, _QUANTILE_ACCURACY) for name in predictors
    )
    edges = [
        sorted(set(map(float, values or [0]))) for values in df.agg(*quantiles).first()
    ]
    return Bucketizer(
        splitsArray=[[-inf, *inner_edges, inf] for inner_edges in edges],
        inputCols=list(predictors),
        outputCols=[f"_bin_{name}" for name in predictors],
    )


def _is_sampled(
    row_key: Sequence[str], tree_index: int, params: BoostingParams
) -> Column:
    """Whether a row is in a tree's sample. Hash-based, so stable under partitioning and retries."""
    if params.rows_per_tree >= 1:
        return F.lit(True)
    row_hash = F.xxhash64(F.lit(params.seed), F.lit(tree_index), *row_key)
    return (
        F.pmod(row_hash, F.lit(_SAMPLING_BUCKETS))
        < params.rows_per_tree * _SAMPLING_BUCKETS
    )


def _fit_tree(
    cells_df: DataFrame, tree_index: int, params: BoostingParams
) -> DecisionTreeRegressionModel | None:
    """Fit a tree to the residuals of the ``_so_far`` predictions; None if its sample is empty."""
    trials = F.col(f"_trials{tree_index}")
    events = F.col(f"_events{tree_index}")
    probability = F.col("_so_far")
    hessian = trials * F.greatest(probability * (1 - probability), F.lit(_MIN_HESSIAN))
    train_df = cells_df.filter(trials > 0).withColumns(
        {"label": (events - trials * probability) / hessian, "weight": hessian}
    )
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    if total_weight is None:
        return None
    return DecisionTreeRegressor(
        featuresCol="_features",
        weightCol="weight",
        predictionCol=f"_step{tree_index}",
        maxDepth=params.depth,
        maxBins=params.bins + 2,
        minWeightFractionPerNode=min(params.min_leaf_curvature / total_weight, 0.49),
        seed=params.seed,
    ).fit(train_df)
