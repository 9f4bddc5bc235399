"""Per-commodity logistic regression on purchase lags and household activity.

Spark aggregates each commodity's panel into cells by lag pattern and line count, then fits them in
one task. There are fewer than sqrt(2N) + 1 distinct line counts when they sum to at most N, and a
commodity has at most eight cells per line count, so popular commodities do not cause data skew.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded
from tillcast.functions.literals import nested_literal
from tillcast.functions.predicates import any_of, all_not_null
from tillcast.models.design import INTERCEPT
from tillcast.models.newton import Block, fit_block
from tillcast.operators.calendar import Calendar, PanelSpec
from tillcast.operators.commodities import build_commodity_histories
from tillcast.operators.joins import broadcast_if_small, lookup_join
from tillcast.operators.panel import roll_forward
from tillcast.schema import ACTIVITY
from tillcast.session import checkpoint, materialize

LAG_TERMS_SPEC = PanelSpec(flag_prefix="lag")

# Supports up to 12 trillion transaction lines while collecting at most two 40 MB arrays.
MAX_ACTIVITY_LEVELS = 5_000_000


@dataclass(frozen=True)
class CommodityModels:
    """Per-commodity models (``fits``) and the aggregated transactions they were trained on."""

    calendar: Calendar
    histories: DataFrame
    households: DataFrame
    activity_levels: DataFrame
    fits: DataFrame

    @classmethod
    def fit(
        cls, lines_df: DataFrame, spec: PanelSpec = LAG_TERMS_SPEC
    ) -> "CommodityModels":
        """Fit a model for each commodity whose lags all take both values in both label classes."""
        calendar = Calendar.of_log(lines_df, spec)
        pairs_df = materialize(
            build_commodity_histories(
                lines_df.filter(all_not_null(spec.entity)), calendar
            )
        )
        households_df = checkpoint(
            pairs_df.groupBy(spec.entity).agg(F.sum(ACTIVITY).alias(ACTIVITY))
        )
        levels_df = checkpoint(households_df.groupBy(ACTIVITY).count())
        household_counts = (
            levels_df.limit(MAX_ACTIVITY_LEVELS + 1).toArrow().sort_by(ACTIVITY)
        )
        if len(household_counts) > MAX_ACTIVITY_LEVELS:
            raise ValueError(
                f"expected at most {MAX_ACTIVITY_LEVELS:,} distinct line counts"
            )
        histories_df = lookup_join(
            pairs_df.drop(ACTIVITY), households_df, [spec.entity]
        )
        fits_df = _fit_commodity_models(
            _aggregate_buyer_cells(histories_df, calendar), calendar, household_counts
        )
        return cls(
            calendar, histories_df, households_df, levels_df.select(ACTIVITY), fits_df
        )

    def coefficients(self) -> DataFrame:
        """Return one estimate per commodity and term, with the commodity's positive label count."""
        spec = self.calendar.spec
        terms = F.lit([INTERCEPT, *spec.flags[1:], ACTIVITY])
        estimates = F.explode(F.map_from_arrays(terms, "weights")).alias(
            "term", "estimate"
        )
        return self.fits.select(spec.category, estimates, "n_positive")

    def most_likely(self, top: int = 3) -> DataFrame:
        """Return each household's ``top`` commodities for the next period, without a cross join.

        For a commodity with no recent purchase, a household's score depends only on its line
        count, so these baseline scores are ranked once per line count. A household's candidates
        are the first ``top`` entries of that ranking, one extra entry per recent purchase that
        lowers a score, and the recent purchases themselves. No other commodity can qualify.
        """
        spec = self.calendar.spec
        fits_df = checkpoint(self.fits.select(spec.category, "weights"))
        weights = F.col("weights")
        lags = [F.col(name) for name in spec.flags[1:]]
        baseline_log_odds = weights[0] + weights[spec.lags + 1] * F.col(ACTIVITY)
        lift = sum(weights[index] * lag for index, lag in enumerate(lags, start=1))

        def rank_within(partition_col: str) -> Column:
            window = Window.partitionBy(partition_col).orderBy(
                F.desc("log_odds"), spec.category
            )
            return F.row_number().over(window)

        next_period_df = roll_forward(self.calendar.unroll_latest(self.histories), spec)
        recent_scores_df = checkpoint(
            lookup_join(
                next_period_df.filter(any_of(lag == 1 for lag in lags)),
                fits_df,
                [spec.category],
            )
            .withColumns({"log_odds": baseline_log_odds + lift, "lift": lift})
            .select(spec.entity, spec.category, "log_odds", "lift")
        )
        negative_lift_counts_df = (
            recent_scores_df.filter(F.col("lift") < 0).groupBy(spec.entity).count()
        )
        max_rank = top + (negative_lift_counts_df.agg(F.max("count")).first()[0] or 0)
        rankings_df = (
            _select_top_k_candidates(fits_df, self.activity_levels, max_rank)
            .select(ACTIVITY, spec.category, baseline_log_odds.alias("log_odds"))
            .withColumn("place", rank_within(ACTIVITY))
            .filter(F.col("place") <= max_rank)
        )
        ranks = F.sequence(F.lit(1), (top + F.zeroifnull("count")).cast("int"))
        household_ranks_df = self.households.join(
            negative_lift_counts_df, spec.entity, "left"
        ).select(spec.entity, ACTIVITY, F.explode(ranks).alias("place"))
        return (
            lookup_join(
                household_ranks_df, checkpoint(rankings_df), [ACTIVITY, "place"]
            )
            .unionByName(recent_scores_df, allowMissingColumns=True)
            .groupBy(spec.entity, spec.category)
            .agg(F.max_by("log_odds", all_not_null("lift")).alias("log_odds"))
            .withColumn("forecast_rank", rank_within(spec.entity))
            .filter(F.col("forecast_rank") <= top)
        )


def _select_top_k_candidates(
    fits_df: DataFrame, levels_df: DataFrame, k: int
) -> DataFrame:
    """Join each line count to the models that could rank in its top ``k`` with no recent purchases.

    Line counts are grouped by bit length into at most 64 buckets. Within a bucket, a model's score
    is bounded by its scores at the two endpoints, so a model is pruned if its upper bound is below
    the lower bounds of ``k`` other models.
    """
    bucketed_df = levels_df.withColumn("band", F.length(F.bin(ACTIVITY)))
    range_aggs = F.min(ACTIVITY).alias("low"), F.max(ACTIVITY).alias("high")
    bucket_ranges_df = bucketed_df.groupBy("band").agg(*range_aggs)
    buckets = [
        row.asDict()
        for row in collect_bounded(bucket_ranges_df, 64, "bands of line counts")
    ]
    weights = F.col("weights")
    endpoint_scores = [
        weights[0] + F.element_at(weights, -1) * F.col(end) for end in ("low", "high")
    ]
    score_bounds_df = fits_df.select(
        "*",
        F.inline(
            nested_literal(buckets, "array<struct<band int, low long, high long>>")
        ),
    ).withColumns(
        {"worst": F.least(*endpoint_scores), "best": F.greatest(*endpoint_scores)}
    )

    rank = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("worst")))
    top_k_df = score_bounds_df.withColumn("place", rank).filter(F.col("place") <= k)
    thresholds_df = top_k_df.groupBy("band").agg(F.min("worst").alias("bar"))
    candidates_df = score_bounds_df.join(F.broadcast(thresholds_df), "band").filter(
        F.col("best") >= F.col("bar")
    )
    models_df = broadcast_if_small(
        checkpoint(candidates_df.select(*fits_df.columns, "band"))
    )
    return bucketed_df.repartition(ACTIVITY).join(models_df, "band")


def _aggregate_buyer_cells(histories_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Count buyers' total and purchase weeks by commodity, lag pattern and line count."""
    spec = calendar.spec
    cells = []
    for pattern in product((0, 1), repeat=spec.lags):
        lags = dict(enumerate(pattern, start=1))
        counts = (
            F.sum(calendar.count_periods(flags)) for flags in (lags, {**lags, 0: 1})
        )
        cells.append(F.struct(*map(F.lit, pattern), *counts))
    return (
        histories_df.filter(all_not_null(spec.category))
        .groupBy(spec.category, ACTIVITY)
        .agg(F.array(*cells).alias("cells"))
        .select("*", F.inline("cells").alias(*spec.flags[1:], "trials", "events"))
        .filter("trials > 0")
        .drop("cells")
    )


def _fit_commodity_models(
    buyer_cells_df: DataFrame, calendar: Calendar, household_counts: pa.Table
) -> DataFrame:
    """Fit one model per commodity on its buyer cells plus the weeks of all non-buyer households.

    ``household_counts`` holds the number of households per line count, sorted by line count.
    """
    category_col = calendar.spec.category
    lag_cols = calendar.spec.flags[1:]
    levels = household_counts[ACTIVITY].to_numpy().astype(float)
    rows_per_level = household_counts["count"].to_numpy().astype(float) * len(
        calendar.anchors
    )
    result_schema = pa.schema(
        {
            category_col: pa.string(),
            "weights": pa.list_(pa.float64()),
            "n_positive": pa.int64(),
        }
    )

    def fit_commodity(cells: pa.Table) -> pa.Table:
        *lag_flags, activity, trials, events = (
            cells[name].to_numpy().astype(float)
            for name in (*lag_cols, ACTIVITY, "trials", "events")
        )
        if not _lags_vary_in_both_classes(
            lag_flags, trials, events, rows_per_level.sum()
        ):
            return result_schema.empty_table()
        buyer_rows_per_level = np.bincount(
            np.searchsorted(levels, activity), trials, len(levels)
        )
        zeros = np.zeros(len(levels))
        predictors = [
            *(np.append(flag, zeros) for flag in lag_flags),
            np.append(activity, levels),
        ]
        block = Block(
            np.vstack([np.ones(len(activity) + len(levels)), *predictors]).T,
            np.append(trials, rows_per_level - buyer_rows_per_level),
            np.append(events, zeros),
        )
        commodity = cells[category_col][0].as_py()
        weights = fit_block(block).solution(repr(commodity)).tolist()
        return pa.table(
            [[commodity], [weights], [int(events.sum())]], schema=result_schema
        )

    result_ddl = f"{category_col} string, weights array<double>, n_positive bigint"
    return buyer_cells_df.groupBy(category_col).applyInArrow(fit_commodity, result_ddl)


def _lags_vary_in_both_classes(
    lag_flags: list[np.ndarray], trials: np.ndarray, events: np.ndarray, n_rows: float
) -> bool:
    """Return whether every lag takes both values in both the positive and the negative class."""
    n_positive = events.sum()
    return all(
        0 < flag @ events < n_positive
        and 0 < flag @ (trials - events) < n_rows - n_positive
        for flag in lag_flags
    )
