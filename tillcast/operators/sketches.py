"""Fast profiling of very large transaction logs using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.literals import nested_literal
from tillcast.functions.predicates import all_not_null
from tillcast.operators.calendar import FIXED_WEEKS, PanelSpec
from tillcast.operators.features import compute_basket_totals
from tillcast.operators.joins import count_rows_per_bucket, hash_bucket
from tillcast.schema import HOUSEHOLD

# HyperLogLog precisions (log2 of the bucket count); standard errors are about 0.4% and 0.8%.
_TOTALS_PRECISION = 16
_REACH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def approximate_summary(lines: DataFrame) -> DataFrame:
    """Return the exact line count and approximate distinct household, basket and product counts."""
    key_cols = {
        "n_households": HOUSEHOLD,
        "n_baskets": "basket_id",
        "n_products": "product_id",
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(key, _TOTALS_PRECISION)).alias(name)
        for name, key in key_cols.items()
    ]
    summary_df = lines.agg(F.count("*").alias("n_lines"), *estimates)
    return summary_df.withColumn(
        "lines_per_basket", F.try_divide("n_lines", "n_baskets")
    )


def buyer_sketches(lines: DataFrame, spec: PanelSpec = FIXED_WEEKS) -> DataFrame:
    """Compute the line count and a mergeable HLL sketch of buyers per commodity and week."""
    last_day = lines.agg(F.max(spec.day)).first()[0] or 0
    return (
        lines.filter(all_not_null(spec.entity, spec.category, spec.day))
        .groupBy(spec.category, spec.period_end(last_day).alias(spec.period))
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg(spec.entity, _REACH_PRECISION).alias("sketch"),
        )
    )


def reach(
    sketches_df: DataFrame, weeks: int = 4, spec: PanelSpec = FIXED_WEEKS
) -> DataFrame:
    """Estimate distinct buyers per week and over the trailing window of ``weeks`` weeks."""
    week_offset = F.col("age")
    window_end = F.col(spec.period) + week_offset * spec.period_days
    weekly_stats = F.struct("n_lines", F.hll_sketch_estimate("sketch").alias("buyers"))
    return (
        sketches_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
        .groupBy(spec.category, window_end.alias(spec.period))
        .agg(
            F.max(F.when(week_offset == 0, weekly_stats)).alias("own"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("span"),
        )
        .filter(all_not_null("own"))
        .select(
            spec.category,
            spec.period,
            "own.*",
            F.greatest("span", "own.buyers").alias(f"buyers_{weeks}_weeks"),
        )
    )


def find_frequent_products(lines: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return exact counts for products on at least ``1 / inverse_support`` of the lines.

    The first pass counts lines per hash bucket. A frequent product must be in a frequent bucket, so
    the second pass counts only those buckets' products and the long tail is never shuffled.
    """
    sales_df = lines.filter(all_not_null("product_id", HOUSEHOLD)).select("product_id")
    bucket_counts = count_rows_per_bucket(sales_df, ["product_id"])
    total_lines = F.lit(sum(bucket_counts)).cast("bigint")
    bucket_size = nested_literal(bucket_counts, "array<bigint>")[
        hash_bucket(["product_id"])
    ]
    return (
        sales_df.filter(bucket_size * inverse_support >= total_lines)
        .groupBy("product_id")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") * inverse_support >= total_lines)
        .withColumns(
            {
                "density": F.try_divide("frequency", total_lines),
                "total_lines": total_lines,
            }
        )
    )


def estimate_basket_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of basket size, spend and discount, without interpolation."""
    measures = {"lines": "n_lines", "net_spend": "net_spend", "discount": "discount"}
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = [
        F.percentile_approx(
            F.col(column).cast("double"), fractions, _QUANTILE_ACCURACY
        ).alias(name)
        for name, column in measures.items()
    ]
    estimate_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        compute_basket_totals(lines)
        .agg(F.count("*").alias("n_baskets"), *quantiles)
        .unpivot("n_baskets", list(measures), "measure", "estimates")
        .select(
            "measure",
            F.explode(estimate_by_percentile).alias("percentile", "estimate"),
            "n_baskets",
        )
    )
