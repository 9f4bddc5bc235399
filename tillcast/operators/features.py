"""Basket-level and household-level aggregates of the transaction log.

Lines are aggregated to baskets, then baskets to households. Both steps use map-side partial
aggregation, so the work for a heavily skewed household key is spread across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.predicates import all_not_null, to_indicator
from tillcast.operators.calendar import FIXED_WEEKS, PanelSpec
from tillcast.schema import (
    ACTIVITY,
    BASKET_AVERAGES,
    DEMOGRAPHICS,
    HOUSEHOLD,
    LINE,
    TRIPS,
)

SPEND_COL = "net_spend_amt"
DISCOUNT_COL = "loy_card_disc"


def amount_or_zero(column: str) -> Column:
    """Return a monetary column with nulls replaced by zero."""
    return F.coalesce(F.col(column), F.lit(0.0))


def summarise_baskets(
    lines: DataFrame, spec: PanelSpec, *extra_aggs: Column
) -> DataFrame:
    """Aggregate lines per household and basket; lines with a null basket form their own group."""
    is_target = spec.is_target()
    return (
        lines.filter(all_not_null(spec.entity))
        .groupBy(spec.entity, spec.basket)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_target).alias("egg_lines"),
            F.min(spec.day).alias("first_day"),
            F.max(spec.day).alias("last_day"),
            F.max(F.when(is_target, F.col(spec.day))).alias("last_egg_day"),
            F.sum(amount_or_zero(SPEND_COL)).alias("net_spend"),
            F.sum(amount_or_zero(DISCOUNT_COL)).alias("discount"),
            F.sum(F.when(~is_target, amount_or_zero(SPEND_COL))).alias(
                "spend_without_eggs"
            ),
            *extra_aggs,
        )
    )


def summarise_households(
    baskets_df: DataFrame, spec: PanelSpec, *extra_aggs: Column
) -> DataFrame:
    """Aggregate basket summaries per household. Catalyst prunes any unused aggregates."""
    has_basket = all_not_null(spec.basket)
    spend = F.when(has_basket, F.col("spend_without_eggs"))
    return baskets_df.groupBy(spec.entity).agg(
        F.sum(F.when(has_basket, F.col("n_lines")).otherwise(0)).alias(ACTIVITY),
        F.count(spec.basket).alias("n_baskets"),
        F.count(spend).alias("n_spend_baskets"),
        F.sum("egg_lines").alias("egg_lines"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.max("last_egg_day").alias("last_egg_day"),
        F.avg(F.when(has_basket, F.col("discount"))).alias("avg_basket_discount"),
        F.avg(spend).alias("avg_basket_spend"),
        *extra_aggs,
    )


def compute_basket_totals(lines: DataFrame, spec: PanelSpec = FIXED_WEEKS) -> DataFrame:
    """Compute the line count, spend and discount per household and basket."""
    return summarise_baskets(lines.filter(all_not_null(spec.basket)), spec).select(
        spec.entity,
        spec.basket,
        "first_day",
        "n_lines",
        to_indicator(F.col("egg_lines") > 0).alias("has_eggs"),
        "net_spend",
        "discount",
        "spend_without_eggs",
    )


def compute_household_activity(
    lines: DataFrame, spec: PanelSpec = FIXED_WEEKS
) -> DataFrame:
    """Compute each household's line, trip and target line counts and its first and last days."""
    return summarise_households(summarise_baskets(lines, spec), spec).select(
        spec.entity,
        ACTIVITY,
        F.col("n_baskets").alias(TRIPS),
        "egg_lines",
        "first_day",
        "last_day",
        "last_egg_day",
    )


def compute_basket_averages(
    lines: DataFrame, spec: PanelSpec = FIXED_WEEKS
) -> DataFrame:
    """Compute each household's mean discount and spend per basket, with both denominators.

    Spend excludes the target to prevent label leakage; baskets containing only the target are
    excluded from that mean.
    """
    households_df = summarise_households(summarise_baskets(lines, spec), spec)
    return households_df.select(
        spec.entity, "n_baskets", "n_spend_baskets", *BASKET_AVERAGES
    )


def household_features(lines: DataFrame, spec: PanelSpec = FIXED_WEEKS) -> DataFrame:
    """Compute the numeric household features: activity and the two basket averages."""
    households_df = summarise_households(summarise_baskets(lines, spec), spec)
    return households_df.select(spec.entity, ACTIVITY, *BASKET_AVERAGES)


def count_attribute_combinations(
    lines: DataFrame,
    entity_col: str = HOUSEHOLD,
    attributes: Sequence[str] = DEMOGRAPHICS,
) -> DataFrame:
    """Return the first line number and line count per household and attribute combination."""
    return (
        lines.filter(all_not_null(entity_col))
        .groupBy(entity_col, *attributes)
        .agg(F.min(LINE).alias(LINE), F.count("*").alias("n_lines"))
    )


def first_non_null(attribute: str) -> Column:
    """Build an aggregate that returns the first non-null value in file order."""
    return F.min_by(attribute, F.when(all_not_null(attribute), F.col(LINE))).alias(
        attribute
    )


def get_first_non_null_attributes(
    lines: DataFrame,
    entity_col: str = HOUSEHOLD,
    attributes: Sequence[str] = DEMOGRAPHICS,
) -> DataFrame:
    """Return one record per household with the first non-null value of each attribute.

    Spark falls back to sort aggregation when the buffer holds strings, so the lines are first
    hash-aggregated to their few distinct attribute combinations.
    """
    combinations_df = count_attribute_combinations(lines, entity_col, attributes)
    return combinations_df.groupBy(entity_col).agg(*map(first_non_null, attributes))
