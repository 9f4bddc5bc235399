"""Build a purchase log from normalized order history tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.predicates import all_not_null
from tillcast.operators.calendar import PanelSpec
from tillcast.operators.joins import lookup_join
from tillcast.session import materialize
from tillcast.sources.tables import load

WEEKLY_PROMO_ORDERS = PanelSpec(
    entity="o_custkey",
    basket="o_orderkey",
    day="order_day",
    category="p_type",
    target="PROMO",
    lines_per_row="n_lines",
    period="period_end",
    flag_prefix="event_lag",
)
FOUR_WEEKLY_PROMO_ORDERS = replace(WEEKLY_PROMO_ORDERS, period_days=28, lags=5)


def build_order_log(
    lineitem_df: DataFrame, orders_df: DataFrame, part_df: DataFrame, target: str
) -> DataFrame:
    """Return one row per order that has a customer, a date and line items, counted in ``n_lines``.

    ``p_type`` is ``target`` if any line item has that part type, otherwise null. ``order_day`` is
    the number of days since the Unix epoch. Line items are aggregated before the join to orders, so
    even a very large order contributes only one row to it.
    """
    target_parts_df = part_df.filter(F.col("p_type") == target).select(
        F.col("p_partkey").alias("l_partkey"), "p_type"
    )
    lines_df = lineitem_df.select("l_orderkey", "l_partkey")
    line_counts_df = (
        lookup_join(lines_df, target_parts_df, ["l_partkey"], "left")
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(
            F.count("*").alias("n_lines"),
            F.when(F.count("p_type") > 0, target).alias("p_type"),
        )
    )
    valid_orders_df = orders_df.filter(all_not_null("o_custkey", "o_orderdate")).select(
        "o_orderkey",
        "o_custkey",
        F.unix_date(F.to_date("o_orderdate")).alias("order_day"),
    )
    return line_counts_df.join(valid_orders_df, "o_orderkey")


def load_order_log(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Load the order log from ``data_dir``, materialized because panel builds rescan it."""
    tables = (load(spark, data_dir, name) for name in ("lineitem", "orders", "part"))
    return materialize(build_order_log(*tables, target))
