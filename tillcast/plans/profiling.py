"""Data profiling jobs for a till log."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import profile, sketches
from tillcast.schema import HOUSEHOLD
from tillcast.session import checkpoint, run_concurrently
from tillcast.sources.tables import read_materialized_table, read_table, write_parquet


def profile_log(spark: SparkSession, log_path: str, report_path: str) -> DataFrame:
    """Write daily basket counts, product ranks, department shares and a one-row summary."""
    required_cols = [HOUSEHOLD, "basket_id", "day_no", "product_id", "department"]
    lines = read_materialized_table(spark, log_path, required_cols)
    summary, daily_baskets, product_ranks, department_shares = run_concurrently(
        spark,
        lambda: checkpoint(profile.summarise_dataset(lines)),
        lambda: write_parquet(
            profile.daily_baskets(lines), f"{report_path}/daily_baskets"
        ),
        lambda: write_parquet(
            profile.product_ranks(lines), f"{report_path}/product_ranks"
        ),
        lambda: write_parquet(
            profile.department_shares(lines), f"{report_path}/department_shares"
        ),
    )
    headline = profile.with_top_values(
        summary, daily_baskets, product_ranks, department_shares
    )
    return write_parquet(headline, f"{report_path}/headline")


def estimate_reach(
    spark: SparkSession, log_path: str, sketch_path: str, weeks: int = 4
) -> DataFrame:
    """Write weekly sketches of each commodity's buyers and estimate its reach from them.

    ``sketches.reach`` can query the stored table for any other window without rescanning the log.
    """
    stored_sketches = write_parquet(
        sketches.buyer_sketches(read_table(spark, log_path)), sketch_path
    )
    return sketches.reach(stored_sketches, weeks)
