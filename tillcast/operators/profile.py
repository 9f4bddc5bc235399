"""Exact profiling of the transaction log: daily volume, product mix and repurchase cycles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.predicates import all_not_null
from tillcast.operators.calendar import FIXED_WEEKS, PanelSpec
from tillcast.operators.ranking import with_row_number
from tillcast.schema import HOUSEHOLD


def with_share(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add each row's share of the ``count_col`` total, or null if the total is 0."""
    return df.withColumn(
        output_col, F.try_divide(count_col, df.agg(F.sum(count_col)).scalar())
    )


def compute_frequencies(lines: DataFrame, column: str) -> DataFrame:
    """Count the lines with a non-null household for each non-null value of ``column``."""
    return (
        lines.filter(all_not_null(column))
        .groupBy(column)
        .agg(F.count(HOUSEHOLD).alias("frequency"))
    )


def department_shares(lines: DataFrame) -> DataFrame:
    """Compute each department's line count and share of lines."""
    return with_share(compute_frequencies(lines, "department"), "frequency", "density")


def product_ranks(lines: DataFrame) -> DataFrame:
    """Compute each product's share of lines and frequency rank, breaking ties by lowest id."""
    ranked_df = with_row_number(
        compute_frequencies(lines, "product_id"),
        "product_rank",
        F.desc("frequency"),
        "product_id",
    )
    return with_share(ranked_df, "frequency", "density").select(
        "product_id",
        "frequency",
        "density",
        "product_rank",
        F.ln("product_rank").alias("log_rank"),
    )


def daily_baskets(lines: DataFrame) -> DataFrame:
    """Count distinct baskets for each day present in the log."""
    dated_df = lines.filter(all_not_null("day_no"))
    return dated_df.groupBy("day_no").agg(
        F.count_distinct("basket_id").alias("baskets")
    )


def compute_basket_volatility(lines: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute the rolling mean and sample stddev of daily basket counts, skipping empty days."""
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    return (
        daily_baskets(lines)
        .withColumn("age", day_offset)
        .groupBy((F.col("day_no") + F.col("age")).alias("day_no"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("baskets"))).alias("own_baskets"),
            F.count("*").cast("int").alias("window_days"),
            F.avg("baskets").alias("mean_baskets"),
            F.stddev_samp("baskets").alias("stddev_baskets"),
        )
        .filter(all_not_null("own_baskets"))
        .withColumnRenamed("own_baskets", "baskets")
    )


def repurchase_gaps(lines: DataFrame, spec: PanelSpec = FIXED_WEEKS) -> DataFrame:
    """Compute the distribution of household repurchase gaps per commodity, in weeks rounded up."""
    purchase_keys = [spec.entity, spec.category, spec.day]
    day = F.col(spec.day).cast("bigint")
    gap_days = day - F.lag(day).over(
        Window.partitionBy(spec.entity, spec.category).orderBy(spec.day)
    )
    return (
        lines.select(*purchase_keys)
        .filter(all_not_null(*purchase_keys))
        .distinct()
        .withColumn("gap_weeks", F.ceil(gap_days / spec.period_days).cast("int"))
        .filter(all_not_null("gap_weeks"))
        .groupBy(spec.category, "gap_weeks")
        .agg(F.count("*").alias("n_gaps"))
        .withColumn(
            "share",
            F.col("n_gaps") / F.sum("n_gaps").over(Window.partitionBy(spec.category)),
        )
    )


def summarise_dataset(lines: DataFrame) -> DataFrame:
    """Return one row with exact counts of lines, households, baskets and products."""
    return lines.agg(
        F.count("*").alias("n_lines"),
        F.count_distinct(HOUSEHOLD).alias("n_households"),
        F.count_distinct("basket_id").alias("n_baskets"),
        F.count_distinct("product_id").alias("n_products"),
    ).withColumn("lines_per_basket", F.bround(F.try_divide("n_lines", "n_baskets"), 1))


def with_top_values(
    summary_df: DataFrame,
    days_df: DataFrame,
    products_df: DataFrame,
    departments_df: DataFrame,
) -> DataFrame:
    """Add the busiest day and the top product and department, breaking ties by lowest value."""

    def select_top_row(df: DataFrame, count_col: str, *columns: str):
        return df.agg(
            F.min(F.struct((-F.col(count_col)).alias("order"), *columns))
        ).scalar()

    has_sales = F.col("frequency") > 0
    top_product = select_top_row(
        products_df.filter(has_sales), "frequency", "product_id", "density"
    )
    top_department = select_top_row(
        departments_df.filter(has_sales), "frequency", "department", "density"
    )
    top_values_df = summary_df.withColumns(
        {
            "day": select_top_row(days_df, "baskets", "day_no"),
            "product": top_product,
            "group": top_department,
        }
    )
    return top_values_df.select(
        *summary_df.columns,
        F.col("day.day_no").alias("busiest_day"),
        F.col("product.product_id").alias("top_product_id"),
        F.col("product.density").alias("top_product_share"),
        F.col("group.department").alias("top_department"),
        F.col("group.density").alias("top_department_share"),
    )
