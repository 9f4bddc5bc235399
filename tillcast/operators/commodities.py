"""Lag panels for all commodities at once.

The data is sparse: most households never buy most commodities. Histories are built only for
household-commodity pairs with a purchase; week counts for the rest are derived by subtraction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.predicates import any_of, all_not_null
from tillcast.operators.calendar import Calendar, PanelSpec
from tillcast.schema import ACTIVITY

COMMODITY_PANEL_SPEC = PanelSpec(flag_prefix="bought_week")


def build_commodity_histories(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate line count and purchase history per household and commodity, keeping null keys."""
    spec = calendar.spec
    return lines.groupBy(spec.entity, spec.category).agg(
        spec.line_count().alias(ACTIVITY), calendar.history(F.lit(True))
    )


def build_commodity_panel(
    lines: DataFrame, spec: PanelSpec = COMMODITY_PANEL_SPEC
) -> DataFrame:
    """Build the sparse panel of all households and commodities, omitting all-zero rows."""
    calendar = Calendar.of_log(lines, spec)
    histories_df = build_commodity_histories(
        lines.filter(all_not_null(spec.entity, spec.category)), calendar
    )
    panel = calendar.unroll(histories_df.drop(ACTIVITY))
    return panel.filter(any_of(F.col(name) == 1 for name in spec.flags))


def compute_lag_rates(
    lines: DataFrame, spec: PanelSpec = COMMODITY_PANEL_SPEC
) -> DataFrame:
    """Compute weekly purchase rates per commodity and lag, with and without a lagged purchase."""
    calendar = Calendar.of_log(lines, spec)

    def count_household_weeks(*purchase_lags: int) -> Column:
        n_weeks = calendar.count_periods(dict.fromkeys(purchase_lags, 1))
        return F.sum(F.when(all_not_null(spec.entity), n_weeks).otherwise(0))

    lag_counts = [
        F.struct(F.lit(lag), count_household_weeks(lag), count_household_weeks(0, lag))
        for lag in range(1, spec.lags + 1)
    ]
    n_households = lines.agg(F.count_distinct(spec.entity)).scalar()
    return (
        build_commodity_histories(lines.filter(all_not_null(spec.category)), calendar)
        .groupBy(spec.category)
        .agg(
            count_household_weeks(0).alias("bought"), F.array(*lag_counts).alias("lags")
        )
        .select("*", F.inline("lags").alias("lag_no", "n_after", "bought_after"))
        .withColumn("n_other", n_households * len(calendar.anchors) - F.col("n_after"))
        .select(
            spec.category,
            "lag_no",
            "n_after",
            "n_other",
            F.try_divide("bought_after", "n_after").alias("rate_after"),
            F.try_divide(F.col("bought") - F.col("bought_after"), "n_other").alias(
                "rate_other"
            ),
        )
    )
