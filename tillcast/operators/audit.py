"""Data quality checks for issues that would silently distort a panel or a model."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded, union_all
from tillcast.functions.identity import fingerprint
from tillcast.functions.literals import nested_literal
from tillcast.functions.predicates import any_of, all_not_null
from tillcast.operators.calendar import FIXED_WEEKS, MAX_DAYS, PanelSpec
from tillcast.operators.features import count_attribute_combinations, first_non_null
from tillcast.operators.joins import lookup_join
from tillcast.operators.panel import deduplicate_panel
from tillcast.schema import DEMOGRAPHICS, LINE
from tillcast.session import checkpoint, run_concurrently

_LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"


def audit_log(lines: DataFrame, spec: PanelSpec = FIXED_WEEKS) -> DataFrame:
    """Return one row per check, with its ``check_name`` and the number of failing lines."""
    checks = (
        _count_invalid_values,
        _count_duplicate_lines,
        _count_out_of_order_lines,
        _count_shared_basket_lines,
        _count_demographic_conflicts,
    )
    jobs = [partial(check, lines, spec) for check in checks]
    return union_all(
        counts_df.unpivot([], None, "check_name", "n_lines")
        for counts_df in run_concurrently(lines.sparkSession, *jobs)
    )


def _total(lines: Column | str, check_name: str) -> Column:
    return F.zeroifnull(F.sum(lines)).alias(check_name)


def _count_invalid_values(lines: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count null keys, and categories that differ from the target only in padding or ASCII case."""
    normalised_category = F.translate(
        F.trim(spec.category), _LOWER_CASE, _LOWER_CASE.upper()
    )
    same_length = F.octet_length(F.trim(spec.category)) == len(spec.target.encode())
    return lines.agg(
        F.count_if(~all_not_null(spec.entity)).alias("null_household"),
        F.count_if(~all_not_null(spec.basket)).alias("null_basket"),
        F.count_if(~all_not_null(spec.day)).alias("null_day"),
        F.count_if(
            ~spec.is_target()
            & same_length
            & (normalised_category == spec.target.upper())
        ).alias("egg_lookalike"),
    )


def _count_duplicate_lines(lines: DataFrame, _spec: PanelSpec) -> DataFrame:
    """Count lines that duplicate an earlier line, ignoring line number and source file."""
    content_cols = [name for name in lines.columns if name not in (LINE, "source_file")]
    return (
        lines.groupBy(*fingerprint(content_cols))
        .count()
        .agg(_total(F.col("count") - 1, "repeated"))
    )


def _count_out_of_order_lines(lines: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count lines that appear after a later-dated line of the same household.

    The running minimum is computed over a household's days rather than its lines, which keeps the
    window partitions small.
    """
    keys = [spec.entity, spec.day]
    dated_df = lines.select(*keys, LINE).filter(all_not_null(*keys))
    later_days_window = (
        Window.partitionBy(spec.entity)
        .orderBy(F.desc(spec.day))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_days_df = (
        dated_df.groupBy(*keys)
        .agg(F.min(LINE).alias("first_line"), F.max(LINE).alias("last_line"))
        .withColumn("overtaken_at", F.min("first_line").over(later_days_window))
        .filter(F.col("overtaken_at") < F.col("last_line"))
        .select(*keys, "overtaken_at")
    )
    is_late = F.col(LINE) > F.col("overtaken_at")
    return lookup_join(dated_df, checkpoint(out_of_order_days_df), keys).agg(
        F.count_if(is_late).alias("late")
    )


def _count_shared_basket_lines(lines: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count lines whose basket is associated with more than one household."""
    is_shared = F.min(spec.entity) < F.max(spec.entity)
    return (
        lines.filter(all_not_null(spec.basket))
        .groupBy(spec.basket)
        .agg(F.count("*").alias("n_lines"), is_shared.alias("shared"))
        .filter("shared")
        .agg(_total("n_lines", "shared_basket"))
    )


def _count_demographic_conflicts(lines: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count lines with a demographic that differs from the household's first non-null value."""
    combinations_df = checkpoint(count_attribute_combinations(lines, spec.entity))
    first_values_df = combinations_df.groupBy(spec.entity).agg(
        *(first_non_null(name).alias(f"first_{name}") for name in DEMOGRAPHICS)
    )
    has_conflict = any_of(
        F.col(name) != F.col(f"first_{name}") for name in DEMOGRAPHICS
    )
    conflicts_df = lookup_join(
        combinations_df, checkpoint(first_values_df), [spec.entity]
    ).filter(has_conflict)
    return conflicts_df.agg(_total("n_lines", "demographic_conflict"))


def audit_panel(panel: DataFrame, spec: PanelSpec = FIXED_WEEKS) -> DataFrame:
    """Return one row per household, week and ``problem``; the result is empty for a valid panel.

    A week is ``missing`` if only other households have it, and ``repeated`` if it has several rows.
    Its last row is checked for a ``null_flag`` and for a ``lag_mismatch`` with an earlier week's
    label.
    """
    keys = [spec.entity, spec.period]
    label, *lags = spec.flags
    weeks = collect_bounded(
        panel.select(spec.period).distinct(), MAX_DAYS, "panel weeks"
    )
    all_weeks = nested_literal([week for (week,) in weeks], "array<int>")
    missing_weeks_df = (
        panel.groupBy(spec.entity)
        .agg(F.array_except(all_weeks, F.collect_set(spec.period)).alias("absent"))
        .select(spec.entity, F.explode("absent").alias(spec.period))
        .withColumn("problem", F.lit("missing"))
    )

    period_window = Window.partitionBy(spec.entity).orderBy(
        F.col(spec.period).cast("bigint")
    )

    def lagged_label(n_periods: int) -> Column:
        offset_days = n_periods * spec.period_days
        return F.max(label).over(period_window.rangeBetween(-offset_days, -offset_days))

    checks = {
        "repeated": F.col("n_rows") > 1,
        "null_flag": ~all_not_null(*spec.flags),
        "lag_mismatch": any_of(
            F.col(lag) != lagged_label(k) for k, lag in enumerate(lags, 1)
        ),
    }
    failed_checks = F.array(
        *(F.when(condition, problem) for problem, condition in checks.items())
    )
    row_problems_df = (
        deduplicate_panel(panel, spec.flags, spec)
        .select(*keys, failed_checks.alias("found"))
        .select(*keys, F.explode("found").alias("problem"))
        .filter(all_not_null("problem"))
    )
    return row_problems_df.unionByName(missing_weeks_df)
