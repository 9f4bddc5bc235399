"""Tests for large-data and skew code paths, physical query plans and task retries."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    make_large_scale_session,
    assert_same_rows,
    count_records_shuffled,
    collect_sorted_rows,
)
from tillcast.operators import features, panel
from tillcast.operators.calendar import FIXED_WEEKS, SLIDING_WEEKS
from tillcast.operators.changes import get_latest_per_key
from tillcast.operators.joins import (
    BROADCAST_LIMIT_KEY,
    broadcast_if_small,
    lookup_join,
    filter_by_keys,
)
from tillcast.operators.ranking import with_row_number, with_running_totals
from tillcast.operators.scoring import forecast_next_period
from tillcast.plans.forecasting import forecast_entities
from tillcast.session import new_scratch_path, get_checkpoint_dir
from tillcast.sources.model_store import load_model


@pytest.fixture
def session(spark):
    return make_large_scale_session(spark)


@pytest.fixture
def skewed(session):
    """Return a skewed DataFrame where 50% of rows have key 5 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 5 > 0 THEN id % 1000 END AS key"
    return session.range(20_000).selectExpr("id", key_expr)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def make_lookup_df(session):
    return session.range(900).selectExpr("CAST(id AS int) AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_limit_matches_regular_join(
    session, skewed, plan_of, how
):
    joined_df = lookup_join(skewed, make_lookup_df(session), ["key"], how)
    assert "Broadcast" not in plan_of(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(make_lookup_df(session), "key", how)
    )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "copies"]
)
def test_lookup_join_distributes_hot_key_across_partitions(session, skewed, columns):
    df = skewed.repartition(400, "id").select(*columns)
    joined_df = lookup_join(df, make_lookup_df(session), ["key"], "left")
    partition_ids = (
        joined_df.select("value", F.spark_partition_id().alias("task")).toPandas().task
    )
    assert partition_ids.value_counts(normalize=True).max() < 1.3 / 8


def test_broadcasts_only_when_measured_size_is_within_limit(session, skewed, plan_of):
    wide_df = make_lookup_df(session).withColumn("text", F.repeat(F.lit("x"), 1_000))
    for limit, should_broadcast in {1_000_000: True, 500_000: False}.items():
        session.conf.set(BROADCAST_LIMIT_KEY, limit)
        assert (
            "Broadcast" in plan_of(skewed.join(broadcast_if_small(wide_df), "key"))
        ) == should_broadcast


@pytest.mark.parametrize("max_bytes", [0, 1_000])
def test_filter_by_keys_pushes_down_range_predicate(session, data, plan_of, max_bytes):
    session.conf.set(BROADCAST_LIMIT_KEY, max_bytes)
    lines_df = session.read.parquet(data.table_path("purchase_lines"))
    keys_df = session.range(4).selectExpr("103 + 3 * (id DIV 2) AS line_id")
    matched_df = filter_by_keys(lines_df, keys_df, ["line_id"])
    plan = plan_of(matched_df, "formatted")
    assert "GreaterThanOrEqual(line_id,103), LessThanOrEqual(line_id,106)" in plan
    assert ("Broadcast" in plan) == (max_bytes > 0)
    assert collect_sorted_rows(matched_df, "line_id") == [(103,), (106,)]


def test_filter_by_keys_uses_broadcast_join_when_most_keys_are_new(session, plan_of):
    session.conf.set(BROADCAST_LIMIT_KEY, 1_000)
    matched_df = filter_by_keys(
        session.range(100), session.range(98, 5_000), ["id"], mostly_new=True
    )
    assert "BroadcastHashJoin" in plan_of(matched_df)
    assert collect_sorted_rows(matched_df) == [(98,), (99,)]


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_sparse_keys_above_broadcast_limit_avoid_full_table_shuffle(session, kind):
    session.conf.set(BROADCAST_LIMIT_KEY, 2_000)
    keys_df = session.range(400).selectExpr(
        f"CAST(nullif(id DIV 2, 7) * 100 AS {kind}) AS id"
    )
    matched_df = filter_by_keys(session.range(20_000), keys_df, ["id"], mostly_new=True)
    rows = []
    assert (
        0
        < count_records_shuffled(
            session, lambda: rows.extend(collect_sorted_rows(matched_df))
        )
        < 20_000 / 5
    )
    assert rows == [(key,) for key in range(0, 20_000, 100) if key != 700]


@pytest.mark.parametrize("data", ["large"], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "approx_kernel_regression",
        "campaign_gains",
        "grouped_cross_validation",
        "order_history_lag_panel",
        "product_log_rank",
        "purchase_log_audit",
        "stepwise_demographic_cohort",
        "top_commodity_forecasts",
        "upsert_household_features",
    ],
)
def test_results_match_with_broadcasts_disabled_and_many_partitions(
    data, folder_named, name
):
    assert_same_rows(data.result(name).rows, folder_named("messy").result(name).rows)


def test_get_latest_per_key_deduplicates_before_shuffle(skewed, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(get_latest_per_key(skewed, ["key"], "id")),
    )


def test_row_numbers_are_consecutive_across_partitions(skewed, plan_of):
    numbered_df = with_row_number(skewed, "number", F.desc("key"), "id")
    assert numbered_df.rdd.getNumPartitions() == 8
    assert "SinglePartition" not in plan_of(numbered_df)
    global_row_number = F.row_number().over(Window.orderBy(F.desc("key"), "id"))
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        skewed.withColumn("number", global_row_number)
    )


def test_running_totals_accumulate_across_partitions(skewed):
    df = skewed.dropna().withColumn("n", F.col("id") % 7)
    totals_df = with_running_totals(df, "key", F.desc("id"), ["n"])
    key_window = Window.partitionBy("key")
    preceding_sum = F.sum("n").over(key_window.orderBy(F.desc("id"))) - F.col("n")
    expected_df = df.select("id", preceding_sum, F.sum("n").over(key_window))
    assert collect_sorted_rows(
        totals_df, "id", "n_before", "n_total"
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("spec", [FIXED_WEEKS, SLIDING_WEEKS], ids=["fixed", "sliding"])
def test_lag_panel_uses_one_column_pruned_scan_and_one_shuffle(data, plan_of, spec):
    plan = plan_of(panel.lag_panel(data.table("purchase_lines"), spec))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert not re.search("Join|Sort|Window|Python|net_spend_amt", plan)


def test_household_features_use_map_side_aggregation_without_sort(data, plan_of):
    plan = plan_of(features.household_features(data.table("purchase_lines")))
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_", plan))
        == 2
    )
    assert "Sort" not in plan


def test_forecast_scans_one_week_without_shuffle(spark, data, plan_of):
    model = load_model(spark, data.table_path("saved_models"))
    plan = plan_of(
        forecast_next_period(data.table("household_weeks"), model), "formatted"
    )
    assert "EqualTo(week_of,704)" in plan
    assert "Exchange" not in plan


def test_forecast_is_deterministic_under_task_retries(data):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    lines_df = data.table("purchase_lines").repartition(2)
    forecast_df = forecast_entities(
        lines_df.mapInArrow(fail_first_attempt, lines_df.schema), SLIDING_WEEKS
    )
    assert_same_rows(
        forecast_df.drop("forecast_week").collect(), data.result("log_to_forecast").rows
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
