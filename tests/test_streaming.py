"""Tests that streaming jobs restart from a checkpoint without losing or duplicating rows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import REFERENCE_SQL, assert_same_rows, collect_sorted_rows
from tillcast.frames import create_local_df
from tillcast.sources.exports import get_quarantined_lines, read_export_lines
from tillcast.sources.model_store import load_model
from tillcast.sources.replay import LINE_END, restore_exports, stream_table
from tillcast.streaming.baskets import DailyBaskets, HouseholdFeatures
from tillcast.streaming.feeds import LivePanel, WeeklyFlags
from tillcast.streaming.ingest import ExportIngestion
from tillcast.streaming.running import run
from tillcast.streaming.scoring import LiveForecast, ScoringMonitor


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def model(spark, data):
    return load_model(spark, data.table_path("saved_models"))


def delete_last_commit(store_path):
    """Simulate a crash after a micro-batch writes its output but before it commits."""
    for commits_dir in Path(store_path).rglob("commits"):
        latest_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.glob(f"*{latest_batch_id}*"):
            path.unlink()


def feed_stream(job, df):
    landing_dir = f"{job.path}-landing"
    df.to(job.input_schema).write.mode("append").parquet(landing_dir)
    return run(job, job.spark.readStream.schema(job.input_schema).parquet(landing_dir))


def assert_recovers_from_crash(job, data, table_name, query_name):
    """Stream half of a table (split by hash), simulate a crash, stream the rest and check the result."""
    df = data.table(table_name)
    in_first_batch = F.hash(df.columns[0]) > 0
    feed_stream(job, df.filter(in_first_batch))
    delete_last_commit(job.path)
    result_df = feed_stream(job, df.filter(~in_first_batch))
    assert_same_rows(
        result_df.collect(), data.sql(REFERENCE_SQL[query_name]).fetchall()
    )


def test_daily_baskets_recovers_from_crash(spark, data, store):
    job = DailyBaskets(spark, store)
    assert_recovers_from_crash(job, data, "purchase_lines", "stream_daily_baskets")


def test_duplicate_batches_count_lines_twice_and_baskets_once(spark, store):
    job = DailyBaskets(spark, store)
    lines_df = create_local_df(
        spark, [(1, 600, "EGGS"), (None, 601, "EGGS")], job.input_schema
    )
    feed_stream(job, lines_df)
    assert collect_sorted_rows(feed_stream(job, lines_df)) == [
        (600, 1, 1, 2),
        (601, 0, 0, 2),
    ]


def test_household_features_recovers_from_crash(spark, data, store):
    job = HouseholdFeatures(spark, store)
    assert_recovers_from_crash(job, data, "purchase_lines", "stream_household_features")


def test_weekly_flags_recovers_from_crash(spark, data, store):
    job = WeeklyFlags(spark, store, week_end=704)
    assert_recovers_from_crash(job, data, "purchase_feed", "stream_weekly_egg_flags")


def test_live_panel_recovers_from_crash(spark, data, store):
    job = LivePanel(spark, store)
    job.log.load(data.table("purchase_lines"))
    assert_recovers_from_crash(job, data, "purchase_changes", "stream_changes_to_panel")


def test_live_forecast_recovers_from_crash(spark, data, store, model):
    job = LiveForecast(spark, store, model)
    assert_recovers_from_crash(job, data, "purchase_lines", "stream_next_week_forecast")


def test_scoring_monitor_recovers_from_crash(spark, data, store, model):
    job = ScoringMonitor(spark, store, model)
    assert_recovers_from_crash(job, data, "household_weeks", "stream_scoring_quality")
    assert collect_sorted_rows(job.predictions(), "row_id") == collect_sorted_rows(
        data.table("household_weeks"), "row_id"
    )


def test_export_ingestion_recovers_from_crash(spark, data, store):
    job = ExportIngestion(spark, store)
    archive_df = data.table("purchase_csv")
    for batch_index, file_filter in enumerate(["file_id = 2", "file_id <> 2"]):
        restore_exports(
            archive_df.filter(file_filter), f"{store}-landing/{batch_index}"
        )
        delete_last_commit(store)
        result_df = run(
            job, read_export_lines(spark.readStream, f"{store}-landing", LINE_END)
        )
    assert_same_rows(
        result_df.collect(), data.sql(REFERENCE_SQL["stream_csv_to_log"]).fetchall()
    )
    reasons_df = (
        get_quarantined_lines(job.ingested())
        .filter("raw_text IS NOT NULL")
        .select("reason")
        .distinct()
    )
    assert collect_sorted_rows(reasons_df) == [("bad_number",), ("bad_shape",)]


def test_line_with_null_household_key_advances_lags_of_inactive_households(
    spark, store, model
):
    job = LiveForecast(spark, store, model)
    columns = "household_key", "as_of_day", "egg_week1", "egg_week2"
    forecast_df = feed_stream(
        job, create_local_df(spark, [(0, 1, 100, "EGGS")], job.input_schema)
    )
    assert collect_sorted_rows(forecast_df, *columns) == [(0, 100, 1, 0)]
    forecast_df = feed_stream(
        job, create_local_df(spark, [(None, 2, 107, "EGGS")], job.input_schema)
    )
    assert collect_sorted_rows(forecast_df, *columns) == [(0, 107, 0, 1)]


def test_processing_time_trigger_picks_up_new_files(spark, store):
    job = DailyBaskets(spark, store)
    landing_dir = f"{store}-landing"
    Path(landing_dir).mkdir()
    (query,) = job.start(
        spark.readStream.schema(job.input_schema).parquet(landing_dir), "1 second"
    )
    try:
        lines_df = create_local_df(
            spark, [(1, 600, "EGGS"), (1, 600, None)], job.input_schema
        )
        lines_df.write.mode("append").parquet(landing_dir)
        query.processAllAvailable()
        assert query.isActive
        assert collect_sorted_rows(job.read()) == [(600, 1, 1, 2)]
    finally:
        query.stop()


@pytest.mark.parametrize("files", [1, 6])
def test_stream_table_replays_in_multiple_micro_batches(spark, data, store, files):
    job = DailyBaskets(spark, store)
    lines_df = data.table("purchase_lines").dropna(subset="day_no")
    lines_df.repartition(files).write.parquet(f"{store}-log")
    result_df = run(job, stream_table(spark, f"{store}-log", job.input_schema))
    assert len(list(Path(store).glob("progress/commits/[0-9]"))) == 3
    assert result_df.agg(F.sum("n_lines")).first()[0] == lines_df.count()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
