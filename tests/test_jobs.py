"""Tests for job outputs and for resuming multi-stage jobs after a failure."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    read_csv_lines,
    get_file_mtimes,
    collect_sorted_rows,
)
from tillcast.models.formula import Formula, FormulaError
from tillcast.models.study import ModelStudy
from tillcast.operators.scoring import score
from tillcast.plans import forecasting, panels, profiling, scoring, training, weekly
from tillcast.plans.stages import StageRunner
from tillcast.sources.model_store import load_model, load_models, read_formula_text
from tillcast.sources.tables import read_table, write_csv, write_parquet


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_arguments):
    raise SimulatedCrash


@pytest.fixture
def panel_path(data):
    return data.table_path("household_weeks")


@pytest.fixture
def log_path(data):
    return data.table_path("purchase_lines")


@pytest.fixture
def models_path(data):
    return data.table_path("saved_models")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_train_test_split_preserves_all_rows(spark, data, tmp_path):
    panel = data.table("household_weeks")
    write_csv(panel, f"{tmp_path}/panel.csv")
    panels.split_panel(spark, f"{tmp_path}/panel.csv", fraction=0.9)
    split_df = panels.split_panel(spark, f"{tmp_path}/panel.csv", fraction=0.5, seed=1)
    train, test = (
        read_table(spark, f"{tmp_path}/panel_{split_name}.csv")
        for split_name in ("train", "test")
    )
    assert collect_sorted_rows(train.union(test)) == collect_sorted_rows(panel)
    assert train.join(test, "household_key").isEmpty()
    assert train.select("household_key").distinct().count() == 150
    assert collect_sorted_rows(
        split_df.filter("side = 'train'"), "row_id"
    ) == collect_sorted_rows(train, "row_id")


def test_score_export_includes_target_only_for_labelled_input(
    spark, data, models_path, out
):
    panel = data.table("household_weeks")
    scoring.export_scores(spark, models_path, data.table_path("household_weeks"), out)
    header, lines = read_csv_lines(out)
    assert (header, len(lines)) == ("household_key,predictions,target", panel.count())

    write_parquet(panel.drop("egg_week0"), f"{out}-unlabelled")
    scoring.export_scores(spark, models_path, f"{out}-unlabelled", out, threshold=0.5)
    header, lines = read_csv_lines(out)
    assert (header, len(lines)) == ("household_key,predictions", panel.count())
    assert {line.split(",")[1] for line in lines} == {"0", "1", ""}


def test_export_metrics_match_saved_model_metrics(spark, models_path, panel_path, out):
    scoring.export_scores(spark, models_path, panel_path, out)
    model_metrics = scoring.evaluate_saved_models(
        spark, models_path, panel_path, threshold=0.3
    )
    assert_same_rows(
        scoring.evaluate_export(spark, out, threshold=0.3).collect(),
        model_metrics.filter("model_name = 'final'").drop("model_name").collect(),
    )


def test_forecast_starts_from_given_week(spark, data, models_path, panel_path, out):
    forecast = scoring.export_forecast(
        spark, models_path, panel_path, out, 0.5, week=683
    )
    header, lines = read_csv_lines(out)
    assert header == "household_key,predictions,last_observed"
    assert len(lines) == data.table("household_weeks").filter("week_of = 683").count()
    assert collect_sorted_rows(forecast.select("forecast_week").distinct()) == [(690,)]


@pytest.mark.parametrize("standard_terms", [True, False])
@pytest.mark.parametrize(
    "text", ["", "egg_week0 ~ egg_week1 +", "egg_week0 ~ coupon_count"]
)
def test_training_fails_on_invalid_formula(
    spark, panel_path, tmp_path, text, standard_terms
):
    (tmp_path / "formula.txt").write_text(text)
    paths = f"{tmp_path}/formula.txt", panel_path, f"{tmp_path}/model"
    with pytest.raises(FormulaError):
        training.train_model(spark, *paths, standard_terms=standard_terms)
    assert not (tmp_path / "model").exists()


def test_training_without_complete_rows_saves_no_model(spark, data, tmp_path):
    (tmp_path / "formula.txt").write_text("egg_week0 ~ line_count")
    paths = f"{tmp_path}/formula.txt", f"{tmp_path}/panel", f"{tmp_path}/model"
    write_parquet(data.table("household_weeks").filter("line_count IS NULL"), paths[1])
    with pytest.raises(ValueError, match="has 0 rows"):
        training.train_model(spark, *paths)
    assert not (tmp_path / "model").exists()


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_factor_terms_are_inferred_from_column_types(spark, tmp_path, write):
    (tmp_path / "formula.txt").write_text("bought ~ store + visits")
    paths = f"{tmp_path}/formula.txt", f"{tmp_path}/panel", f"{tmp_path}/model"
    columns = (
        "int(id % 3 = 0) AS bought",
        "if(id % 2 = 0, '1', '5+') AS store",
        "id AS visits",
    )
    write(spark.range(60).selectExpr(*columns), paths[1])
    training.train_model(spark, *paths)
    model = load_model(spark, paths[2])
    assert (list(model.weights), sorted(model.level_weights["store"])) == (
        ["visits"],
        ["1", "5+"],
    )


def test_reloaded_model_with_factors_produces_same_scores(spark, data, out):
    panel = data.table("household_weeks")
    formula = Formula.from_text("egg_week0 ~ line_count + factor(household_size_desc)")
    fit = training.fit_and_save(panel, formula, out)
    assert load_model(spark, out) == fit.model
    assert collect_sorted_rows(
        score(panel, load_model(spark, out))
    ) == collect_sorted_rows(score(panel, fit.model))


def test_train_all_skips_invalid_formulas(spark, data, panel_path, out):
    training.train_all(spark, data.table_path("model_formulas"), panel_path, out)
    assert sorted(load_models(spark, out)) == ["final", "overlap"]


def test_model_selection_writes_formula_and_model(spark, data, panel_path, out):
    training.select_model(spark, panel_path, out, "demographic")
    expected = ModelStudy(data.table("household_weeks")).demographic_selection.fit
    assert (
        Formula.from_text(read_formula_text(spark, f"{out}/formula"))
        == expected.formula
    )
    assert load_model(spark, f"{out}/model").weights == pytest.approx(
        expected.model.weights
    )


def test_holdout_job_writes_splits_scores_and_forecasts(spark, panel_path, out):
    metrics = {
        row.side: row
        for row in training.evaluate_holdout(spark, panel_path, out).collect()
    }
    assert len(read_csv_lines(f"{out}/test_scores.csv")[1]) == metrics["test"].n_rows
    for split_name in ("train", "test"):
        split_df = read_table(spark, f"{out}/{split_name}")
        assert split_df.count() == metrics[split_name].n_rows
        _, forecasts = read_csv_lines(f"{out}/{split_name}_forecast.csv")
        assert len(forecasts) == split_df.filter("week_of = 704").count()


def test_profile_job_writes_expected_tables(spark, data, log_path, out):
    profiling.profile_log(spark, log_path, out)
    query_by_table = {
        "daily_baskets": "daily_baskets",
        "product_ranks": "product_log_rank",
        "department_shares": "department_share",
    }
    for table, query in query_by_table.items():
        assert_same_rows(
            read_table(spark, f"{out}/{table}").collect(), data.result(query).rows
        )


def test_stage_directory_changes_only_with_inputs_or_settings(spark, tmp_path):
    def get_stage_dir(*settings):
        return StageRunner(
            spark, f"{tmp_path}/work", [f"{tmp_path}/log"], *settings
        ).folder

    spark.range(3).write.parquet(f"{tmp_path}/log")
    initial_dir = get_stage_dir(0.7)
    assert get_stage_dir(0.7) == initial_dir != get_stage_dir(0.8)
    spark.range(3).write.mode("append").parquet(f"{tmp_path}/log")
    assert get_stage_dir(0.7) != initial_dir


def test_interrupted_forecast_reuses_completed_stages(
    spark, data, log_path, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(forecasting, "fit_and_save", stop)
        forecasting.forecast_from_log(spark, log_path, out)
    mtimes_before = get_file_mtimes(f"{out}_stages")
    assert {path.parent.name for path in mtimes_before} == {
        "panel",
        "split",
        "train",
        "test",
    }

    forecast = forecasting.forecast_from_log(spark, log_path, out)
    assert mtimes_before.items() < get_file_mtimes(f"{out}_stages").items()
    assert read_csv_lines(out)[0] == "household_key,side,probability"
    assert_same_rows(forecast.collect(), data.result("log_to_forecast").rows)


def test_weekly_cycle_keeps_published_forecast_until_quality_check_passes(
    spark, data, log_path, out
):
    feed = data.table("purchase_feed")
    write_parquet(feed.filter(F.col("feed_offset") < 900), f"{out}-feed1")
    write_parquet(feed.filter(F.col("feed_offset") >= 900), f"{out}-feed2")
    first_forecast = collect_sorted_rows(
        weekly.run_weekly_cycle(spark, log_path, f"{out}-feed1", out)
    )

    with pytest.raises(weekly.ModelQualityError, match="Brier"):
        weekly.run_weekly_cycle(spark, log_path, f"{out}-feed2", out, max_brier=0.001)
    assert (
        collect_sorted_rows(weekly.open_published_table(spark, out).read())
        == first_forecast
    )

    mtimes_before = get_file_mtimes(out)
    second_forecast = weekly.run_weekly_cycle(
        spark, log_path, f"{out}-feed2", out, max_brier=0.5
    )
    assert mtimes_before.items() < get_file_mtimes(out).items()
    assert_same_rows(
        second_forecast.collect(), data.result("weekly_retrain_and_publish").rows
    )

    mtimes_before = get_file_mtimes(out)
    weekly.run_weekly_cycle(spark, log_path, f"{out}-feed1", out)
    assert get_file_mtimes(out) == mtimes_before


@pytest.mark.parametrize("max_pending", [1, 16], ids=["compacted", "pending"])
def test_next_weekly_cycle_picks_up_appended_source_rows(
    spark, data, out, monkeypatch, max_pending
):
    monkeypatch.setattr(weekly, "Store", partial(weekly.Store, max_pending=max_pending))
    lines = data.table("purchase_lines")
    feed = data.table("purchase_feed")
    for parity in (0, 1):
        lines.filter(F.col("line_id") % 2 == parity).write.mode("append").parquet(
            f"{out}-log"
        )
        write_parquet(feed.filter(F.pmod("feed_offset", 2) == parity), f"{out}-feed")
        forecast = weekly.run_weekly_cycle(spark, f"{out}-log", f"{out}-feed", out)
    assert_same_rows(forecast.collect(), data.result("weekly_retrain_and_publish").rows)
