"""End-to-end CLI tests, from a point-of-sale CSV file to an evaluated forecast."""

import re
import shlex
from functools import partial
from pathlib import Path

import pandas as pd
import pytest

from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    assert_same_rows,
    read_csv_lines,
    collect_sorted_rows,
)
from tillcast.cli import COMMANDS, build_parser, main
from tillcast.session import run_concurrently
from tillcast.sources.tables import read_table


def expand_cli_args(command, tmp_dir, data):
    """Split a command into arguments, expanding ``~`` to ``tmp_dir`` and ``@`` to the data path."""
    return shlex.split(
        command.translate(str.maketrans({"~": str(tmp_dir), "@": data.path}))
    )


@pytest.fixture
def tillcast(spark, data, tmp_path, capsys):
    """Return a CLI runner that checks the exit status and returns stdout (stderr on failure)."""

    def run(command, status=0):
        assert main(expand_cli_args(command, tmp_path, data)) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([command, "--help"])
    assert "--master" in capsys.readouterr().out


@pytest.mark.parametrize("data", ["small"], indirect=True)
def test_individual_commands_match_end_to_end_pipeline(tillcast, spark, data, tmp_path):
    log = data.sql(
        "SELECT * EXCLUDE (line_id) FROM purchase_lines ORDER BY line_id"
    ).df()
    log = (
        log.rename(columns=str.upper)
        .rename(columns={"DAY_NO": "DAY"})
        .assign(STORE_ID=1)
    )
    log[sorted(log.columns)].to_csv(tmp_path / "log.csv", index=False, na_rep="NA")
    lags = " + ".join(f"eggPurchase_week{lag}" for lag in (1, 2, 3))
    (tmp_path / "formula.txt").write_text(f"eggPurchase_week0 ~ {lags} + numBaskets\n")

    assert "shared_basket" in tillcast("audit ~/log.csv")
    tillcast("panel ~/log.csv ~/panel.csv --with features")
    tillcast("split ~/panel.csv")
    assert "line_count" in tillcast("train ~/formula.txt ~/panel_train.csv ~/model")
    tillcast("score ~/model ~/panel_test.csv ~/scores.csv")
    assert "brier" in tillcast("evaluate ~/scores.csv")
    tillcast("score-next ~/model ~/panel.csv ~/next.csv")
    tillcast("forecast ~/log.csv ~/whole.csv")

    expected = [
        (key, probability)
        for key, _, probability in data.result("log_to_forecast").rows
    ]
    for name, column in {"next": "predictions", "whole": "probability"}.items():
        output_df = read_table(spark, f"{tmp_path}/{name}.csv", numeric=[column])
        assert_same_rows(
            collect_sorted_rows(output_df, "household_key", column), expected
        )


def test_forecast_supports_custom_commodity_lags_and_trip_counts(tillcast, tmp_path):
    (tmp_path / "formula.txt").write_text(
        "milk_week0 ~ milk_week1 + milk_week5 + basket_count"
    )
    panel_options = "--target MILK --lags 5 --period-days 10"
    tillcast(f"panel @/purchase_lines.parquet ~/panel --with trips {panel_options}")
    tillcast("train ~/formula.txt ~/panel ~/model --model-name milk")
    tillcast(f"score-next ~/model ~/panel ~/next --model-name milk {panel_options}")
    forecast = pd.concat(map(pd.read_csv, (tmp_path / "next").glob("*.csv")))
    assert forecast.household_key.is_unique
    assert (
        forecast.predictions.between(0, 1).all() and forecast.predictions.nunique() > 10
    )


def test_panel_from_raw_matches_panel_from_ingested_exports(
    tillcast, folder_named, tmp_path
):
    archive = folder_named("small").sql("FROM purchase_csv ORDER BY line_no").df()
    (tmp_path / "raw").mkdir()
    for file_id, lines in archive.groupby("file_id"):
        (tmp_path / "raw" / f"{file_id}.csv").write_text(
            "\n".join(lines.line_text.fillna(""))
        )
    assert "n_rejected" in tillcast("ingest ~/raw ~/lines")
    assert "egg_lines" in tillcast("stream ingest ~/raw ~/streamed")
    tillcast("panel-from-raw ~/raw ~/direct")
    tillcast("panel ~/lines ~/indirect")
    assert read_csv_lines(tmp_path / "direct") == read_csv_lines(tmp_path / "indirect")


def test_stream_processes_landing_directory(tillcast, data, tmp_path):
    data.table("household_weeks").write.parquet(f"{tmp_path}/landing")
    assert "brier" in tillcast(
        "stream scoring ~/landing ~/store --model @/saved_models.parquet"
    )


def test_remaining_commands_dispatch_to_their_jobs(spark, data, tmp_path):
    expected_column_by_command = {
        "study @/household_weeks.parquet ~": "section",
        "weekly @/purchase_lines.parquet @/purchase_feed.parquet ~": "forecast_week",
        "profile @/purchase_lines.parquet ~": "busiest_day",
        "panel @/purchase_lines.parquet ~ --with past-features": "avg_basket_spend",
        "train-all @/model_formulas.parquet @/household_weeks.parquet ~": "n_params",
        "select @/household_weeks.parquet ~ --seed 3": "step_no",
        "evaluate @/household_weeks.parquet --model @/saved_models.parquet": "model_name",
        "holdout @/household_weeks.parquet ~ --fraction 0.5": "n_households",
        "select-forecast @/household_weeks.parquet ~": "probability",
        "select-forecast @/purchase_lines.parquet ~ --from-log": "formula",
    }

    def assert_has_column(command, column):
        args = build_parser().parse_args(
            expand_cli_args(command, tmp_path / column, data)
        )
        assert column in COMMANDS[args.command].handler(spark, args).columns, command

    run_concurrently(
        spark,
        *(
            partial(assert_has_column, *pair)
            for pair in expected_column_by_command.items()
        ),
    )


def test_audit_passes_built_panel_and_flags_supplied_panel(tillcast):
    tillcast("panel @/purchase_lines.parquet ~/panel --fixed --last-day 650")
    assert "lag_mismatch" in tillcast("audit @/household_weeks.parquet")
    assert not re.search(r"\d", tillcast("audit ~/panel"))


def test_every_named_query_is_documented():
    docs_text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in docs_text] == []


def test_named_query_writes_output(tillcast, spark, data, tmp_path):
    tillcast("query class_balance @ --output ~/balance")
    output_df = spark.read.parquet(f"{tmp_path}/balance")
    assert_same_rows(
        output_df.collect(), data.sql(REFERENCE_SQL["class_balance"]).fetchall()
    )


def test_invalid_input_reports_error_and_writes_no_output(tillcast, tmp_path):
    score_command = (
        "score @/saved_models.parquet @/household_weeks.parquet ~/out --model-name typo"
    )
    assert "no model 'typo'" in tillcast(score_command, status=1)
    assert "missing columns" in tillcast(
        "panel @/household_weeks.parquet ~/out", status=1
    )
    assert "does not exist" in tillcast("profile ~/nowhere ~/out", status=1)
    assert not (tmp_path / "out").exists()
