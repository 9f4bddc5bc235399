"""Purchase propensity from transaction logs. Paths may be on any Spark-supported file system."""

import argparse
import logging
import re
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numeric import DEFAULT_THRESHOLD
from tillcast.functions.predicates import DEMOGRAPHIC, PLAIN
from tillcast.models.logistic import LogisticModel
from tillcast.operators.audit import audit_log, audit_panel
from tillcast.operators.calendar import FIXED_WEEKS, PanelSpec
from tillcast.operators.split import DEFAULT_FRACTION, DEFAULT_SEED
from tillcast.plans import (
    forecasting,
    ingest,
    panels,
    profiling,
    report,
    scoring,
    training,
    weekly,
)
from tillcast.queries.catalog import discover_queries
from tillcast.schema import WEEK
from tillcast.session import build_session
from tillcast.sources.exports import build_file_report, read_export_lines
from tillcast.sources.model_store import DEFAULT_MODEL, load_models
from tillcast.sources.tables import read_materialized_table, read_table, write_parquet
from tillcast.streaming import running
from tillcast.streaming.baskets import DailyBaskets, HouseholdFeatures
from tillcast.streaming.feeds import LivePanel, WeeklyFlags
from tillcast.streaming.ingest import ExportIngestion
from tillcast.streaming.scoring import LiveForecast, ScoringMonitor

Argument = tuple[str, dict]
Handler = Callable[[SparkSession, Namespace], DataFrame]


class Command(NamedTuple):
    """A CLI subcommand. The handler's docstring is used as its help text."""

    handler: Handler
    arguments: Sequence[Argument]


COMMANDS: dict[str, Command] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print the first rows of its result and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        result_df = COMMANDS[args.command].handler(build_session(args.master), args)
    except (ValueError, AnalysisException, weekly.ModelQualityError) as error:
        print(f"tillcast {args.command}: {error}", file=sys.stderr)
        return 1
    if args.show:
        result_df.show(args.show, truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(prog="tillcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, options in (*arguments, *_COMMON_ARGS):
            subparser.add_argument(flag, **options)
    return parser


def _register_command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = Command(handler, arguments)
        return handler

    return register


def _arg(name: str, help_text: str, **options) -> Argument:
    if "default" in options:
        help_text += " (default: %(default)s)"
        options.setdefault("type", type(options["default"]))
    return name, {"help": help_text, **options}


_COMMON_ARGS = (
    _arg("--master", "the Spark master, if spark-submit names none"),
    _arg("--show", "how many rows of the result to print", default=20),
)
_LOG_ARG = _arg("log", "the till log, as CSV or Parquet")
_PANEL_ARG = _arg("panel", "the panel, as CSV or Parquet")
_MODEL_ARG = _arg("model", "the folder of the saved model")
_OUTPUT_ARG = _arg("output", "the folder to write; an earlier output there is replaced")
_MODEL_NAME_ARG = _arg(
    "--model-name", "the model's name in its folder", default=DEFAULT_MODEL
)
_THRESHOLD_ARG = _arg(
    "--threshold", "export classes, 1 from this probability up", type=float
)
_SPLIT_ARGS = (
    _arg("--fraction", "the share of households to train on", default=DEFAULT_FRACTION),
    _arg("--seed", "the seed of the draw", default=DEFAULT_SEED),
)
_SKIP_REFUSED_ARG = _arg(
    "--skip-refused",
    "report exports with an unusable header and go on",
    action="store_true",
)
_FLAG_ARGS = (
    _arg("--target", "the commodity to track", default=FIXED_WEEKS.target),
    _arg(
        "--flag-prefix", "how flag columns begin; by default like egg_week or milk_week"
    ),
    _arg("--period-days", "the length of a period", default=FIXED_WEEKS.period_days),
    _arg("--lags", "how many earlier periods a row holds", default=FIXED_WEEKS.lags),
)
_PANEL_SPEC_ARGS = (
    *_FLAG_ARGS,
    _arg(
        "--fixed", "keep windows in place when a day has no sales", action="store_true"
    ),
)


@_register_command(
    "ingest",
    _arg("raw", "a raw CSV export or a folder of them"),
    _OUTPUT_ARG,
    _SKIP_REFUSED_ARG,
)
def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse raw exports into a typed table, quarantine malformed lines and report on each file."""
    ingested_df = ingest.ingest_exports(
        spark, args.raw, args.output, skip_refused=args.skip_refused
    )
    return build_file_report(ingested_df).orderBy(
        F.desc("refused"), F.desc("n_rejected")
    )


@_register_command("profile", _LOG_ARG, _OUTPUT_ARG)
def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a log's summary statistics, baskets per day, product ranks and department shares."""
    return profiling.profile_log(spark, args.log, args.output)


@_register_command("audit", _arg("table", "a log or a panel"))
def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the data quality issues in a log or panel that would silently distort a model."""
    df = read_materialized_table(spark, args.table)
    if WEEK not in df.columns:
        return audit_log(df)
    return audit_panel(df).groupBy("problem").count()


@_register_command(
    "panel",
    _LOG_ARG,
    _OUTPUT_ARG,
    _arg(
        "--with",
        "further columns",
        dest="extra",
        choices=["trips", "features", "past-features"],
    ),
    _arg("--last-day", "ignore the lines after this day", type=int),
    *_PANEL_SPEC_ARGS,
)
def _build_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the household-by-week panel of lagged purchases from a log."""
    job_args = (spark, args.log, args.output)
    spec = _spec(args)
    if args.extra == "features":
        return panels.build_enriched_panel(*job_args, spec, args.last_day)
    if args.extra == "past-features":
        return panels.build_point_in_time_panel(
            *job_args, replace(spec, sliding=False), args.last_day
        )
    return panels.build_panel(
        *job_args, spec, args.last_day, count_baskets=args.extra == "trips"
    )


@_register_command(
    "panel-from-raw",
    _arg("raw", "a raw CSV export or a folder of them"),
    _OUTPUT_ARG,
    *_PANEL_SPEC_ARGS,
)
def _build_panel_from_raw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the panel from the well-formed lines of raw exports."""
    return panels.build_panel_from_exports(spark, args.raw, args.output, _spec(args))


@_register_command("split", _PANEL_ARG, *_SPLIT_ARGS)
def _split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a panel by household into <stem>_train and <stem>_test."""
    return panels.split_panel(spark, args.panel, args.fraction, args.seed)


@_register_command(
    "train",
    _arg("formula", "a text file with the formula"),
    _PANEL_ARG,
    _MODEL_ARG,
    _MODEL_NAME_ARG,
)
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a logistic regression model from a formula and save it."""
    return training.train_model(
        spark, args.formula, args.panel, args.model, args.model_name
    )


@_register_command(
    "train-all",
    _arg("formulas", "a table of model_name and formula_text"),
    _PANEL_ARG,
    _MODEL_ARG,
)
def _train_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save a model for every valid formula in a table."""
    return training.train_all(spark, args.formulas, args.panel, args.model)


@_register_command(
    "select",
    _PANEL_ARG,
    _OUTPUT_ARG,
    _arg(
        "--cohort",
        "the households to select for",
        choices=[PLAIN, DEMOGRAPHIC],
        default=PLAIN,
    ),
    *_SPLIT_ARGS,
)
def _select(spark: SparkSession, args: Namespace) -> DataFrame:
    """Select terms by stepwise AIC, and save the formula and its model."""
    job_args = (spark, args.panel, args.output)
    return training.select_model(*job_args, args.cohort, args.fraction, args.seed)


@_register_command(
    "score", _MODEL_ARG, _PANEL_ARG, _OUTPUT_ARG, _THRESHOLD_ARG, _MODEL_NAME_ARG
)
def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a saved model's prediction for every row of a panel."""
    _load_saved_model(spark, args)
    job_args = (spark, args.model, args.panel, args.output)
    return scoring.export_scores(*job_args, args.threshold, args.model_name)


@_register_command(
    "score-next",
    _MODEL_ARG,
    _PANEL_ARG,
    _OUTPUT_ARG,
    _THRESHOLD_ARG,
    _MODEL_NAME_ARG,
    _arg(
        "--week", "start from the week that ends on this day, not the newest", type=int
    ),
    *_FLAG_ARGS,
)
def _score_next(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a saved model's predictions for the week after a panel's latest week."""
    _load_saved_model(spark, args)
    job_args = (spark, args.model, args.panel, args.output)
    spec = _build_fixed_spec(args)
    return scoring.export_forecast(
        *job_args, args.threshold, args.model_name, args.week, spec
    )


@_register_command(
    "evaluate",
    _arg("table", "exported predictions, or a panel if --model is given"),
    _arg("--model", "the folder of the saved models"),
    _arg(
        "--threshold",
        "predict a purchase from this probability up",
        default=DEFAULT_THRESHOLD,
    ),
)
def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print the confusion matrix, accuracy and Brier score."""
    if args.model:
        return scoring.evaluate_saved_models(
            spark, args.model, args.table, args.threshold
        )
    return scoring.evaluate_export(spark, args.table, args.threshold)


@_register_command("holdout", _PANEL_ARG, _OUTPUT_ARG, *_SPLIT_ARGS)
def _run_holdout(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a panel, fit the final formula and evaluate it on the train and test sets."""
    return training.evaluate_holdout(
        spark, args.panel, args.output, args.fraction, args.seed
    )


@_register_command("study", _PANEL_ARG, _OUTPUT_ARG, *_SPLIT_ARGS)
def _run_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full model study on a panel with features, and write its report tables."""
    return report.write_model_report(
        spark, args.panel, args.output, args.fraction, args.seed
    )


@_register_command(
    "forecast",
    _LOG_ARG,
    _OUTPUT_ARG,
    _arg("--work", "the folder for stages"),
    *_SPLIT_ARGS,
    *_PANEL_SPEC_ARGS,
)
def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast next week's probabilities from a log using the final formula (resumable)."""
    job_args = (spark, args.log, args.output, args.work)
    return forecasting.forecast_from_log(
        *job_args, args.fraction, args.seed, _spec(args)
    )


@_register_command(
    "select-forecast",
    _arg("table", "a panel with features, or a log if --from-log is given"),
    _OUTPUT_ARG,
    _arg("--from-log", "build the panel first", action="store_true"),
    *_SPLIT_ARGS,
)
def _select_forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export next week's probabilities using a formula selected by stepwise AIC."""
    if args.from_log:
        job = forecasting.select_and_forecast_from_log
    else:
        job = forecasting.select_and_forecast
    return job(spark, args.table, args.output, args.fraction, args.seed)


@_register_command(
    "weekly",
    _LOG_ARG,
    _arg("feed", "this week's new, late and corrected lines"),
    _arg("store", "the folder that all cycles share"),
    _arg(
        "--max-brier",
        "publish only if the test Brier score is at most this",
        type=float,
    ),
    *_SPLIT_ARGS,
)
def _run_weekly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a feed, retrain, evaluate and publish (resumable)."""
    job_args = (spark, args.log, args.feed, args.store)
    return weekly.run_weekly_cycle(*job_args, args.fraction, args.seed, args.max_brier)


def _create_live_panel_job(spark: SparkSession, args: Namespace) -> LivePanel:
    job = LivePanel(spark, args.store)
    if args.log:
        if job.log.table.exists():
            raise ValueError(f"{args.store} already holds a log; resume without --log")
        job.log.load(read_table(spark, args.log))
    return job


_STREAMING_JOBS = {
    "ingest": lambda spark, args: ExportIngestion(spark, args.store, args.skip_refused),
    "panel": _create_live_panel_job,
    "daily-baskets": lambda spark, args: DailyBaskets(spark, args.store),
    "household-features": lambda spark, args: HouseholdFeatures(spark, args.store),
    "weekly-flags": lambda spark, args: WeeklyFlags(spark, args.store, args.week_end),
    "forecast": lambda spark, args: LiveForecast(
        spark, args.store, _load_saved_model(spark, args)
    ),
    "scoring": lambda spark, args: ScoringMonitor(
        spark, args.store, _load_saved_model(spark, args)
    ),
}


@_register_command(
    "stream",
    _arg("job", "the table to keep current", choices=list(_STREAMING_JOBS)),
    _arg(
        "landing", "the folder where files arrive: raw exports for ingest, else Parquet"
    ),
    _arg("store", "the folder for the result and the job's progress"),
    _arg(
        "--interval", "keep running and look for files this often, such as '1 minute'"
    ),
    _arg("--files-per-batch", "the size of a micro-batch", default=1000),
    _arg("--week-end", "any day on which a week ends", default=0),
    _arg("--model", "the folder of the saved model, for forecast and scoring"),
    _arg("--log", "the till log that a new panel job starts from"),
    _MODEL_NAME_ARG,
    _SKIP_REFUSED_ARG,
)
def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a table from the files in a landing directory (resumable)."""
    job = _STREAMING_JOBS[args.job](spark, args)
    reader = spark.readStream.option("maxFilesPerTrigger", args.files_per_batch)
    if isinstance(job, ExportIngestion):
        return running.run(job, read_export_lines(reader, args.landing), args.interval)
    return running.run(
        job, reader.schema(job.input_schema).parquet(args.landing), args.interval
    )


@_register_command(
    "query",
    _arg(
        "name", "one of: %(choices)s", choices=list(discover_queries()), metavar="name"
    ),
    _arg("data", "the folder of Parquet tables"),
    _arg("--output", "write the whole result here as Parquet"),
)
def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a directory of tables."""
    result_df = discover_queries()[args.name](spark, args.data)
    return write_parquet(result_df, args.output) if args.output else result_df


def _spec(args: Namespace) -> PanelSpec:
    return replace(_build_fixed_spec(args), sliding=not args.fixed)


def _build_fixed_spec(args: Namespace) -> PanelSpec:
    spec = PanelSpec(target=args.target, period_days=args.period_days, lags=args.lags)
    if args.target != FIXED_WEEKS.target:
        spec = replace(
            spec, flag_prefix=re.sub(r"\W+", "_", f"{args.target.lower()} week")
        )
    return replace(spec, flag_prefix=args.flag_prefix or spec.flag_prefix)


def _load_saved_model(spark: SparkSession, args: Namespace) -> LogisticModel:
    """Load the named model, raising if it is missing so a typo cannot produce an empty export."""
    if args.model is None:
        raise ValueError("this job needs --model")
    models = load_models(spark, args.model)
    if args.model_name not in models:
        raise ValueError(
            f"{args.model} holds {sorted(models)}, but no model {args.model_name!r}"
        )
    return models[args.model_name]
