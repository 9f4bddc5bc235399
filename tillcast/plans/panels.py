"""Jobs that build or split a panel and write it as CSV. A rerun overwrites the output."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.frames import require_columns, union_all
from tillcast.operators.calendar import FIXED_WEEKS, SLIDING_WEEKS, PanelSpec
from tillcast.operators.panel import (
    enriched_panel,
    filter_log_as_of,
    lag_panel,
    point_in_time_panel,
)
from tillcast.operators.split import DEFAULT_FRACTION, DEFAULT_SEED, TEST, TRAIN, Split
from tillcast.schema import HOUSEHOLD
from tillcast.session import run_concurrently, materialize, use_small_partitions
from tillcast.sources.exports import (
    accepted,
    ingest_lines,
    is_rejected,
    read_export_lines,
)
from tillcast.sources.tables import is_csv, read_csv, read_table, write_csv

_log = logging.getLogger(__name__)


def build_panel(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    spec: PanelSpec = SLIDING_WEEKS,
    as_of_day: int | None = None,
    count_baskets: bool = False,
) -> DataFrame:
    """Write the household-by-week panel of lagged purchases for a till log.

    If ``as_of_day`` is given, the panel is built from the log as of the end of that day.
    """
    lines = _read_log(spark, log_path, spec, as_of_day)
    return _write_panel(lag_panel(lines, spec, count_baskets), output_path)


def build_enriched_panel(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    spec: PanelSpec = SLIDING_WEEKS,
    as_of_day: int | None = None,
) -> DataFrame:
    """Write the lag panel with demographics and basket averages for a till log."""
    lines = _read_log(spark, log_path, spec, as_of_day)
    return _write_panel(enriched_panel(lines, spec), output_path)


def build_point_in_time_panel(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    spec: PanelSpec = FIXED_WEEKS,
    as_of_day: int | None = None,
) -> DataFrame:
    """Write the lag panel with activity and basket averages from earlier days only."""
    lines = _read_log(spark, log_path, spec, as_of_day)
    return _write_panel(point_in_time_panel(lines, spec), output_path)


def build_panel_from_exports(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    spec: PanelSpec = SLIDING_WEEKS,
    line_end: str | None = None,
) -> DataFrame:
    """Write the lag panel for the valid lines of raw CSV exports and log the rejected line count.

    A file with an invalid header fails the job.
    """
    ingested = ingest_lines(read_export_lines(spark.read, raw_path, line_end))
    materialized = materialize(ingested.select(*spec.log_columns, "status"))
    if n_rejected := materialized.filter(is_rejected()).count():
        _log.warning(
            "%d malformed lines of %s are left out of the panel", n_rejected, raw_path
        )
    return _write_panel(lag_panel(accepted(materialized), spec), output_path)


def split_panel(
    spark: SparkSession,
    panel_path: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split a panel by household into the sibling paths ``<stem>_train`` and ``<stem>_test``.

    Returns the written rows with their ``side`` and the number of ``train_households``.
    """
    if is_csv(spark, panel_path):
        # Pass non-key numeric columns through as strings to avoid the cost of parsing them.
        panel = materialize(read_csv(spark, panel_path, only_typed=[HOUSEHOLD]))
    else:
        panel = spark.read.parquet(panel_path)
    require_columns(panel, [HOUSEHOLD])
    split = Split.draw(panel, fraction, seed)
    stem = panel_path.rstrip("/").removesuffix(".csv").removesuffix(".parquet")
    suffix = "" if stem == panel_path.rstrip("/") else ".csv"

    def write_split(df: DataFrame, split_name: str) -> DataFrame:
        write_csv(df, f"{stem}_{split_name}{suffix}")
        return read_csv(spark, f"{stem}_{split_name}{suffix}")

    written = write_splits(panel, split, write_split)
    return written.withColumn("train_households", F.lit(split.n_train).cast("bigint"))


def write_splits(
    panel: DataFrame, split: Split, write_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Write the train and test sets concurrently and return the written rows with ``side``."""
    train, test = run_concurrently(
        panel.sparkSession,
        lambda: write_fn(split.train(panel), TRAIN),
        lambda: write_fn(split.test(panel), TEST),
    )
    return union_splits(train, test)


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets with a ``side`` column. Filtering on it scans only one set."""
    splits = {TRAIN: train, TEST: test}
    return union_all(
        df.withColumn("side", F.lit(split_name)) for split_name, df in splits.items()
    )


def _read_log(
    spark: SparkSession, path: str, spec: PanelSpec, as_of_day: int | None
) -> DataFrame:
    lines = read_table(spark, path, spec.log_columns)
    return lines if as_of_day is None else filter_log_as_of(lines, as_of_day, spec)


def _write_panel(panel: DataFrame, path: str) -> DataFrame:
    with use_small_partitions(panel.sparkSession):
        return write_csv(panel, path)
