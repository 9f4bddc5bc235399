"""Weekly pipeline that merges the change feed, retrains the model and publishes a forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.operators.calendar import FIXED_WEEKS
from tillcast.operators.scoring import forecast_next_period, score
from tillcast.operators.split import DEFAULT_FRACTION, DEFAULT_SEED, TEST
from tillcast.plans.forecasting import train_in_stages
from tillcast.plans.stages import StageRunner
from tillcast.plans.stored_log import Store, StoredLog
from tillcast.plans.stored_panel import PurchaseCounts
from tillcast.plans.training import compute_split_metrics
from tillcast.schema import HOUSEHOLD
from tillcast.sources import filesystem
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.tables import read_table, write_parquet


class ModelQualityError(RuntimeError):
    """Raised when a retrained model fails the quality check required for publishing."""


def open_published_table(spark: SparkSession, store_path: str) -> KeyedTable:
    """Open the forecast table published by the last completed cycle."""
    ddl = f"{HOUSEHOLD} bigint, side string, forecast_week int, probability double"
    return KeyedTable(
        spark, f"{store_path}/forecast", [HOUSEHOLD], StructType.fromDDL(ddl)
    )


def run_weekly_cycle(
    spark: SparkSession,
    log_path: str,
    feed_path: str,
    store_path: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    max_brier: float | None = None,
) -> DataFrame:
    """Merge a change feed into the log, refresh the panel, retrain, evaluate and publish.

    Each cycle uses the current files at ``log_path`` with the feeds of all cycles applied. The
    source files are never modified, and a restart skips completed stages. The forecast is replaced
    atomically as the last step, so readers see the previous one until then. It is not replaced if
    the test Brier score exceeds ``max_brier``. Each cycle's panel, model and metrics are retained
    under ``<store_path>/cycles``.
    """
    delivery_runner = StageRunner(spark, f"{store_path}/deliveries", [feed_path])
    delivery_runner.run(
        "messages", lambda path: write_parquet(read_table(spark, feed_path), path)
    )
    log = _get_merged_log(spark, log_path, store_path)

    runner = StageRunner(
        spark, f"{store_path}/cycles", [log.store.path], fraction, seed
    )
    panel_df, model = train_in_stages(
        runner, log.summary.panel, FIXED_WEEKS, fraction, seed
    )
    metrics_df = compute_split_metrics(score(panel_df, model))
    metrics_path = runner.run("metrics", lambda path: write_parquet(metrics_df, path))
    if max_brier is not None:
        _check_model_quality(spark.read.parquet(metrics_path), max_brier)

    forecast_table = open_published_table(spark, store_path)
    runner.run(
        "publish",
        lambda _path: forecast_table.replace(forecast_next_period(panel_df, model)),
    )
    return forecast_table.read()


def _get_merged_log(spark: SparkSession, log_path: str, store_path: str) -> StoredLog:
    """Return a stored copy of the source log with all feed deliveries merged in.

    A new copy is created whenever the source files change.
    """
    runner = StageRunner(spark, f"{store_path}/logs", [log_path])
    store = Store(spark, f"{runner.folder}/tables")
    log = StoredLog(store, PurchaseCounts(store, FIXED_WEEKS))
    log.load(read_table(spark, log_path))
    for name in filesystem.glob_names(spark, f"{store_path}/deliveries/*"):
        if filesystem.is_complete(
            spark, messages_path := f"{store_path}/deliveries/{name}/messages"
        ):
            runner.run(
                f"merged/{name}",
                lambda _, path=messages_path: log.merge(read_table(spark, path)),
            )
    return log


def _check_model_quality(metrics_df: DataFrame, max_brier: float) -> None:
    test_metrics = metrics_df.filter(metrics_df.side == TEST).first()
    if test_metrics is None:
        raise ModelQualityError("there are no test households to judge the model by")
    if test_metrics.brier_scored > max_brier:
        raise ModelQualityError(
            f"the test Brier score is {test_metrics.brier_scored:.4f}, above {max_brier}"
        )
