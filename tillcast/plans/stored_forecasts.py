"""Maintain each household's latest forecast, tolerating out-of-order and duplicate panel rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.models.logistic import LogisticModel
from tillcast.operators.changes import get_latest_per_key, filter_newer_rows
from tillcast.operators.panel import roll_forward
from tillcast.operators.scoring import score
from tillcast.schema import HOUSEHOLD
from tillcast.sources.keyed_table import KeyedTable


def open_forecast_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the latest forecast for each household."""
    ddl = f"{HOUSEHOLD} bigint, forecast_week int, source_row_id bigint, probability double"
    return KeyedTable(spark, path, [HOUSEHOLD], StructType.fromDDL(ddl))


def upsert_forecasts(
    forecast_table: KeyedTable, batch_df: DataFrame, model: LogisticModel | None
) -> None:
    """Upsert a forecast from each household's latest batch row, unless a newer one is stored."""
    order_cols = ("forecast_week", "source_row_id")
    scored = score(roll_forward(batch_df), model).withColumnRenamed(
        "row_id", "source_row_id"
    )
    latest = get_latest_per_key(
        scored.select(*forecast_table.schema.names), [HOUSEHOLD], *order_cols
    )
    forecast_table.upsert(
        filter_newer_rows(
            latest, forecast_table.read_all_versions(), [HOUSEHOLD], *order_cols
        )
    )
