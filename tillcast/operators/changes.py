"""Deduplication and change detection for keyed, versioned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Tied rows must be exact duplicates.

    Spark also applies the rank filter before the shuffle, so each task emits one row per key
    regardless of how often the key repeats.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
    ranked_df = df.withColumn("_rank", F.row_number().over(latest_first_window))
    return ranked_df.filter("_rank = 1").drop("_rank")


def filter_newer_rows(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return incoming rows with a new key or a later version by ``order_cols`` than any stored."""
    versions_df = stored_df.select(
        *keys, F.struct(*order_cols).alias("_version")
    ).alias("stored")
    key_conditions = [
        F.col(f"incoming.{key}") == F.col(f"stored.{key}") for key in keys
    ]
    is_stale = F.col("_version") >= F.struct(*order_cols)
    return incoming_df.alias("incoming").join(
        versions_df, [*key_conditions, is_stale], "left_anti"
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that were ``inserted``, ``updated`` or ``deleted``, with their new values."""
    value_cols = [name for name in new_df.columns if name not in keys]
    before_df = old_df.select(*keys, F.struct(*value_cols).alias("_before"))
    after_df = new_df.select(*keys, F.struct(*value_cols).alias("_after"))
    change_type = (
        F.when(F.col("_before").isNull(), INSERTED)
        .when(F.col("_after").isNull(), DELETED)
        .otherwise(UPDATED)
    )
    return (
        before_df.join(after_df, list(keys), "full")
        .filter(~F.col("_before").eqNullSafe(F.col("_after")))
        .select(*keys, change_type.alias("change"), "_after.*")
    )
