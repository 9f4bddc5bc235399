"""Global row numbers and running totals without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded
from tillcast.functions.literals import nested_literal
from tillcast.session import checkpoint

_MAX_PARTITIONS = 1_000_000


def with_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset using the
    partition row counts. The checkpoint keeps the sampled range bounds fixed between the two steps.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = sorted_df.groupBy("_partition").agg(
        F.min("_position"), F.count("*")
    )
    offsets, next_row_number = [], 1
    for partition_id, min_position, n_rows in sorted(
        collect_bounded(partition_stats_df, _MAX_PARTITIONS, "partitions")
    ):
        offsets += [0] * (partition_id - len(offsets)) + [
            next_row_number - min_position
        ]
        next_row_number += n_rows
    row_number = (
        F.col("_position")
        + nested_literal(offsets, "array<bigint>")[F.col("_partition")]
    )
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def with_running_totals(
    df: DataFrame, group_col: str, order_by: Column, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_before``, the sum over a group's preceding rows, and ``<measure>_total``.

    ``order_by`` must have no ties within a group. Groups are range-partitioned so that they can be
    any size; each partition's running total is then offset by the preceding partitions' totals.
    """
    partition_keys = [group_col, "_partition"]
    partitioned_df = checkpoint(
        df.repartitionByRange(group_col, order_by).withColumn(
            "_partition", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_col)
    offset_window = group_window.orderBy("_partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(offset_window).alias(f"{name}_before")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_totals = {
        f"{name}_before": F.zeroifnull(f"{name}_before")
        + F.zeroifnull(F.sum(name).over(local_window))
        for name in measures
    }
    return (
        partitioned_df.join(offsets_df, partition_keys)
        .withColumns(running_totals)
        .drop("_partition")
    )
