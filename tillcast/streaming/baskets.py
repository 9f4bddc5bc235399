"""Streaming aggregates that count distinct baskets across micro-batches.

Structured Streaming does not support distinct counts. Instead, the first occurrence of each basket
is emitted as a separate row and aggregated together with the lines. The cost of a micro-batch
therefore depends only on its size, and stored data is never rescanned.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillcast.functions.predicates import all_not_null
from tillcast.operators.calendar import FIXED_WEEKS
from tillcast.operators.features import DISCOUNT_COL, SPEND_COL, first_non_null
from tillcast.schema import (
    ACTIVITY,
    BASKET_AVERAGES,
    DEMOGRAPHICS,
    HOUSEHOLD,
    LINE,
    schema_for_columns,
)
from tillcast.sources.keyed_table import KeyedTable
from tillcast.streaming.running import start_upsert_query

BASKET_KIND = "sighting"


def deduplicate_baskets(
    lines_df: DataFrame, key: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit a (``key``, ``sighting``) row the first time a basket matches each of ``conditions``."""
    flag_cols = (condition.alias(kind) for kind, condition in conditions.items())
    flagged_df = lines_df.filter(all_not_null("basket_id")).select(
        key, "basket_id", *flag_cols
    )
    matched_kinds = F.array(*(F.when(F.col(kind), kind) for kind in conditions))
    return (
        flagged_df.mapInArrow(_deduplicate_per_batch, flagged_df.schema)
        .select(key, "basket_id", F.explode(matched_kinds).alias(BASKET_KIND))
        .filter(all_not_null(BASKET_KIND))
        .dropDuplicates()
        .drop("basket_id")
    )


def _deduplicate_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to avoid skew from very large baskets.

    Streaming ``dropDuplicates`` has no map-side step of its own.
    """
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from groups.aggregate([]).to_batches()


def _preaggregate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct rows with ``n`` = 1, then the partition's daily line counts.

    The counts are tagged with a unique task key so that deduplication keeps each exactly once.
    """
    context = TaskContext.get()
    line_counts = Counter()
    for batch in batches:
        days, counts = batch["day_no"].value_counts().flatten()
        line_counts.update(dict(zip(days.to_pylist(), counts.to_pylist())))
        for deduped in _deduplicate_per_batch([batch]):
            deduped = deduped.append_column("task", pa.nulls(len(deduped), pa.string()))
            deduped = deduped.append_column("n", pa.repeat(1, len(deduped)))
            yield deduped
    if line_counts:
        task_key = f"{context.getLocalProperty('streaming.sql.batchId')}-{context.partitionId()}"
        common_fields = {"is_target": False, "task": task_key}
        count_rows = [
            {"day_no": day, "n": n, **common_fields} for day, n in line_counts.items()
        ]
        yield pa.RecordBatch.from_pylist(count_rows, deduped.schema)


@dataclass(frozen=True)
class DailyBaskets:
    """Maintains daily basket, egg basket and line counts in a table under ``path``."""

    input_schema: ClassVar[StructType] = schema_for_columns(
        "basket_id", "day_no", "commodity_desc"
    )

    spark: SparkSession
    path: str

    @cached_property
    def table(self) -> KeyedTable:
        """The result table."""
        ddl = "day_no int, baskets bigint, egg_baskets bigint, n_lines bigint"
        return KeyedTable(
            self.spark, f"{self.path}/days", ["day_no"], StructType.fromDDL(ddl)
        )

    def start(
        self, lines_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of transaction lines, scanning each micro-batch once."""
        is_target = FIXED_WEEKS.is_target().alias("is_target")
        dated_df = lines_df.filter(all_not_null("day_no")).select(
            "day_no", "basket_id", is_target
        )
        preagg_df = dated_df.mapInArrow(
            _preaggregate_partition, f"{dated_df.schema.toDDL()}, task string, n bigint"
        )
        in_basket = all_not_null("basket_id")
        conditions = {
            "baskets": in_basket,
            "egg_baskets": in_basket & F.col("is_target"),
            "n_lines": all_not_null("task"),
        }
        matched_kinds = F.array(
            *(F.when(condition, kind) for kind, condition in conditions.items())
        )
        totals = (
            F.sum(F.when(F.col(BASKET_KIND) == k, F.col("n")).otherwise(0))
            for k in conditions
        )
        daily_df = (
            preagg_df.select(
                "day_no",
                "basket_id",
                "task",
                "n",
                F.explode(matched_kinds).alias(BASKET_KIND),
            )
            .filter(all_not_null(BASKET_KIND))
            .dropDuplicates()
            .groupBy("day_no")
            .agg(*totals)
            .toDF("day_no", *conditions)
        )
        return [
            start_upsert_query(
                daily_df, self.table.upsert, f"{self.path}/progress", interval
            )
        ]

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self.table.read()


@dataclass(frozen=True)
class HouseholdFeatures:
    """Maintains each household's activity, basket averages and demographics under ``path``."""

    input_schema: ClassVar[StructType] = schema_for_columns(
        LINE,
        HOUSEHOLD,
        "basket_id",
        "commodity_desc",
        SPEND_COL,
        DISCOUNT_COL,
        *DEMOGRAPHICS,
    )

    spark: SparkSession
    path: str

    @cached_property
    def table(self) -> KeyedTable:
        """The result table."""
        schema = schema_for_columns(
            HOUSEHOLD, ACTIVITY, *BASKET_AVERAGES, *DEMOGRAPHICS
        )
        return KeyedTable(self.spark, f"{self.path}/households", [HOUSEHOLD], schema)

    def start(
        self, lines_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of transaction lines, computing averages as sum / distinct baskets."""
        household_lines_df = lines_df.filter(all_not_null(HOUSEHOLD))
        in_basket = all_not_null("basket_id")
        is_non_target = ~FIXED_WEEKS.is_target()
        amounts_df = household_lines_df.select(
            HOUSEHOLD,
            "basket_id",
            LINE,
            *DEMOGRAPHICS,
            F.when(in_basket, F.col(DISCOUNT_COL)).alias(DISCOUNT_COL),
            F.when(in_basket & is_non_target, F.col(SPEND_COL)).alias(SPEND_COL),
        )
        baskets_df = deduplicate_baskets(
            household_lines_df,
            HOUSEHOLD,
            {DISCOUNT_COL: F.lit(True), SPEND_COL: is_non_target},
        )

        def avg_per_basket(column: str) -> Column:
            return F.try_divide(
                F.zeroifnull(F.sum(column)), F.count_if(F.col(BASKET_KIND) == column)
            )

        features_df = (
            amounts_df.unionByName(baskets_df, allowMissingColumns=True)
            .groupBy(HOUSEHOLD)
            .agg(
                FIXED_WEEKS.line_count().alias(ACTIVITY),
                avg_per_basket(DISCOUNT_COL).alias("avg_basket_discount"),
                avg_per_basket(SPEND_COL).alias("avg_basket_spend"),
                *map(first_non_null, DEMOGRAPHICS),
            )
        )
        return [
            start_upsert_query(
                features_df, self.table.upsert, f"{self.path}/progress", interval
            )
        ]

    def read(self) -> DataFrame:
        """Return the current household features."""
        return self.table.read()
