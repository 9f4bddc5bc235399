"""Score streaming data with a saved model."""

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillcast.functions.predicates import all_not_null, to_indicator
from tillcast.models.logistic import LogisticModel
from tillcast.operators.calendar import FIXED_WEEKS
from tillcast.operators.evaluation import evaluate
from tillcast.operators.scoring import PROBABILITY_COL, score
from tillcast.schema import ACTIVITY, HOUSEHOLD, LABEL, LAGS, WEEK, schema_for_columns
from tillcast.sources.keyed_table import KeyedTable
from tillcast.streaming.running import start_append_query, start_upsert_query

_LAG_DAYS = len(LAGS) * FIXED_WEEKS.period_days


@dataclass(frozen=True)
class LiveForecast:
    """Maintains each household's purchase probability for the next week under ``path``.

    The stream provides only the lag and line count features; other ``model`` weights are ignored.
    """

    input_schema: ClassVar[StructType] = schema_for_columns(*FIXED_WEEKS.log_columns)

    spark: SparkSession
    path: str
    model: LogisticModel | None

    @cached_property
    def table(self) -> KeyedTable:
        """The result table."""
        lags_ddl = ", ".join(f"{lag} int" for lag in LAGS)
        ddl = f"{HOUSEHOLD} bigint, as_of_day int, {ACTIVITY} bigint, {lags_ddl}, {PROBABILITY_COL} double"
        return KeyedTable(
            self.spark, f"{self.path}/forecast", [HOUSEHOLD], StructType.fromDDL(ddl)
        )

    @cached_property
    def _activity(self) -> KeyedTable:
        """The activity table, with one row per household.

        An extra row covers lines without a loyalty card, which also count toward the latest day.
        """
        schema = StructType.fromDDL(
            f"has_card boolean, {HOUSEHOLD} bigint, {ACTIVITY} bigint, "
            "last_day int, egg_days array<int>"
        )
        return KeyedTable(
            self.spark, f"{self.path}/activity", ["has_card", HOUSEHOLD], schema
        )

    def start(
        self, lines_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of transaction lines.

        State per household is a fixed-size ring buffer. Each day in the lag window maps to a
        distinct slot (day modulo window length), so only the latest egg purchase day per slot is
        needed.
        """
        egg_day = F.when(FIXED_WEEKS.is_target(), F.col("day_no"))
        slotted_df = lines_df.withColumn("slot", F.pmod(egg_day, F.lit(_LAG_DAYS)))
        slot_max_sql = ", ".join(
            f"max(if(slot = {slot}, day_no, NULL))" for slot in range(_LAG_DAYS)
        )
        keys = all_not_null(HOUSEHOLD).alias("has_card"), F.zeroifnull(HOUSEHOLD).alias(
            HOUSEHOLD
        )
        activity_df = slotted_df.groupBy(*keys).agg(
            FIXED_WEEKS.line_count().alias(ACTIVITY),
            F.max("day_no").alias("last_day"),
            F.expr(f"array({slot_max_sql})").alias("egg_days"),
        )
        return [
            start_upsert_query(
                activity_df, self._refresh, f"{self.path}/progress", interval
            )
        ]

    def read(self) -> DataFrame:
        """Return the forecast as of the latest day in the data."""
        return self.table.read()

    def _refresh(self, batch_df: DataFrame) -> None:
        """Rescore the changed households, or all households if a new day shifts the lag window."""
        changed_df = self._activity.upsert(batch_df)
        scored_day_subquery = (
            self.table.read_all_versions().agg(F.max("as_of_day")).scalar()
        )
        latest_day_df = self._activity.read_all_versions().agg(F.max("last_day"))
        latest_day, scored_day = latest_day_df.select("*", scored_day_subquery).first()
        if latest_day == scored_day:
            self.table.upsert(self._forecast(changed_df, latest_day))
        else:
            self.table.replace(self._forecast(self._activity.read(), latest_day))

    def _forecast(self, activity_df: DataFrame, latest_day: int | None) -> DataFrame:
        as_of_day = F.lit(latest_day).cast("int")

        def weeks_ago(day: Column) -> Column:
            return F.floor((as_of_day - day.cast("bigint")) / FIXED_WEEKS.period_days)

        egg_weeks = F.transform("egg_days", weeks_ago)
        lags = {
            lag: to_indicator(F.array_contains(egg_weeks, offset))
            for offset, lag in enumerate(LAGS)
        }
        features_df = activity_df.filter("has_card").withColumns(
            {"as_of_day": as_of_day, **lags}
        )
        return score(features_df, self.model and self.model.only([*LAGS, ACTIVITY]))


@dataclass(frozen=True)
class ScoringMonitor:
    """Appends each panel row's score exactly once and maintains weekly metrics under ``path``."""

    spark: SparkSession
    path: str
    model: LogisticModel | None

    @property
    def input_schema(self) -> StructType:
        """The schema of the panel columns that the job reads."""
        predictors = self.model.columns if self.model else []
        return schema_for_columns("row_id", HOUSEHOLD, WEEK, LABEL, *predictors)

    @cached_property
    def table(self) -> KeyedTable:
        """The result table."""
        ddl = f"{WEEK} int, n_rows bigint, n_scored bigint, accuracy double, brier_scored double"
        return KeyedTable(
            self.spark, f"{self.path}/quality", [WEEK], StructType.fromDDL(ddl)
        )

    def start(
        self, panel_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of panel rows."""
        scored_df = score(panel_df, self.model).select(
            "row_id", HOUSEHOLD, WEEK, LABEL, PROBABILITY_COL
        )
        metrics_df = evaluate(scored_df, [WEEK]).select(*self.table.schema.names)
        checkpoint_dir = f"{self.path}/progress"
        return [
            start_append_query(
                scored_df,
                f"{self.path}/predictions",
                f"{checkpoint_dir}/predictions",
                interval,
            ),
            start_upsert_query(
                metrics_df, self.table.upsert, f"{checkpoint_dir}/quality", interval
            ),
        ]

    def predictions(self) -> DataFrame:
        """Return all committed predictions."""
        return self.spark.read.parquet(f"{self.path}/predictions")

    def read(self) -> DataFrame:
        """Return the current accuracy and Brier score per week."""
        return self.table.read()
