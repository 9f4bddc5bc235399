"""Streaming ingestion of raw export files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.frames import create_local_df
from tillcast.functions.predicates import all_not_null
from tillcast.operators.calendar import FIXED_WEEKS
from tillcast.operators.features import SPEND_COL, amount_or_zero
from tillcast.sources import filesystem
from tillcast.sources.exports import INGESTED_SCHEMA, accepted, ingest_lines
from tillcast.streaming.running import start_foreach_batch_query


@dataclass(frozen=True)
class ExportIngestion:
    """Appends parsed and quarantined export lines exactly once to a table under ``path``.

    A file with an invalid header fails the stream unless ``skip_refused`` is set.
    """

    spark: SparkSession
    path: str
    skip_refused: bool = False

    def start(
        self, lines_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream from ``exports.read_export_lines``, whose batches contain whole files."""
        return [
            start_foreach_batch_query(
                lines_df, self._append, f"{self.path}/progress", interval
            )
        ]

    def ingested(self) -> DataFrame:
        """Return all committed rows.

        See ``exports.accepted``, ``get_quarantined_lines`` and ``build_file_report``.
        """
        committed_paths = filesystem.list_complete_folders(
            self.spark, f"{self.path}/lines/*/*"
        )
        if not committed_paths:
            return create_local_df(self.spark, [], INGESTED_SCHEMA)
        reader = self.spark.read.schema(INGESTED_SCHEMA).option(
            "basePath", f"{self.path}/lines"
        )
        return reader.parquet(*committed_paths).drop("batch", "attempt")

    def read(self) -> DataFrame:
        """Return the daily line count, egg line count and net spend of the accepted lines."""
        return (
            accepted(self.ingested())
            .filter(all_not_null("day_no"))
            .groupBy("day_no")
            .agg(
                F.count("*").alias("n_lines"),
                F.count_if(FIXED_WEEKS.is_target()).alias("egg_lines"),
                F.sum(amount_or_zero(SPEND_COL)).alias("net_spend"),
            )
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{self.path}/lines/batch={batch_id}"
        if not filesystem.list_complete_folders(self.spark, f"{batch_path}/*"):
            attempt_path = f"{batch_path}/attempt={filesystem.count_matches(self.spark, f'{batch_path}/*')}"
            ingest_lines(batch_df, self.skip_refused).write.partitionBy(
                "status"
            ).parquet(attempt_path)
            filesystem.mark_complete(self.spark, attempt_path)
