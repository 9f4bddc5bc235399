"""Ingestion of raw till exports."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.exports import ingest_lines, read_export_lines
from tillcast.sources.tables import write_parquet


def ingest_exports(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    line_end: str | None = None,
    skip_refused: bool = False,
) -> DataFrame:
    """Parse raw CSV exports by their headers into a typed table, quarantining malformed lines.

    The table is partitioned by ``status``, so all lines are parsed once and committed together.
    Query it with ``exports.accepted``, ``get_quarantined_lines`` and ``build_file_report``. A rerun
    overwrites the table, so the job is idempotent. A file with an invalid header fails the job
    before anything is written; with ``skip_refused`` it is reported and the other files are loaded.
    """
    ingested = ingest_lines(
        read_export_lines(spark.read, raw_path, line_end), skip_refused
    )
    return write_parquet(ingested, table_path, partition_by=["status"])
