"""Queries over ``purchase_csv`` and ``till_exports``, the archives of raw point-of-sale exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.plans.ingest import ingest_exports
from tillcast.plans.panels import build_panel_from_exports
from tillcast.schema import EXPORT_TYPES
from tillcast.session import new_scratch_path
from tillcast.sources import exports
from tillcast.sources.replay import LINE_END, restore_exports, extract_file_id
from tillcast.sources.tables import load


def ingest_purchase_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports as typed rows, quarantining malformed lines."""
    return _ingest_valid_lines(load(spark, data_dir, "purchase_csv"), own_headers=False)


def ingest_exports_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports whose columns vary by file as typed rows, skipping rejected files."""
    return _ingest_valid_lines(load(spark, data_dir, "till_exports"), own_headers=True)


def csv_to_lag_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly lag panel from CSV exports and write it as CSV."""
    scratch_dir = new_scratch_path(spark, "export-panel")
    raw_path = restore_exports(
        load(spark, data_dir, "purchase_csv"), f"{scratch_dir}/raw"
    )
    return build_panel_from_exports(
        spark, raw_path, f"{scratch_dir}/panel.csv", line_end=LINE_END
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's valid lines, and its invalid lines by rejection reason."""
    return exports.validate_files(load(spark, data_dir, "purchase_csv"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export to detect schema drift between files."""
    return exports.infer_types(load(spark, data_dir, "purchase_csv"))


def _ingest_valid_lines(archive_df: DataFrame, own_headers: bool) -> DataFrame:
    spark = archive_df.sparkSession
    scratch_dir = new_scratch_path(spark, "ingest")
    raw_path = restore_exports(archive_df, f"{scratch_dir}/raw", own_headers)
    ingested_df = ingest_exports(
        spark, raw_path, f"{scratch_dir}/lines", LINE_END, skip_refused=True
    )
    file_id = extract_file_id(F.col("source_file")).alias("file_id")
    return exports.accepted(ingested_df).select(file_id, *EXPORT_TYPES)
