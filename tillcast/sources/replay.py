"""Replay stored tables, unchanged, as files, streams or batches.

This lets historical backfills run through the same code as live ingestion.
"""

from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.session import new_scratch_path
from tillcast.sources import filesystem
from tillcast.sources.exports import HEADER, read_export_lines
from tillcast.sources.tables import MAX_ROWS_PER_CSV, write_csv

DEFAULT_BATCHES = 3
LINES_PER_PART = 50_000
LINE_END = "\n"

_MIN_ROWS_PER_FILE = 50_000


def stage_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV to a new ``path``, in enough files for all cores to read in parallel."""
    rows_per_core = _rows_per_core(df.sparkSession, df.count())
    write_csv(df, path, min(rows_per_core, MAX_ROWS_PER_CSV))
    return path


def restore_exports(
    archive_df: DataFrame, output_dir: str, keep_headers: bool = False
) -> str:
    """Write archived export lines back to CSV files in a new ``output_dir``.

    Large exports are split into parts so that no task has to hold a whole file. Each part starts
    with the standard header. With ``keep_headers``, it starts with the export's original first line
    instead, or an empty line if there is none.
    """
    part = F.floor(F.col("line_no") / LINES_PER_PART)
    lines_df = archive_df.select("file_id", part.alias("part"), "line_no", "line_text")
    headers_df = lines_df.select("file_id", "part").distinct()
    if keep_headers:
        first_lines_df = archive_df.filter(F.col("line_no") == 1).select(
            "file_id", "line_text"
        )
        headers_df = headers_df.join(first_lines_df, "file_id", "left")
    else:
        headers_df = headers_df.withColumn("line_text", F.lit(HEADER))
    (
        lines_df.filter(F.col("line_no") != 1)
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file_id", "part")
        .option("maxRecordsPerFile", 0)
        .text(output_dir, lineSep=LINE_END)
    )
    return output_dir


def extract_file_id(source_file: Column) -> Column:
    """Extract the archive ``file_id`` from the path of a restored file."""
    path_pattern = r"/file_id=(-?[0-9]+)/part=[^/]+/[^/]+\z"
    return F.regexp_extract(source_file, path_pattern, 1).cast("bigint")


def stream_exports(
    archive_df: DataFrame, output_dir: str, n_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Restore archived exports to a new ``output_dir`` and read their lines as a stream."""
    spark = archive_df.sparkSession
    n_files = filesystem.count_matches(
        spark, f"{restore_exports(archive_df, output_dir)}/*/*/part-*"
    )
    reader = spark.readStream.option(
        "maxFilesPerTrigger", _batch_size(n_files, n_batches)
    )
    return read_export_lines(reader, output_dir, LINE_END)


def stream_table(
    spark: SparkSession, path: str, schema: StructType, n_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Read the ``schema`` columns of a Parquet table as a stream of several micro-batches.

    Micro-batches consist of whole files, so a table with too few is first split into smaller files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < n_batches:
        rows_per_batch = _batch_size(df.count(), n_batches)
        rows_per_file = min(rows_per_batch, _rows_per_core(spark, rows_per_batch))
        path = new_scratch_path(spark, "landing")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    n_files = len(df.inputFiles())
    reader = spark.readStream.option(
        "maxFilesPerTrigger", _batch_size(n_files, n_batches)
    )
    return reader.schema(schema).parquet(path)


def split_into_batches(
    df: DataFrame, order_col: str, n_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into consecutive, disjoint ranges of ``order_col``, which must be non-null."""
    low, high = df.agg(F.min(order_col), F.max(order_col)).first()
    if low is None:
        return []
    bounds = sorted(
        {low + (high - low + 1) * i // n_batches for i in range(n_batches + 1)}
    )
    return [
        df.filter(F.col(order_col).between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


def _batch_size(total: int, n_batches: int) -> int:
    return max(1, ceil(total / n_batches))


def _rows_per_core(spark: SparkSession, n_rows: int) -> int:
    return max(_MIN_ROWS_PER_FILE, ceil(n_rows / spark.sparkContext.defaultParallelism))
