"""Read and write web pages as WARC archives with deduplicated payloads and lookup by URL.

An archive directory contains ``records`` (the ``.warc.gz`` files), ``captures`` (a Parquet table
listing every record) and ``index`` (the capture index).
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm.arrays import CHUNK_BYTES, chunks
from tillcast.llm.capture_index import BLOCK_LINES, find_captures, write_capture_index
from tillcast.llm.files import (
    StorageFolder,
    resolve_folder,
    create_output_folder,
    get_partition_id,
)
from tillcast.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
)
from tillcast.operators.joins import lookup_join
from tillcast.session import materialize

FILE_BYTES = 1_000_000_000

_CAPTURES_SCHEMA = "page_id long, url string, record_type string, file string, offset long, length long"
_RECORDS_SCHEMA = """
    page_id long, url string, record_type string, refers_to long,
    payload_digest string, payload_bytes long, payload binary
"""
_CAPTURES_PER_BATCH = 10_000
_READ_CHUNK_BYTES = 1 << 20


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the UTF-8 encoded page, or empty for null. Duplicate payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a response and higher
    ones as revisits. Rows that share the lowest id or have a null id are also responses. Whitespace
    in a URL is percent-encoded, and an empty URL is read back as null. Records are timestamped with
    ``captured_at``, which defaults to the current time.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, f"{path}/records")
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    schema = to_arrow_schema(StructType.fromDDL(_CAPTURES_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for batch in batches
            for chunk in chunks(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        captures = _write_files(
            rows, folder, f"{capture_time:%Y-%m-%dT%H:%M:%SZ}", file_bytes
        )
        while capture_batch := list(islice(captures, _CAPTURES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(capture_batch, schema)

    # Sort so that task retries write identical bytes.
    records = _mark_duplicate_payloads(pages, min_revisit_bytes)
    sorted_records = records.sortWithinPartitions("page_id", "url", "digest")
    timestamp = F.lit(f"{capture_time:%Y%m%d%H%M%S}").alias("timestamp")
    sorted_records.mapInArrow(write_partition, _CAPTURES_SCHEMA).select(
        "*", timestamp
    ).write.parquet(f"{path}/captures")
    write_capture_index(list_captures(spark, path), f"{path}/index", block_lines)


def list_captures(spark: SparkSession, path: str) -> DataFrame:
    """Return the location (file, offset and length) of every record in an archive."""
    return spark.read.schema(f"{_CAPTURES_SCHEMA}, timestamp string").parquet(
        f"{path}/captures"
    )


def fetch_records(urls: DataFrame, path: str) -> DataFrame:
    """Look up each ``url`` in the archive's index and read all matching records."""
    return read_records(find_captures(urls, f"{path}/index"), path)


def read_records(captures: DataFrame, path: str) -> DataFrame:
    """Read and verify the record at each ``file``, ``offset`` and ``length``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For a revisit, ``payload`` is
    null and ``refers_to`` is the id of the page that stores it.
    """
    folder = resolve_folder(captures.sparkSession, f"{path}/records")
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (
            location
            for batch in batches
            for location in zip(*batch.to_pydict().values())
        )
        records, buffered_bytes = [], 0
        for file_name, file_locations in groupby(locations, itemgetter(0)):
            with folder.open(file_name) as file:
                for _, offset, length in file_locations:
                    records.append(parse_page_record(file.read_at(length, offset)))
                    buffered_bytes += length + records[-1]["payload_bytes"]
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    locations = captures.select("file", "offset", "length")
    partitioned = locations.repartition(
        "file", F.floor(F.col("offset") / _READ_CHUNK_BYTES)
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read all pages in an archive, resolving each revisit to the ``html`` of its response."""
    records = materialize(read_records(list_captures(spark, path), path))
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop("payload")
    join_keys = ["payload_digest"]
    revisit_digests = materialize(revisits.select(join_keys).distinct())
    referenced_responses = lookup_join(
        responses, revisit_digests, join_keys, "left_semi"
    )
    payloads = materialize(
        referenced_responses.select(*join_keys, "payload").dropDuplicates(join_keys)
    )
    resolved_records = responses.unionByName(lookup_join(revisits, payloads, join_keys))
    return resolved_records.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``record_type`` and, for duplicate payloads, the ``original`` page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    originals = materialize(
        records.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where(F.col("n_pages") > 1)
        .drop("n_pages")
    )
    record_type = F.when(
        F.col("page_id") > F.col("original.page_id"), "revisit"
    ).otherwise("response")
    return lookup_join(records, originals, ["digest"], "left").withColumn(
        "record_type", record_type
    )


def _write_files(
    pages: Iterator[dict], folder: StorageFolder, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write a partition's pages to files of about ``file_bytes``, yielding each with its location."""
    file_names = (
        f"part-{get_partition_id():06d}-{file_index:04d}.warc.gz"
        for file_index in count()
    )
    page = next(pages, None)
    while page:
        with folder.create(file_name := next(file_names)) as file:
            offset = file.write(build_warcinfo_record(file_name, date))
            while page:
                length = file.write(build_page_record(page, date))
                yield {
                    **page,
                    "payload": None,
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                }
                page, offset = next(pages, None), offset + length
                if offset >= file_bytes:
                    break
