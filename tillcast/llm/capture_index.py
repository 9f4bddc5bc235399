"""A two-level index that maps URLs to record locations in web archives.

Captures are stored as CDXJ lines, ``<key> <timestamp> <JSON>``, globally sorted across the
``part-N.cdx.gz`` files and compressed in independently readable blocks. Each file has a sparse
block index, ``part-N.idx``, with one line per block: first key, offset and length. A lookup
binary-searches the block index, reads only the candidate blocks, and binary-searches those.
"""

import gzip
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded
from tillcast.llm.files import (
    MAX_PARTS,
    StorageFolder,
    resolve_folder,
    create_output_folder,
    get_partition_id,
)

BLOCK_LINES = 1000

# Skips an optional scheme and userinfo, then captures host, port, path and query (no fragment).
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)(?:\?([^#]*))?"
_LOCATION_SCHEMA = (
    "page_id long, record_type string, file string, offset long, length long"
)
_BLOCK_READ_SCHEMA = "part string, offset long, length long, prefix binary"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all matches.
_PREFIX_END_SENTINEL = b"\xff"


def url_key(url: Column | str) -> Column:
    """Return a SURT-style URL key, with the host reversed so that a domain's pages sort together.

    ``https://www.Example.com:443/a?y=1&x=2#top`` becomes ``com,example)/a?x=2&y=1``. Whitespace and
    control characters are removed. Any string yields a key, and null is treated as an empty string.
    """
    normalized_url = F.lower(
        F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "")
    )
    host, port, path, query = (
        F.regexp_extract(normalized_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.regexp_replace(path, "^/?", ")/"),
        F.regexp_replace(sorted_query, "^(?=.)", "?"),
    )


def write_capture_index(
    captures_df: DataFrame, path: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write the index for a materialized captures table to a new directory.

    The sort key is the full line, so captures of one host or URL may span many blocks and files.
    """
    folder = create_output_folder(captures_df.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        if not (block := list(islice(lines, block_lines))):
            return
        part = f"part-{get_partition_id():06d}"
        first_key = _extract_key(block[0])
        with folder.create(f"{part}.cdx.gz") as cdx_file, folder.create(
            f"{part}.idx"
        ) as index_file:
            while block:
                compressed = gzip.compress(
                    b"\n".join(block) + b"\n", compresslevel=6, mtime=0
                )
                index_file.write(
                    b"%s%d %d\n"
                    % (_extract_key(block[0]), cdx_file.tell(), len(compressed))
                )
                cdx_file.write(compressed)
                block = list(islice(lines, block_lines))
        yield pa.record_batch({"first_key": [first_key], "part": [part]})

    metadata_json = F.to_json(F.struct(*captures_df.drop("timestamp").columns))
    line = F.concat_ws(" ", url_key("url"), "timestamp", metadata_json).cast("binary")
    sorted_df = captures_df.select(line.alias("line")).orderBy("line")
    sorted_df.mapInArrow(
        write_partition, "first_key binary, part string"
    ).write.parquet(f"{path}/parts")


def find_captures(urls_df: DataFrame, path: str) -> DataFrame:
    """Return the location of each capture whose key matches an input ``url``, once per capture."""
    return find_captures_by_prefix(
        urls_df.select(F.concat(url_key("url"), F.lit(" ")).alias("prefix")), path
    )


def find_captures_by_prefix(prefixes_df: DataFrame, path: str) -> DataFrame:
    """For each different ``prefix``, such as ``com,example,``: the places of the captures under it.

    Blocks are dealt out between the two searches, so many tasks share a prefix with many captures.
    """
    spark = prefixes_df.sparkSession
    folder = resolve_folder(spark, path)
    parts = sorted(
        collect_bounded(spark.read.parquet(f"{path}/parts"), MAX_PARTS, "index files")
    )
    part_keys = [bytes(row.first_key) for row in parts]
    part_names = [row.part for row in parts]

    def search_block_indexes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        read_index_cached = lru_cache(maxsize=4)(_read_block_directory)
        for batch in batches:
            block_reads = []
            for prefix in batch["prefix"].to_pylist():
                for part in part_names[_find_candidate_range(part_keys, prefix)]:
                    keys, blocks = read_index_cached(folder, part)
                    block_reads += [
                        {**block, "prefix": prefix}
                        for block in blocks[_find_candidate_range(keys, prefix)]
                    ]
            if block_reads:
                yield pa.RecordBatch.from_pylist(block_reads)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_block_cached = lru_cache(maxsize=1)(_read_block)
        matching_lines = (
            line
            for batch in batches
            for *block, prefix in zip(*batch.to_pydict().values())
            for line in _filter_by_prefix(read_block_cached(folder, *block), prefix)
        )
        while lines := list(islice(matching_lines, 10 * BLOCK_LINES)):
            yield pa.record_batch({"line": pa.array(lines, pa.string())})

    distinct_prefixes_df = (
        prefixes_df.select(F.col("prefix").cast("binary")).dropna().distinct()
    )
    reads_df = distinct_prefixes_df.repartitionByRange("prefix").sortWithinPartitions(
        "prefix"
    )
    reads_df = reads_df.mapInArrow(search_block_indexes, _BLOCK_READ_SCHEMA)
    reads_by_block_df = reads_df.repartition("part", "offset").sortWithinPartitions(
        "part", "offset"
    )
    location = F.from_json(F.split("line", " ", 3)[2], _LOCATION_SCHEMA)
    return reads_by_block_df.mapInArrow(search_blocks, "line string").select(
        F.inline(F.array(location))
    )


def _extract_key(line: bytes) -> bytes:
    """Return the key of a CDXJ line, including its trailing space."""
    return line[: line.index(b" ") + 1]


def _find_candidate_range(first_keys: Sequence[bytes], prefix: bytes) -> slice:
    """Return the range of sorted files or blocks that may contain ``prefix``, given first keys."""
    start = max(bisect_left(first_keys, prefix) - 1, 0)
    return slice(start, bisect_left(first_keys, prefix + _PREFIX_END_SENTINEL))


def _filter_by_prefix(lines: list[bytes], prefix: bytes) -> list[bytes]:
    return lines[
        bisect_left(lines, prefix) : bisect_left(lines, prefix + _PREFIX_END_SENTINEL)
    ]


def _read_block_directory(
    folder: StorageFolder, part: str
) -> tuple[list[bytes], list[dict]]:
    with folder.open(f"{part}.idx") as file:
        entries = [line.split(b" ") for line in file.read().splitlines()]
    blocks = [
        {"part": part, "offset": int(offset), "length": int(length)}
        for _, offset, length in entries
    ]
    return [key + b" " for key, _, _ in entries], blocks


def _read_block(
    folder: StorageFolder, part: str, offset: int, length: int
) -> list[bytes]:
    with folder.open(f"{part}.cdx.gz") as file:
        return gzip.decompress(file.read_at(length, offset)).splitlines()
