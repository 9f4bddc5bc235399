"""Tests for WARC archives and their capture index. The pages are synthetic test data."""

import gzip
import hashlib
import re
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import get_test_data_dir, read_test_rows, with_conflicting_columns
from tests.support import make_large_scale_session, collect_sorted_rows
from tillcast.frames import create_local_df
from tillcast.llm.capture_index import find_captures_by_prefix, find_captures, url_key
from tillcast.llm.queries import archived_pages
from tillcast.llm.warc_records import parse_page_record
from tillcast.llm.web_archive import fetch_records, read_pages, write_archive

HOT_URL = "http://hot.example.org/"
PAGES = [
    (0, None, None),
    (1, "http://example.com/", ""),
    (-5, "no-url", "é😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (2, "http://blog.example.com/é?b=1&a=2", "<p>long</p>" * 300_000),
    (3, "http://example.community/", "twice"),
    (3, "http://example.community/", "twice"),
    (None, "http://example.com/a", "twice"),
    (4, "https://WWW.example.com/a#top", "twice"),
    *((page_id, HOT_URL, f"page {page_id % 3}") for page_id in range(100, 160)),
]
REVISITS = {1: 0, 4: 3} | {
    page_id: 100 + (page_id - 100) % 3 for page_id in range(103, 160)
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def column(spark, name, *values):
    return create_local_df(spark, [(value,) for value in values], f"{name} string")


def digest(html):
    return b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive")
    capture_time = datetime(2020, 1, 2, tzinfo=UTC)
    pages_df = pages(make_large_scale_session(spark), PAGES)
    write_archive(pages_df, str(path), capture_time, file_bytes=3000, block_lines=3)
    return path


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://www.Example.com:443/a?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://me@a.b.org:8080": "org,b,a:8080)/",
        "example.com/a b\n": "com,example)/ab",
        None: ")/",
    }
    assert (
        dict(
            column(spark, "url", *expected_keys).select("url", url_key("url")).collect()
        )
        == expected_keys
    )


def test_fetch_records_returns_each_row_once(spark, archive):
    records = fetch_records(pages(spark, PAGES), str(archive)).drop("payload").collect()
    assert Counter(map(tuple, records)) == Counter(
        (
            i,
            url,
            "revisit" if i in REVISITS else "response",
            REVISITS.get(i),
            digest(html),
            size,
        )
        for i, url, html in PAGES
        for size in [len((html or "").encode())]
    )


def test_read_pages_resolves_revisit_payloads(spark, archive):
    restored = Counter(map(tuple, read_pages(spark, str(archive)).collect()))
    assert restored == Counter(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )


def test_finds_captures_by_url_and_domain_prefix(spark, archive):
    urls_df = column(
        spark, "url", "example.com/", "http://example.com", "http://a.aa", "http://z.zz"
    )
    assert collect_sorted_rows(
        find_captures(urls_df, f"{archive}/index"), "page_id"
    ) == [(1,)]
    prefixes_df = column(spark, "prefix", "com,example,", "com,example)")
    captures_df = find_captures_by_prefix(prefixes_df, f"{archive}/index")
    assert collect_sorted_rows(captures_df, "page_id") == [(None,), (1,), (2,), (4,)]


def test_hot_url_captures_are_spread_across_partitions(spark, archive):
    captures_df = find_captures(
        column(make_large_scale_session(spark), "url", HOT_URL), f"{archive}/index"
    )
    partition_sizes = Counter(
        collect_sorted_rows(captures_df.select(F.spark_partition_id()))
    )
    assert partition_sizes.total() == 60 and len(partition_sizes) > 3


def test_block_index_has_one_entry_per_sorted_cdx_block(archive):
    lines = []
    for index_path in sorted(archive.glob("index/*.idx")):
        compressed_blocks = index_path.with_suffix(".cdx.gz").read_bytes()
        for key, offset, length in map(
            bytes.split, index_path.read_bytes().splitlines()
        ):
            block = gzip.decompress(
                compressed_blocks[int(offset) :][: int(length)]
            ).splitlines()
            assert len(block) <= 3 and block[0].startswith(key + b" 20200102000000 {")
            lines += block
    assert lines == sorted(lines) and len(lines) == len(PAGES)


def test_files_are_valid_warc_and_revisits_reference_existing_responses(archive):
    headers = []
    for warc_path in archive.glob("records/*.warc.gz"):
        remaining = gzip.decompress(warc_path.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            content_length = int(headers[-1]["Content-Length"])
            assert remaining[content_length : content_length + 4] == b"\r\n\r\n"
            remaining = remaining[content_length + 4 :]
    responses = {
        h["WARC-Record-ID"]: h for h in headers if h["WARC-Type"] == "response"
    }
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert len(revisits) == len(REVISITS)
    for revisit in revisits:
        original = responses[revisit["WARC-Refers-To"]]
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_corrupted_payload_fails_digest_check(spark, archive):
    (capture,) = find_captures(
        column(spark, "url", "no-url"), f"{archive}/index"
    ).collect()
    gzip_member = (archive / "records" / capture.file).read_bytes()[capture.offset :][
        : capture.length
    ]
    with pytest.raises(ValueError, match="digest"):
        parse_page_record(
            gzip.compress(gzip.decompress(gzip_member).replace(b"\x00", b"\x01"))
        )


def test_small_payloads_skip_deduplication_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    pages_df = pages(spark, [(1, "", "ab"), (2, "a\r\nWARC-Type: revisit", "ab")])
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=3)
    records = collect_sorted_rows(
        fetch_records(pages_df, str(tmp_path)), "page_id", "url", "record_type"
    )
    assert records == [
        (1, None, "response"),
        (2, "a%0D%0AWARC-Type:%20revisit", "response"),
    ]


def test_empty_archive_returns_no_records(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path))
    assert fetch_records(column(spark, "url", HOT_URL), str(tmp_path)).collect() == []


def test_archived_pages_query_round_trips_pages(spark):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(read_test_rows("pages", "page_id", "html")):
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(html.encode()), digest(html), *type_and_reference)
        )
    assert collect_sorted_rows(archived_pages(spark, get_test_data_dir())) == expected
