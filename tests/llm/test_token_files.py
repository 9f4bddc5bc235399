"""Tests for token files, which store token IDs as compressed bit or byte planes."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    documents,
    get_test_data_dir,
    read_test_rows,
    make_edge_case_rows,
)
from tests.support import make_large_scale_session, collect_sorted_rows
from tillcast.llm.files import StorageFolder
from tillcast.llm.queries import stored_token_ids
from tillcast.llm.token_files import (
    ChunkLayout,
    TokenReader,
    TokenWriter,
    read_token_files,
    write_token_files,
)
from tillcast.llm.tokenizing import TextEncoder, vocabulary_path

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, vocabulary_path(VOCABULARY), end_id=2)


def serialize_token_ids(ids, layout):
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream, layout, level=3)
    for batch in np.array_split(ids, 7):
        writer.append(batch)
    writer.finish()
    return stream.getvalue().to_pybytes()


def expected_token_locations(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    encoded_docs = [token_ids(text, VOCABULARY, 2) for _, text in sorted_rows]
    starts = accumulate((len(id_bytes) // 4 for id_bytes in encoded_docs), initial=0)
    return [
        (row[0], start, len(id_bytes) // 4, id_bytes)
        for row, start, id_bytes in zip(sorted_rows, starts, encoded_docs)
    ]


def test_to_planes_splits_ids_by_byte_or_bit_position():
    ids = np.array([0x0102, 0x0301, 0x0003], "<u4")
    assert [plane.tolist() for plane in ChunkLayout(3, 8, 2).to_planes(ids)] == [
        [2, 1, 3],
        [1, 3, 0],
    ]
    assert [plane.tolist() for plane in ChunkLayout(3, 1, 2).to_planes(ids)] == [
        [0x60],
        [0xA0],
    ]


@pytest.mark.parametrize(
    "layout", [ChunkLayout(100, 8, 4), ChunkLayout(100, 1, 32), ChunkLayout(37, 1, 32)]
)
@pytest.mark.parametrize("n_ids", [0, 1, 500])
def test_range_reads_return_written_ids(rng, layout, n_ids):
    ids = np.array([rng.getrandbits(32) for _ in range(n_ids)], "<u4")
    reader = TokenReader(pa.BufferReader(serialize_token_ids(ids, layout)))
    random_ranges = (sorted(rng.choices(range(n_ids + 1), k=2)) for _ in range(40))
    for start, end in [(0, n_ids), *random_ranges]:
        assert reader.read(start, end - start) == ids[start:end].tobytes()
    with pytest.raises(ValueError):
        reader.read(n_ids, 1)


def test_corruption_is_detected_and_other_chunks_stay_readable():
    ids = np.arange(300, dtype="<u4")
    corrupted = bytearray(serialize_token_ids(ids, ChunkLayout(100, 8, 2)))
    corrupted[20] ^= 1
    reader = TokenReader(pa.BufferReader(corrupted))
    assert reader.read(100, 200) == ids[100:].tobytes()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a whole"):
        TokenReader(pa.BufferReader(corrupted[:-1]))


def test_file_creation_is_atomic_and_retryable(tmp_path):
    folder = StorageFolder(tmp_path.as_uri())
    with pytest.raises(OSError), folder.create("part") as stream:
        stream.write(b"half")
        raise OSError("lost")
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with folder.create("part") as stream:
            stream.write(b"whole")
    assert (tmp_path / "part").read_bytes() == b"whole"


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, encoder, tmp_path, plane_bits
):
    path = f"{tmp_path}/my tokens"
    expected = expected_token_locations(make_edge_case_rows())
    write_token_files(
        documents(make_large_scale_session(spark), make_edge_case_rows()),
        encoder,
        path,
        1000,
        plane_bits,
    )
    assert (
        sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
        == expected
    )
    assert read_token_files(spark, path, F.col("doc_id") == 5).collect() == [
        expected[5]
    ]

    readers = [
        TokenReader(pa.OSFile(str(part_file)))
        for part_file in sorted(tmp_path.glob("*/*.tokens"))
    ]
    assert len(readers) > 3
    assert b"".join(r.read(0, r.n_ids) for r in readers) == b"".join(
        row[3] for row in expected
    )


def test_empty_input_writes_empty_store_that_rejects_overwrite(
    spark, encoder, tmp_path
):
    write_token_files(documents(spark, []), encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="not empty"):
        write_token_files(documents(spark, []), encoder, str(tmp_path))


def test_stored_token_ids_query_round_trips_documents(spark):
    expected = expected_token_locations(read_test_rows("documents", "doc_id", "text"))
    stored_df = stored_token_ids(make_large_scale_session(spark), get_test_data_dir())
    assert collect_sorted_rows(stored_df) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
