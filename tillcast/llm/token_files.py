"""Compressed, random-access file storage for a tokenized corpus.

The high bytes of token ids have much lower entropy than the low bytes. Each chunk of ids is
therefore transposed into byte planes or bit planes, and each plane is compressed as a separate
Zstandard frame.

Layout of a ``part-N.tokens`` file (all integers are little-endian):

    frames        ordered by chunk, least significant plane first
    chunk index   the offset of each frame and the end of the last one, as 64-bit integers
    footer        total ids (8 bytes), ids per chunk (4), bits per plane (2), planes (2), magic (8)

A ``documents`` Parquet table in the same directory records the location of each document.
"""

import struct
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import accumulate, groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded
from tillcast.functions.literals import nested_literal
from tillcast.llm.arrays import CHUNK_BYTES, lengths_to_offsets
from tillcast.llm.files import (
    MAX_PARTS,
    resolve_folder,
    create_output_folder,
    get_partition_id,
)
from tillcast.llm.tokenizing import ID_TYPE, TextEncoder

MAGIC = b"TOKPLAN1"
_FOOTER_FORMAT = "<QIHH8s"
_LOCATION_SCHEMA = "doc_id long, part long, start long, n_tokens long"


@dataclass(frozen=True)
class ChunkLayout:
    """Layout for splitting token ids into chunks, and chunks into 1-bit or 8-bit planes."""

    chunk_ids: int
    plane_bits: int
    n_planes: int

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        """Transpose a chunk of token ids into byte planes or bit planes."""
        byte_planes = ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
        if self.plane_bits == 8:
            return [plane.copy() for plane in byte_planes[: self.n_planes]]
        return [
            np.packbits(byte_planes[bit // 8] & 1 << bit % 8)
            for bit in range(self.n_planes)
        ]

    def from_planes(self, planes: list[np.ndarray], n_ids: int) -> np.ndarray:
        """Reconstruct token ids from the output of ``to_planes``."""
        ids = np.zeros(n_ids, ID_TYPE)
        for plane_index, plane in enumerate(planes):
            values = (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=n_ids)
            )
            ids |= values.astype(ID_TYPE) << plane_index * self.plane_bits
        return ids


class TokenWriter:
    """Appends token ids to a file, buffering less than one chunk between calls."""

    def __init__(self, stream: pa.NativeFile, layout: ChunkLayout, level: int):
        self.n_ids = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._waiting = np.empty(0, ID_TYPE)
        self._frame_sizes: list[int] = []

    def append(self, ids: np.ndarray) -> None:
        """Append token ids and flush any complete chunks."""
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any buffered ids, then write the chunk index and footer."""
        if len(self._waiting):
            self._write_chunk()
        self._stream.write(
            lengths_to_offsets(self._frame_sizes).astype("<i8").tobytes()
        )
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, self.n_ids, *astuple(self._layout), MAGIC)
        )

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            self._frame_sizes.append(
                self._stream.write(self._compressor.compress(plane))
            )


class TokenReader:
    """Reads any range of token ids from a file, fetching only the chunks that overlap it."""

    def __init__(self, file: pa.NativeFile):
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        index_end = file.size() - footer_size
        self.n_ids, *layout, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(footer_size, index_end)
        )
        if magic != MAGIC:
            raise ValueError("not a whole token file")
        self._file = file
        self._layout = ChunkLayout(*layout)
        index_size = 8 * (
            ceil(self.n_ids / self._layout.chunk_ids) * self._layout.n_planes + 1
        )
        self._index = np.frombuffer(
            file.read_at(index_size, index_end - index_size), "<i8"
        )
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest: dict[int, np.ndarray] = {}

    def read(self, start: int, n_ids: int) -> bytes:
        """Read ``n_ids`` token ids from offset ``start``, as little-endian 32-bit integers."""
        chunk_size = self._layout.chunk_ids
        end = start + n_ids
        if not 0 <= start <= end <= self.n_ids:
            raise ValueError(f"ids {start} to {end} are not in a file of {self.n_ids}")
        return b"".join(
            self._chunk(i)[max(start - i * chunk_size, 0) : end - i * chunk_size]
            for i in range(start // chunk_size, ceil(end / chunk_size))
        )

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if chunk_index not in self._latest:
            chunk_size, _, n_planes = astuple(self._layout)
            offsets = self._index[chunk_index * n_planes :][: n_planes + 1]
            frames = self._file.read_at(int(offsets[-1] - offsets[0]), int(offsets[0]))
            planes = [
                np.frombuffer(
                    self._decompressor.decompress(frames[begin:end]), np.uint8
                )
                for begin, end in pairwise(offsets - offsets[0])
            ]
            n_ids = min(chunk_size, self.n_ids - chunk_index * chunk_size)
            self._latest = {chunk_index: self._layout.from_planes(planes, n_ids)}
        return self._latest[chunk_index]


def write_token_files(
    documents: DataFrame,
    encoder: TextEncoder,
    path: str,
    chunk_ids: int = 65_536,
    plane_bits: int = 8,
    level: int = 3,
) -> None:
    """Tokenize documents into a new directory, sorted by ``doc_id`` within and across files.

    A null or empty text is encoded as just the end token. Every row is written: null ids sort
    first, and rows with the same id are ordered deterministically. The data is sorted once, and
    each resulting partition becomes one file.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError("planes have 1 or 8 bits, and chunks at least one id")
    layout = ChunkLayout(
        chunk_ids, plane_bits, ceil(encoder.max_id.bit_length() / plane_bits)
    )
    folder = create_output_folder(documents.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = get_partition_id()
        with folder.create(_part_file_name(part)) as stream:
            writer = TokenWriter(stream, layout, level)
            for doc_ids, ids, offsets in encoder.encode_batches(batches):
                locations = {
                    "doc_id": doc_ids,
                    "part": np.full(len(doc_ids), part),
                    "start": writer.n_ids + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                writer.append(ids)
                yield pa.record_batch(locations)
            writer.finish()

    # Spark collects a sample of the sort keys to the driver, so break ties on a hash, not the text.
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sorted_texts = texts.orderBy("doc_id", F.xxhash64("text"))
    sorted_texts.mapInArrow(write_partition, _LOCATION_SCHEMA).write.parquet(
        f"{path}/documents"
    )


def read_token_files(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Return each document's global ``start`` offset, ``n_tokens`` and 32-bit token ``ids``.

    ``where`` filters on ``doc_id`` or ``n_tokens``; only the matching documents' chunks are read.
    """
    folder = resolve_folder(spark, path)
    locations = spark.read.schema(_LOCATION_SCHEMA).parquet(f"{path}/documents")
    part_sizes = dict(
        collect_bounded(
            locations.groupBy("part").sum("n_tokens"), MAX_PARTS, "token files"
        )
    )
    ordered_sizes = (
        part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))
    )
    file_starts = nested_literal(
        list(accumulate(ordered_sizes, initial=0)), "array<bigint>"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, starts, lengths = (
                batch[c].to_pylist() for c in ("part", "start", "n_tokens")
            )
            sub_batch_ids = (
                lengths_to_offsets(lengths) * ID_TYPE.itemsize // CHUNK_BYTES
            )
            for part, part_rows in groupby(range(len(batch)), parts.__getitem__):
                with folder.open(_part_file_name(part)) as file:
                    reader = TokenReader(file)
                    for _, sub_batch in groupby(part_rows, sub_batch_ids.__getitem__):
                        rows = list(sub_batch)
                        ids = [reader.read(starts[row], lengths[row]) for row in rows]
                        yield batch.take(rows).append_column(
                            "ids", pa.array(ids, pa.binary())
                        )

    filtered = locations if where is None else locations.filter(where)
    global_start = F.col("start") + file_starts[F.col("part")]
    with_tokens = filtered.mapInArrow(read_partition, f"{_LOCATION_SCHEMA}, ids binary")
    return with_tokens.select("doc_id", global_start.alias("start"), "n_tokens", "ids")


def _part_file_name(part: int) -> str:
    return f"part-{part:06d}.tokens"
