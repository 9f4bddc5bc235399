"""Pack documents into training sequences using online sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing") keeps the number of
open windows at each fill level small and balanced, so most documents find a gap that fits them.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm.files import get_partition_id
from tillcast.llm.tokenizing import ID_TYPE, TextEncoder

SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>
"""
_IDS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of one document's token IDs, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, begin: int, end: int | None = None) -> "Piece":
        """Return a slice as a copy, so an open window does not keep the source batch in memory."""
        return Piece(
            self.doc_id, self.doc_tokens, self.start + begin, self.ids[begin:end].copy()
        )


class OpenWindows:
    """Partially filled windows (bins) grouped by fill level, with a count for each level."""

    def __init__(self, length: int):
        self.length = length
        self.size = 0
        self.counts = np.zeros(length, np.int32)
        self._at_level: list[list[list[Piece]]] = [[] for _ in range(length)]

    def best_level(self, piece_length: int) -> int:
        """Return the highest fill level at which adding a piece minimizes the sum of squared counts.

        Level 0 means a new window. New and full windows are excluded from the sum.
        """
        source_counts = self.counts[: self.length - piece_length + 1]
        cost_delta = np.where(source_counts > 0, 1.0 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * self.counts[piece_length:] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the best window. Return that window if it is now full, otherwise None."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.length:
            return window
        self._at_level[level].append(window)
        self.counts[level] += 1
        self.size += 1
        return None

    def close(self, max_padding: int) -> Iterator[list[Piece]]:
        """Flush all open windows, splitting the emptiest to fill gaps larger than ``max_padding``."""
        levels = np.repeat(np.arange(self.length), self.counts).tolist()
        windows = deque(self._take(level) for level in levels)
        while windows:
            fullest = windows.pop()
            gap = self.length - sum(len(piece.ids) for piece in fullest)
            while gap > max_padding and windows:
                piece = windows[0].pop()
                if len(piece.ids) > gap:
                    windows[0].append(piece.part(gap))
                    piece = piece.part(0, gap)
                elif not windows[0]:
                    windows.popleft()
                fullest.append(piece)
                gap -= len(piece.ids)
            yield fullest

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.size -= 1
        return self._at_level[level].pop()


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    length: int = 2048,
    pad_id: int = 0,
    max_padding: int = 32,
    max_open: int = 8192,
) -> DataFrame:
    """Return one row per sequence, with ``length`` little-endian 32-bit ``ids`` and their ``pieces``.

    Every input token belongs to exactly one piece, and the IDs after ``n_tokens`` are padding. A
    null or empty text yields only its end-of-text token. Rows with a duplicate or null ``doc_id``
    are packed like any other. See ``fill_windows`` for how documents are split.

    Each partition is packed in a single pass in ``doc_id`` order, so there is no shuffle and task
    retries are deterministic. The upper 32 bits of ``sequence_id`` hold the partition ID.
    """
    if length < 1 or max_padding < 0:
        raise ValueError("length must be positive and max_padding must not be negative")
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized_docs = (
            Piece(doc_id, int(end - start), 0, token_ids[start:end])
            for doc_ids, token_ids, offsets in encoder.encode_batches(batches)
            for doc_id, start, end in zip(doc_ids.to_pylist(), offsets, offsets[1:])
        )
        windows = enumerate(
            fill_windows(tokenized_docs, length, max_padding, max_open),
            get_partition_id() << 32,
        )
        sequences = (
            _build_sequence_row(sequence_id, window, length, pad_id)
            for sequence_id, window in windows
        )
        while rows := list(islice(sequences, 1 + _IDS_PER_BATCH // length)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sorted_df = documents.select("doc_id", "text").sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_df.mapInArrow(pack_partition, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its own ``ids`` and no padding."""

    def with_ids(piece: Column) -> Column:
        byte_offset, byte_length = (
            piece[name] * ID_TYPE.itemsize for name in ("offset", "length")
        )
        return piece.withField("ids", F.substring("ids", byte_offset + 1, byte_length))

    return sequences.select("sequence_id", F.inline(F.transform("pieces", with_ids)))


def fill_windows(
    documents: Iterable[Piece], length: int, max_padding: int, max_open: int
) -> Iterator[list[Piece]]:
    """Pack a stream of documents into windows, yielding each window as soon as it is full.

    A document first fills as many complete windows as it can, and the remainder is placed without
    splitting. Open windows are flushed at the end of the stream and whenever ``max_open`` are open.
    Each flush leaves at most one window with more than ``max_padding`` free slots; set
    ``max_padding`` to ``length`` to disable splitting during a flush.
    """
    windows = OpenWindows(length)
    for document in documents:
        for start in range(0, len(document.ids), length):
            if full_window := windows.place(document.part(start, start + length)):
                yield full_window
        if windows.size >= max_open:
            yield from windows.close(max_padding)
    yield from windows.close(max_padding)


def _build_sequence_row(
    sequence_id: int, window: list[Piece], length: int, pad_id: int
) -> dict:
    token_ids = np.full(length, pad_id, ID_TYPE)
    pieces = []
    offset = 0
    for piece in window:
        token_ids[offset : offset + len(piece.ids)] = piece.ids
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "ids": token_ids.tobytes(),
        "pieces": pieces,
    }
