"""Detect and remove benchmark contamination in training documents using one FM-index per shard.

A word is a run of digits, case-insensitive ASCII letters and non-ASCII characters. Each benchmark
item yields all its n-grams of ``window`` words; a shorter item with at least one word yields a
single n-gram. A document word is a hit if it falls within an occurrence of one of these n-grams.
Matching is exact rather than hash-based.

Each task splits its documents into shards of about ``shard_bytes``, indexes each shard, and streams
the benchmark against it in blocks. The corpus is not shuffled, and the benchmark can be any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    lengths_to_offsets,
    chunks,
    distinct_per_row,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
)
from tillcast.llm.files import SideTable, write_side_table
from tillcast.llm.fm_index import FmIndex
from tillcast.llm.words import TokenizedTexts

WINDOW = 10
SHARD_BYTES = 4 * 1024 * 1024

_ITEMS_PER_BLOCK = 4096
_SEPARATOR = 0
_REPORT = """
    doc_id long, n_words long, n_hit long, item_ids array<string>,
    spans array<struct<start long, end long>>
"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, the matched ``item_ids`` and the ``spans`` to remove per row.

    Spans are runs of matched words, given as end-exclusive code point offsets. Item IDs are
    deduplicated and sorted as strings; an item with a null ID still matches but is not listed. A
    null text has no words, and rows with a duplicate or null ``doc_id`` are reported individually.
    """
    items = _store_benchmark_items(benchmark, window)

    def report_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], shard_bytes):
                matches = _ShardMatches(batch["text"][chunk], items, window)
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "n_words": matches.words.counts,
                    "n_hit": matches.hit_counts(),
                    "item_ids": pa.array(
                        map(sorted, matches.item_ids), pa.list_(pa.string())
                    ),
                    "spans": matches.spans(),
                }
                yield pa.record_batch(columns)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        report_matches, _REPORT
    )


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove all matched spans from ``text`` and drop documents in which every word is removed.

    Removing a span can create a new match across the gap, so edited texts are searched again until
    no matches remain. All other rows, including null texts and duplicates, pass through unchanged.
    """
    items = _store_benchmark_items(benchmark, window)

    def decontaminate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_index = batch.schema.get_field_index("text")
            text_field = batch.field("text")
            for chunk in chunks(batch["text"], shard_bytes):
                rows = batch[chunk]
                while len(rows):
                    matches = _ShardMatches(rows["text"], items, window)
                    n_hit = matches.hit_counts()
                    yield rows.filter(n_hit == 0)
                    is_partial_match = (n_hit > 0) & (n_hit < matches.words.counts)
                    rows = rows.filter(is_partial_match)
                    spans = matches.spans().filter(is_partial_match)
                    texts = map(
                        _remove_spans, rows["text"].to_pylist(), spans.to_pylist()
                    )
                    rows = rows.set_column(
                        text_index, text_field, pa.array(texts, text_field.type)
                    )

    # Use positional names because Spark cannot pass a column with a dot in its name to Python.
    column_names = documents.columns
    renamed_df = documents.toDF(
        *(name if name == "text" else str(i) for i, name in enumerate(column_names))
    )
    return renamed_df.mapInArrow(decontaminate, renamed_df.schema).toDF(*column_names)


class _ShardMatches:
    """The benchmark matches in one shard of texts.

    Positions index the concatenated words of all texts. Each text is followed by a separator that
    never occurs in an n-gram.
    """

    def __init__(self, texts: pa.Array, items: SideTable, window: int):
        self.words = TokenizedTexts(texts)
        self.item_ids: list[set[str]] = [set() for _ in range(len(texts))]
        codes, self._vocabulary = self.words.coded
        self._index = FmIndex(np.insert(codes + 1, self.words.bounds[1:], _SEPARATOR))
        self._text_starts = lengths_to_offsets(self.words.counts + 1)
        self._is_hit = np.zeros(self._text_starts[-1], bool)
        for block in items.blocks():
            self._search(block, window)

    def hit_counts(self) -> np.ndarray:
        """Return the number of matched words in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(self._is_hit), self._text_starts))

    def spans(self) -> pa.Array:
        """Return each text's runs of matched words as code point offsets."""
        run_boundaries = np.flatnonzero(np.diff(self._is_hit, prepend=False))
        first_words = run_boundaries[::2]
        last_words = run_boundaries[1::2] - 1
        text_indices = self._text_at(first_words)
        continuation_offsets = np.flatnonzero(self.words.data & 0xC0 == 0x80)
        text_offsets, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.words.text_bounds[text_indices],
                self.words.starts[first_words - text_indices],
                self.words.ends[last_words - text_indices],
            )
        )
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        return to_list_array(spans, np.searchsorted(first_words, self._text_starts))

    def _search(self, items: pa.RecordBatch, window: int) -> None:
        words = TokenizedTexts(items["text"])
        symbols = (
            pc.add(pc.index_in(words.strings(), self._vocabulary), 1)
            .fill_null(-1)
            .to_numpy()
        )
        ngram_starts, lengths, item_offsets = words.windows(window)
        suffix_ranks, counts = self._index.search(symbols, ngram_starts, lengths)

        # Identical n-grams match the same suffixes, so deduplicate them before locating.
        matched_indices = np.flatnonzero(counts)
        ngram_keys = (
            suffix_ranks[matched_indices] * (window + 1) + lengths[matched_indices]
        )
        _, first_indices, inverse = np.unique(
            ngram_keys, return_index=True, return_inverse=True
        )
        unique_ngrams = matched_indices[first_indices]
        match_starts = self._index.locate(
            concat_ranges(suffix_ranks[unique_ngrams], counts[unique_ngrams])
        )
        match_ngrams = offsets_to_row_indices(lengths_to_offsets(counts[unique_ngrams]))
        self._is_hit[
            concat_ranges(match_starts, lengths[unique_ngrams][match_ngrams])
        ] = True

        item_ids = items["item_id"].to_pylist()
        item_ids_by_ngram = [set() for _ in unique_ngrams]
        for ngram_index, item_index in zip(
            inverse, offsets_to_row_indices(item_offsets)[matched_indices]
        ):
            if item_ids[item_index] is not None:
                item_ids_by_ngram[ngram_index].add(item_ids[item_index])
        text_ngrams, offsets = distinct_per_row(
            self._text_at(match_starts), match_ngrams, len(self.item_ids)
        )
        for text_index, ngram_index in zip(
            offsets_to_row_indices(offsets).tolist(), text_ngrams.tolist()
        ):
            self.item_ids[text_index] |= item_ids_by_ngram[ngram_index]

    def _text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._text_starts, positions, side="right") - 1


def _store_benchmark_items(benchmark: DataFrame, window: int) -> SideTable:
    if window < 1:
        raise ValueError("a window has at least one word")
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text") != ""
    )
    return write_side_table(items_df.distinct(), "benchmark", _ITEMS_PER_BLOCK)


def _remove_spans(text: str, spans: list[dict]) -> str:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends))
