"""Tests for sequence packing with the sum-of-squares bin packing algorithm."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    documents,
    failing_once,
    get_test_data_dir,
    read_test_rows,
    make_edge_case_rows,
)
from tillcast.llm.packing import OpenWindows, Piece, fill_windows, pack_documents
from tillcast.llm.queries import packed_sequences
from tillcast.llm.tokenizing import TextEncoder, vocabulary_path

VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, vocabulary_path(VOCABULARY), end_id=1)


def make_pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.zeros(size, "<u4"))
        for doc_id, size in enumerate(sizes)
    ]


def get_piece_sizes(windows):
    return [[len(piece.ids) for piece in window] for window in windows]


def test_each_placement_minimises_sum_of_squares(rng):
    capacity, windows, level_counts = 12, OpenWindows(12), Counter()

    def simulate_placement(level, size):
        counts = level_counts - Counter([level]) + Counter([level + size])
        return Counter(
            {fill: count for fill, count in counts.items() if fill < capacity}
        )

    for piece in make_pieces(rng.choices(range(1, 13), k=600)):
        size = len(piece.ids)
        candidates = sorted(
            (level for level in [0, *level_counts] if level + size <= capacity),
            reverse=True,
        )
        best = min(
            candidates,
            key=lambda level: sum(
                n**2 for n in simulate_placement(level, size).values()
            ),
        )
        assert windows.best_level(size) == best
        windows.place(piece)
        level_counts = simulate_placement(best, size)


def test_placement_differs_from_best_fit():
    # Best fit would pack the 2 with the 6, creating a second window at fill level 8.
    windows = fill_windows(make_pieces([8, 6, 5, 2]), 9, max_padding=9, max_open=100)
    assert sorted(get_piece_sizes(windows)) == [[5, 2], [6], [8]]


def test_at_most_one_window_exceeds_max_padding():
    fill_levels = sorted(
        map(
            sum,
            get_piece_sizes(
                fill_windows(make_pieces([60] * 51), 100, 5, max_open=1000)
            ),
        )
    )
    assert (
        sum(fill_levels) == 60 * 51 and 95 <= fill_levels[1] and fill_levels[-1] <= 100
    )


def test_flushes_windows_when_max_open_is_reached():
    stream = iter(make_pieces([60] * 100))
    next(fill_windows(stream, 100, 5, max_open=10))
    assert len(list(stream)) == 90


def test_each_token_of_edge_case_rows_is_packed_exactly_once(spark, encoder):
    encoded_docs = {
        doc_id: token_ids(text, VOCABULARY, 1) for doc_id, text in make_edge_case_rows()
    }
    sequences = pack_documents(
        documents(spark, make_edge_case_rows()), encoder, 128, pad_id=9
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    seen = Counter()
    for _, n_tokens, ids, pieces in sequences:
        expected_ids = b""
        for doc_id, start, length, doc_tokens, offset in pieces:
            assert (4 * offset, 4 * doc_tokens) == (
                len(expected_ids),
                len(encoded_docs[doc_id]),
            )
            expected_ids += encoded_docs[doc_id][4 * start : 4 * (start + length)]
            seen.update((doc_id, pos) for pos in range(start, start + length))
        assert (
            ids == expected_ids + (9).to_bytes(4, "little") * (128 - n_tokens)
            and len(ids) == 4 * 128
        )
    assert seen == Counter(
        (i, pos)
        for i, _ in make_edge_case_rows()
        for pos in range(len(encoded_docs[i]) // 4)
    )


def test_packing_is_deterministic_across_task_retries(spark, encoder):
    packed_df = pack_documents(documents(spark, make_edge_case_rows()), encoder)
    assert failing_once(packed_df).collect() == packed_df.collect()


def test_empty_input_yields_no_sequences(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).collect() == []


def test_provided_dataset_packs_with_under_one_percent_padding(spark):
    rows = read_test_rows("documents", "doc_id", "text")
    encoded_docs = {doc_id: token_ids(text, VOCABULARY, 1) for doc_id, text in rows}
    doc_offsets = defaultdict(int)
    fill_levels = Counter()
    for piece in sorted(packed_sequences(spark, get_test_data_dir()).collect()):
        assert piece.start == doc_offsets[piece.doc_id]
        doc_offsets[piece.doc_id] += piece.length
        ids = encoded_docs[piece.doc_id][
            4 * piece.start : 4 * doc_offsets[piece.doc_id]
        ]
        assert piece.ids_crc32 == zlib.crc32(ids)
        fill_levels[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(ids) // 4 for doc_id, ids in encoded_docs.items()
    }
    assert max(
        fill_levels.values()
    ) == 2048 and fill_levels.total() > 0.99 * 2048 * len(fill_levels)
