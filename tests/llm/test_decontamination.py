"""Tests for the FM-index and for detecting and removing benchmark contamination."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import build_benchmark_ngrams, measure_contamination
from tests.llm.corpus import (
    documents,
    get_test_data_dir,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import CachedDataset, assert_same_rows, collect_sorted_rows
from tillcast.frames import create_local_df
from tillcast.llm import decontamination
from tillcast.llm.decontamination import find_contamination, remove_contamination
from tillcast.llm.fm_index import FmIndex
from tillcast.llm.queries import benchmark_overlap
from tillcast.llm.queries_sql import BENCHMARK_OVERLAP


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), max_size=150),
    st.lists(st.integers(-1, 8), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_fm_index_matches_naive_search(symbols, pattern, sample_rate):
    index = FmIndex(np.array(symbols, np.int32), sample_rate)
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    occurrences = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == occurrences


@pytest.mark.parametrize("shard_bytes, items_per_block", [(1 << 20, 1000), (2000, 7)])
def test_find_contamination_matches_brute_force(
    spark, rng, monkeypatch, shard_bytes, items_per_block
):
    def generate_text(word_limit):
        words = rng.choices(
            ["a", "A", "b", "é", "É", "7", "😀x"], k=rng.randrange(word_limit)
        )
        return "".join(word + rng.choice([" ", "_", ", ", "\n"]) for word in words)

    monkeypatch.setattr(decontamination, "_ITEMS_PER_BLOCK", items_per_block)
    items = [(item_id, "7 b " + generate_text(6)) for item_id in range(25)]
    items += [
        (None, "one"),
        (30, None),
        (31, "?!"),
        (9, "two words"),
        (32, "q " * 50),
    ] * 2
    rows = (
        make_edge_case_rows()
        + [(doc_id, generate_text(60)) for doc_id in range(10, 200)]
        + [(200, "q " * 3000)]
    )
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 4, shard_bytes
    )
    ngrams = build_benchmark_ngrams(items, 4)
    assert_same_rows(
        result_df.collect(),
        [(i, *measure_contamination(text, ngrams)) for i, text in rows],
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, [(1, "x red"), (2, "fox y")], 1).sortWithinPartitions(
        "doc_id"
    )
    result_df = find_contamination(docs, benchmark(spark, [(1, "red fox")]))
    assert collect_sorted_rows(result_df, "n_hit") == [(0,), (0,)]


def test_removes_all_contamination_and_preserves_clean_rows(spark):
    contaminated_rows = [
        (20, "Où? Red fox runs, RED FOX RUNS! Là."),
        (21, "red fox; red fox runs runs end"),
    ]
    docs = documents(
        spark, [*make_edge_case_rows(), *contaminated_rows, (22, "Red fox runs.")]
    )
    cleaned_df = remove_contamination(docs, benchmark(spark, [(1, "red fox runs")]))
    expected_df = documents(
        spark, [*make_edge_case_rows(), (20, "Où? ! Là."), (21, " end")]
    )
    assert cleaned_df.columns == expected_df.columns and collect_sorted_rows(
        cleaned_df
    ) == collect_sorted_rows(expected_df)


def test_handles_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert result_df.collect() == [(1, 2, 0, [], [])]


def test_benchmark_overlap_matches_reference_sql(spark):
    actual = benchmark_overlap(spark, get_test_data_dir()).collect()
    assert any(row.contaminated for row in actual)
    assert_same_rows(
        actual,
        CachedDataset(spark, get_test_data_dir()).sql(BENCHMARK_OVERLAP).fetchall(),
    )
