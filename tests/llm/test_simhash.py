"""Tests for SimHash fingerprints, pigeonring search and connected components."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    get_test_data_dir,
    read_test_rows,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import collect_sorted_rows
from tillcast.frames import create_local_df
from tillcast.llm.components import connected_components
from tillcast.llm.pigeonring import Chain, find_hamming_links
from tillcast.llm.queries import near_duplicates
from tillcast.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash


@pytest.mark.parametrize("size", [1, 3, 5])
def test_simhash_matches_reference_on_edge_cases(spark, size):
    rows = [*make_edge_case_rows(), (9, "a b c d"), (10, "A\x0bB\x0cC\x1cD É")]
    for text, fingerprint in (
        documents(spark, rows).select("text", simhash("text", size)).collect()
    ):
        assert fingerprint % 2**64 == brute_force.simhash(text, size)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_refined_chains_cover_every_combination_of_differing_bits(distance):
    for parent in (Chain(), Chain().refined(distance)[-1]):
        chains = parent.refined(distance)
        free_bits = [1 << bit for bit in range(64) if not parent.masks[0] >> bit & 1]
        for diff_mask in map(sum, combinations(free_bits, distance)):
            assert any(
                all(
                    (diff_mask & mask).bit_count() <= max_diffs
                    for max_diffs, mask in enumerate(chain.masks)
                )
                for chain in chains
            )


@pytest.mark.parametrize(
    "distance, max_bucket", [(0, 1024), (1, 8), (2, 32), (2, 1024), (3, 1024)]
)
def test_hamming_links_match_brute_force_components_with_skewed_buckets(
    spark, rng, distance, max_bucket
):
    values = {rng.getrandbits(64) for _ in range(200)}
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        bit_flips = (rng.sample(range(64), rng.randint(1, 5)) for _ in range(300))
        values |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = dict(enumerate(values))
    signed_rows = [
        (i, (value + 2**63) % 2**64 - 2**63) for i, value in fingerprints.items()
    ]
    fingerprints_df = create_local_df(
        spark, signed_rows, "doc_id long, fingerprint long"
    )
    links_df = find_hamming_links(
        fingerprints_df.select(F.struct("*").alias("node")), distance, max_bucket
    )
    roots = brute_force.find_component_roots(
        fingerprints, collect_sorted_rows(links_df, "a.doc_id", "b.doc_id")
    )
    assert roots == brute_force.hamming_components(fingerprints, distance)


def test_connected_components_on_path_and_star_graphs(either_plan, rng):
    path = rng.sample(range(30), 30)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 400)),
        (500, 500),
    ] * 2
    roots_df = connected_components(
        create_local_df(either_plan, edges, "a long, b long")
    )
    expected = brute_force.find_component_roots(range(501), edges)
    assert collect_sorted_rows(roots_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_near_duplicate_groups_handles_edge_cases(either_plan):
    groups_df = near_duplicate_groups(
        documents(either_plan, [*make_edge_case_rows(), (None, "one"), (9, "ONE")])
    )
    assert groups_df.count() == len(make_edge_case_rows()) + 2
    duplicates_df = groups_df.filter("NOT doc_id <=> component_id").select(
        "doc_id", "component_id"
    )
    assert set(duplicates_df.collect()) == {
        (2, 1),
        (3, 1),
        (None, -(2**63)),
        (9, -(2**63)),
    }


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark, rng):
    original = generate_prose(rng, 4000)
    duplicates = [(doc_id, original) for doc_id in range(100, 140)] + [
        (140, original + " and")
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, make_edge_case_rows() + duplicates)
    )
    expected_rows = {row for row in make_edge_case_rows() if row[0] not in (2, 3)} | {
        duplicates[0]
    }
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark):
    fingerprints = {
        i: brute_force.simhash(text)
        for i, text in read_test_rows("documents", "doc_id", "text")
    }
    roots = brute_force.hamming_components(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(near_duplicates(spark, get_test_data_dir())) == expected
