"""Hamming-distance similarity search over 64-bit fingerprints, using the pigeonring principle.

Split the bits into a ring of m segments. If two fingerprints differ in at most t bits, there is a
starting segment from which every chain of l consecutive segments has at most l * t / m differing
bits (Qin and Xiao, 2018). With m = 2t + 1, the first two segments of that chain must match exactly,
so they serve as the shuffle key. Longer chains then prune the candidate pairs in each bucket before
the full Hamming distance check.

Fingerprints in the same bucket can differ only in their non-key bits. An oversized bucket can
therefore be split recursively with a new ring over those bits, without losing any edges.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded, union_all
from tillcast.functions.literals import nested_literal
from tillcast.llm.arrays import flatten_lists, offsets_to_row_indices
from tillcast.llm.components import merge_trees
from tillcast.operators.joins import lookup_join
from tillcast.session import checkpoint

FINGERPRINT_BITS = 64
_BUCKET_COLUMNS = ["chain", "key"]


@dataclass(frozen=True)
class Chain:
    """Bit masks for the chains that start at one ring segment.

    ``masks[b]`` covers the longest chain that allows ``b`` differing bits.
    """

    masks: tuple[int, ...] = (0,)

    def refined(self, max_distance: int) -> list["Chain"]:
        """Build a ring over this chain's non-key bits and return one child chain per segment."""
        n_segments = ring_size(max_distance)
        free_bits = [
            1 << bit for bit in range(FINGERPRINT_BITS) if not self.masks[0] >> bit & 1
        ]
        bounds = [len(free_bits) * i // n_segments for i in range(n_segments + 1)]
        ring = [sum(free_bits[begin:end]) for begin, end in zip(bounds, bounds[1:])]
        chains = []
        for start in range(n_segments):
            prefixes = enumerate(accumulate(ring[start:] + ring[:start]), 1)
            by_distance = {
                length * max_distance // n_segments: mask for length, mask in prefixes
            }
            chains.append(
                Chain(tuple(self.masks[0] | mask for mask in by_distance.values()))
            )
        return chains


def ring_size(max_distance: int) -> int:
    """Return the minimum segment count at which a two-segment chain must match exactly."""
    return 2 * max_distance + 1


def find_hamming_links(
    nodes: DataFrame, max_distance: int, max_bucket: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect fingerprints within ``max_distance`` bits.

    ``nodes`` must be a materialized DataFrame of ``node`` structs with distinct ``fingerprint``
    values. Each task emits a spanning forest, which has the same connected components as the full
    set of matching pairs. Buckets are limited to ``max_bucket`` nodes, unless too few non-key bits
    remain to split them again.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    capacity = max(max_bucket, 2 ** ring_size(max_distance))
    df = nodes.select("node", F.lit(0).alias("chain"))
    parents = {0: Chain()}
    edges = []
    while parents:
        df, chains = _assign_buckets(df, parents, max_distance)
        bucket_sizes = df.groupBy(*_BUCKET_COLUMNS).count()
        oversized = checkpoint(
            bucket_sizes.filter(F.col("count") > capacity).drop("count")
        )
        edges.append(
            _build_spanning_forest(
                lookup_join(df, oversized, _BUCKET_COLUMNS, "left_anti"), chains
            )
        )
        chain_ids = collect_bounded(
            oversized.select("chain").distinct(), len(chains), "chains"
        )
        parents = {chain_id: chains[chain_id] for (chain_id,) in chain_ids}
        if parents:
            df = checkpoint(lookup_join(df, oversized, _BUCKET_COLUMNS, "left_semi"))
    return union_all(edges)


def _assign_buckets(
    df: DataFrame, parents: dict[int, Chain], max_distance: int
) -> tuple[DataFrame, list[Chain]]:
    """Explode each row into one bucket per child of its current chain."""
    chains = []
    children = [[] for _ in range(max(parents) + 1)]
    for parent_id, parent in sorted(parents.items()):
        for chain in parent.refined(max_distance):
            signed_mask = int(np.uint64(chain.masks[0]).view(np.int64))
            children[parent_id].append({"chain": len(chains), "mask": signed_mask})
            chains.append(chain)
    child_chains = nested_literal(
        children, "array<array<struct<chain int, mask long>>>"
    )[F.col("chain")]
    key = F.col("node.fingerprint").bitwiseAND(F.col("mask"))
    exploded = df.select("node", F.inline(child_chains))
    return exploded.select("node", "chain", key.alias("key")), chains


def _build_spanning_forest(df: DataFrame, chains: Sequence[Chain]) -> DataFrame:
    masks = np.array([chain.masks for chain in chains], np.uint64)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, offsets = flatten_lists(batch["nodes"])
            fingerprints = nodes.field("fingerprint").to_numpy().view(np.uint64)
            roots = _find_bucket_roots(
                fingerprints, offsets, masks[batch["chain"].to_numpy()]
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"a": nodes.take(non_roots), "b": nodes.take(roots[non_roots])}
            )

    buckets = df.groupBy(*_BUCKET_COLUMNS).agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    multi_node_buckets = buckets.filter(F.size("nodes") > 1).select("chain", "nodes")
    node_type = df.schema["node"].dataType.simpleString()
    return multi_node_buckets.mapInArrow(emit_edges, f"a {node_type}, b {node_type}")


def _find_bucket_roots(
    fingerprints: np.ndarray, offsets: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component within its bucket."""
    bucket_ids = offsets_to_row_indices(offsets)
    roots = np.arange(len(bucket_ids))
    left = np.arange(len(bucket_ids))
    for gap in range(1, np.diff(offsets).max(initial=0)):
        left = left[left + gap < offsets[bucket_ids[left] + 1]]
        candidates = left[roots[left] != roots[left + gap]]
        # The last mask covers the whole ring, so only unpruned pairs get the full Hamming check.
        for distance in range(1, masks.shape[1]):
            diff_bits = fingerprints[candidates] ^ fingerprints[candidates + gap]
            candidates = candidates[
                np.bitwise_count(diff_bits & masks[bucket_ids[candidates], distance])
                <= distance
            ]
        merge_trees(roots, candidates, candidates + gap)
    return roots
