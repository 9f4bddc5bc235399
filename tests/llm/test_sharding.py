"""Tests for sharding with jump consistent hashing."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    failing_once,
    get_test_data_dir,
    read_test_rows,
    make_edge_case_rows,
)
from tests.support import make_large_scale_session, collect_sorted_rows
from tillcast.llm.queries import document_shards
from tillcast.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)


def reference_jump_hash(key, n_shards):
    shard = next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = sorted(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize("n_shards", [1, 2, 16, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_reference(rng, n_shards):
    keys = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    shards = jump_hash(np.array(keys, np.uint64), n_shards)
    assert shards.tolist() == [reference_jump_hash(key, n_shards) for key in keys]


def test_adding_shard_rebalances_rows_only_to_new_shard(spark):
    df = spark.range(17_000).toDF("doc_id")
    before, after = (
        dict(collect_sorted_rows(assign_shards(df, n), "doc_id", "shard"))
        for n in (16, 17)
    )
    reassigned = {key: shard for key, shard in after.items() if shard != before[key]}
    assert set(reassigned.values()) == {16}
    assert all(880 < size < 1120 for size in Counter(after.values()).values())
    assert dict(collect_sorted_rows(find_reassigned_rows(df, 16, 17))) == reassigned


def test_slots_are_independent_of_partition_count(spark):
    large_session = make_large_scale_session(spark)
    large_session.conf.set("spark.sql.shuffle.partitions", 40)
    default_df, many_partitions_df = (
        assign_shards(session.range(2000).toDF("doc_id"), 3)
        for session in (spark, large_session)
    )
    assert_contiguous_slots(many_partitions_df.collect())
    assert collect_sorted_rows(default_df) == collect_sorted_rows(many_partitions_df)


def test_slot_assignment_spreads_hot_key_across_tasks(spark):
    df = spark.range(4000).selectExpr("id AS doc_id", "'one' AS source")
    sharded_rows = (
        assign_shards(df, 2, "source")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_contiguous_slots(sharded_rows)
    assert len({row.shard for row in sharded_rows}) == 1
    assert max(Counter(row.task for row in sharded_rows).values()) < 1200


@pytest.mark.parametrize("frequent", [None, 5])
def test_slot_assignment_spreads_duplicate_ids_across_tasks(spark, frequent):
    def collect_sharded_rows(n_partitions):
        session = make_large_scale_session(spark)
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        doc_id = (
            F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(frequent).alias("doc_id")
        )
        sharded_df = assign_shards(
            failing_once(session.range(0, 24_000, 1, 3).select(doc_id)), 2
        )
        return sharded_df.withColumn("task", F.spark_partition_id()).collect()

    multi_task_rows = collect_sharded_rows(20)
    single_task_rows = collect_sharded_rows(1)
    assert_contiguous_slots(multi_task_rows)
    assert max(Counter(row.task for row in multi_task_rows).values()) < 1500
    assert Counter(row[:3] for row in multi_task_rows) == Counter(
        row[:3] for row in single_task_rows
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_write_shards_preserves_rows_and_columns(spark, tmp_path, rows):
    input_df = documents(spark, rows)
    written_df = write_shards(
        input_df.withColumn("slot", F.lit("old")), f"{tmp_path}/shards", 2
    )
    assert_contiguous_slots(written_df.collect())
    assert Counter(written_df.drop("shard", "slot").collect()) == Counter(
        input_df.collect()
    )


def test_document_shards_query_matches_reference(spark):
    sharded_df = document_shards(spark, get_test_data_dir())
    assert_contiguous_slots(sharded_df.collect())
    expected = []
    for doc_id, text in read_test_rows("documents", "doc_id", "text"):
        shards = (
            reference_jump_hash(xxh64_intdigest(b"%d" % doc_id, 42), n)
            for n in (16, 17)
        )
        expected.append(
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key", *shards)
        )
    assert collect_sorted_rows(sharded_df.drop("slot")) == expected
