"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Growing from n to n + 1 shards moves about 1 / (n + 1) of the rows, all to the new shard.
"""

from collections import Counter
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded, create_local_df
from tillcast.functions.literals import nested_literal
from tillcast.session import materialize, get_shuffle_partitions

# Multiplier of the linear congruential generator in the published algorithm.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)
_ORDER_BITS = 31
_CELL_COLUMNS = ["start", "salt"]
_MIN_CELL_ROWS = 1000


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key, in about ln(``n_shards``) jumps per key."""
    shards = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        keys = keys * _LCG_MULTIPLIER + np.uint64(1)
        targets = (shards[active] + 1) * (2.0**31 / ((keys >> np.uint64(33)) + 1))
        in_range = targets < n_shards
        active, keys = active[in_range], keys[in_range]
        shards[active] = targets[in_range]
    return shards


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return a key's shard by applying jump hash to its XXH64 hash.

    The key is cast to string first, so its data type does not affect the result. All null keys map
    to the same shard.
    """
    if not 1 <= n_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(
        F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    )


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a gapless 0-based index within the shard.

    Slots are ordered by a hash of the ``identity`` columns, which shuffles each shard
    deterministically. Rows with equal ``identity`` values, including nulls, get consecutive slots.
    Each shard is range-partitioned into cells that are counted first and then numbered
    independently, so a large shard or hot key is not processed by a single task.
    """
    order_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit("slot"), *identity), 64 - _ORDER_BITS
    )
    position = (
        F.shiftleft(shard_for_key(key, n_shards).cast("long"), _ORDER_BITS) + order_hash
    )
    keyed = rows.select(position.alias("position"), F.struct("*").alias("row"))
    with_cells, max_cells = _assign_cells(keyed, n_shards)

    cell_sizes = sorted(
        collect_bounded(with_cells.groupBy(*_CELL_COLUMNS).count(), max_cells, "cells")
    )
    cells, next_slot = [], Counter()
    for cell_id, (start, salt, size) in enumerate(cell_sizes):
        shard = start >> _ORDER_BITS
        cells.append((start, salt, cell_id, shard, next_slot[shard]))
        next_slot[shard] += size
    schema = "start long, salt int, cell int, shard int, first_slot long"
    cell_lookup = F.broadcast(create_local_df(rows.sparkSession, cells, schema))
    joined = with_cells.join(cell_lookup, _CELL_COLUMNS, "left")

    cell_window = Window.partitionBy("cell").orderBy(
        "position", *(F.col("row")[c] for c in identity)
    )
    slot = (F.col("first_slot") + F.row_number().over(cell_window) - 1).alias("slot")
    data_columns = [
        F.col("row")[name].alias(name) for name in rows.drop("shard", "slot").columns
    ]
    return joined.repartitionById(max(len(cells), 1), "cell").select(
        *data_columns, "shard", slot
    )


def write_shards(
    rows: DataFrame, path: str, n_shards: int, **shard_options
) -> DataFrame:
    """Write the ``assign_shards`` output to a new ``path``, partitioned by shard; read it back."""
    sharded = assign_shards(rows, n_shards, **shard_options)
    sharded.write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(sharded.schema).parquet(path)


def find_reassigned_rows(
    rows: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return only the rows that move when shards are added, with their new ``shard``."""
    return rows.withColumn("shard", shard_for_key(key, new_n_shards)).filter(
        F.col("shard") >= n_shards
    )


def _assign_cells(df: DataFrame, n_shards: int) -> tuple[DataFrame, int]:
    """Assign each row to a cell, and return the rows with an upper bound on the cell count.

    A cell is a range of positions within one shard, beginning at ``start``. A hot position, one
    with more than a single task's share of the rows, gets its own range and is split by ``salt``.
    """
    position = F.col("position")
    n_tasks = get_shuffle_partitions(df.sparkSession)
    cells_per_shard = ceil(n_tasks / n_shards)
    start = position - position % 2**_ORDER_BITS % ceil(
        2**_ORDER_BITS / cells_per_shard
    )
    unsalted = df.withColumns({"start": start, "salt": F.lit(0)})

    capacity = max(_MIN_CELL_ROWS, df.count() / n_tasks)
    hot_positions_df = df.groupBy(position).count().filter(F.col("count") > capacity)
    hot_positions = collect_bounded(hot_positions_df, n_tasks, "frequent positions")
    if not hot_positions:
        return unsalted, n_shards * cells_per_shard

    salt_counts = [(pos, ceil(size / capacity)) for pos, size in hot_positions]
    salt_lookup = F.broadcast(
        create_local_df(df.sparkSession, salt_counts, "position long, n_salts int")
    )
    salt = F.pmod(F.hash(F.monotonically_increasing_id()), "n_salts")
    # Identical rows can't be salted deterministically; materialize so all passes and retries agree.
    hot_rows = materialize(
        unsalted.join(salt_lookup, "position").withColumn("salt", salt).drop("n_salts")
    )
    salted = unsalted.join(salt_lookup, "position", "left_anti").unionByName(hot_rows)
    bounds = nested_literal(
        [pos + step for pos, _ in hot_positions for step in (0, 1)], "array<bigint>"
    )
    lower_bound = F.array_max(F.filter(bounds, lambda bound: bound <= position))
    max_cells = n_shards * cells_per_shard + sum(count + 1 for _, count in salt_counts)
    return salted.withColumn("start", F.greatest("start", lower_bound)), max_cells
