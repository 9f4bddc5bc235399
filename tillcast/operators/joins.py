"""Join helpers that broadcast based on measured size and handle skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillcast.frames import collect_bounded, union_all
from tillcast.functions.literals import nested_literal
from tillcast.functions.predicates import all_of

BROADCAST_LIMIT_KEY = "spark.tillcast.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
HASH_BUCKETS = 8192

# A bucket is salted once it exceeds this multiple of the average row count, which also means that
# replication grows the lookup table by at most a quarter.
_MAX_SKEW_FACTOR = 4
_SLOT_BYTES = 8
_WORD_BITS = 64
# Gives a false-positive rate of about 3% when the broadcast limit allows a Bloom filter this large.
_BITS_PER_KEY = 32


def hash_bucket(keys: Sequence[str]) -> Column:
    """Hash the key columns into one of ``HASH_BUCKETS`` buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(HASH_BUCKETS)).cast("int")


def count_rows_per_bucket(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Count rows per hash bucket, which reveals skew without shuffling the keys themselves."""
    counts_df = df.groupBy(hash_bucket(keys)).count()
    bucket_counts = dict(collect_bounded(counts_df, HASH_BUCKETS, "hash buckets"))
    return [bucket_counts.get(bucket, 0) for bucket in range(HASH_BUCKETS)]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a materialised DataFrame for broadcast if it fits, otherwise for a sort-merge join."""
    (can_broadcast,) = df.agg(_fits_broadcast(df)).first()
    return F.broadcast(df) if can_broadcast else df.hint("merge")


def filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], mostly_new: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``other_df`` (a left semi join).

    The min/max key range is pushed down to the scan for file skipping. The keys are broadcast if
    their measured size allows. If it does not and ``mostly_new`` is set, an extra pass over ``df``
    first prunes the keys outside its own range. If they are still too large, a Bloom filter limits
    the shuffle to rows that may match.
    """
    keys_df = other_df.select(*keys)
    min_max_aggs = [F.array(F.min(key), F.max(key)) for key in keys]
    can_broadcast, n_keys, *bounds = keys_df.agg(
        _fits_broadcast(keys_df), F.count("*"), *min_max_aggs
    ).first()
    df = df.filter(_is_within_bounds(keys, bounds))
    if not can_broadcast and mostly_new:
        keys_df = keys_df.filter(_is_within_bounds(keys, df.agg(*min_max_aggs).first()))
        can_broadcast, n_keys = keys_df.agg(
            _fits_broadcast(keys_df), F.count("*")
        ).first()
    if not can_broadcast:
        df, *_ = _split_by_bloom_filter(df, keys_df, keys, n_keys)
    keys_df = (
        F.broadcast(keys_df) if can_broadcast else keys_df.distinct().hint("merge")
    )
    return df.join(keys_df, list(keys), "left_semi")


def drop_outdated_rows(
    df: DataFrame, versions_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Drop rows for which ``versions_df`` has the same key and a greater ``order_col``.

    Both inputs should be materialised. The versions are broadcast if their measured size allows.
    Otherwise only the rows that pass a Bloom filter on the keys are shuffled and sorted, and a
    second scan passes the rest through.
    """
    key_conditions = [F.col(f"row.{key}") == F.col(f"later.{key}") for key in keys]
    join_conditions = [
        *key_conditions,
        F.col(f"later.{order_col}") > F.col(f"row.{order_col}"),
    ]
    can_broadcast, n_keys = versions_df.agg(
        _fits_broadcast(versions_df), F.count("*")
    ).first()
    candidates_df, *unmatched_dfs = (
        [df] if can_broadcast else _split_by_bloom_filter(df, versions_df, keys, n_keys)
    )
    hinted_df = F.broadcast(versions_df) if can_broadcast else versions_df.hint("merge")
    current_df = candidates_df.alias("row").join(
        hinted_df.alias("later"), join_conditions, "left_anti"
    )
    return union_all([*unmatched_dfs, current_df])


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialised table with unique keys: inner, left, left_semi or left_anti.

    The lookup table is broadcast if its measured size allows. Otherwise rows in skewed hash
    buckets are salted across several tasks, and only those buckets' lookup rows are replicated.
    """
    (can_broadcast,) = lookup_df.agg(_fits_broadcast(lookup_df)).first()
    if can_broadcast:
        return df.join(F.broadcast(lookup_df), list(keys), how)

    bucket_counts = count_rows_per_bucket(df, keys)
    skew_threshold = max(1, _MAX_SKEW_FACTOR * sum(bucket_counts) / HASH_BUCKETS)
    salts_per_bucket = nested_literal(
        [max(1, ceil(count / skew_threshold)) for count in bucket_counts], "array<int>"
    )
    n_salts = salts_per_bucket[hash_bucket(keys)]
    # The salt is deterministic: a retried task sees the same values and partition id.
    # Including the partition id also spreads out identical rows that dominate the table.
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), n_salts)
    key_casts = {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_lookup_df = (
        lookup_df.withColumns(key_casts)
        .withColumn("_salt", exploded_salts)
        .hint("merge")
    )
    return (
        df.withColumn("_salt", salt)
        .join(salted_lookup_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], n_keys: int
) -> list[DataFrame]:
    """Split ``df`` into rows that may match a key in ``keys_df``, followed by rows that cannot.

    Each of the ``n_keys`` keys sets one bit in a single-hash Bloom filter capped by the broadcast
    limit. A fuller filter gives more false positives; if no filter fits, ``[df]`` is returned.
    """
    max_words = _get_broadcast_limit(keys_df) // (3 * _SLOT_BYTES)
    n_words = min(max_words, ceil(n_keys * _BITS_PER_KEY / _WORD_BITS))
    if n_words < 1:
        return [df]
    # Cast to a common type, because equal values of different types can hash differently.
    common_schema = df.select(*keys).union(keys_df.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )
    word_index = F.pmod(F.shiftright(key_hash, _WORD_BITS.bit_length()), F.lit(n_words))
    bit_index = F.pmod(key_hash, F.lit(_WORD_BITS)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    might_match = F.getbit(F.zeroifnull("_bits"), bit_index) == 1
    return [
        joined_df.filter(condition).drop("_word", "_bits")
        for condition in (might_match, ~might_match)
    ]


def _is_within_bounds(keys: Sequence[str], bounds: Sequence[list]) -> Column:
    return all_of(
        F.col(key).between(*map(F.lit, min_max)) for key, min_max in zip(keys, bounds)
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _fits_broadcast(df: DataFrame) -> Column:
    """Build an aggregate that checks the uncompressed size against the broadcast limit."""
    limit = _get_broadcast_limit(df)
    return (
        F.zeroifnull(F.sum(_estimate_size_bytes(F.struct(*df.columns), df.schema)))
        <= limit
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a scalar, a struct or a numeric array."""
    slot_bytes = F.lit(_SLOT_BYTES)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, ArrayType):
        return slot_bytes * (F.zeroifnull(F.array_size(value)) + 3)
    return slot_bytes
