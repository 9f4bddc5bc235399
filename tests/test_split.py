"""Tests that train/test splits are exactly sized, grouped by household and deterministic."""

import pytest
from pyspark.sql import functions as F

from tests import brute_force as slow
from tests.support import collect_sorted_rows
from tillcast.operators.split import Split, assign_folds, compute_sample_size


def households(spark, count):
    """Return a skewed DataFrame of ``count`` households, where the first has half of the rows."""
    key = F.when(F.col("id") < count, F.col("id")).otherwise(0)
    return spark.range(2 * count).select(key.alias("household_key"))


def collect_distinct_keys(df):
    return {key for (key,) in df.distinct().collect()}


@pytest.mark.parametrize(
    ("n_keys", "size"), [(0, 0), (4, 3), (15, 10), (25, 18), (967, 677)]
)
def test_sample_size_rounds_half_to_even(n_keys, size):
    assert compute_sample_size(n_keys, 0.7) == size


def test_sample_size_rejects_fraction_above_one():
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_sample_size(10, 70)


@pytest.mark.parametrize(
    ("count", "fraction"), [(1, 0.7), (40, 0.0), (40, 1.0), (50_000, 0.7)]
)
def test_training_set_takes_first_keys_in_hash_order(spark, count, fraction):
    df = households(spark, count)
    split = Split.draw(df, fraction, seed=5)
    sorted_keys = slow.sort_keys_by_hash(range(count), seed=5)
    assert split.n_train == round(fraction * count)
    assert collect_distinct_keys(split.train(df)) == set(sorted_keys[: split.n_train])
    assert collect_distinct_keys(split.test(df)) == set(sorted_keys[split.n_train :])


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = households(spark, 200)
    split = Split.draw(df)
    assert Split.draw(df.repartition(13)) == split
    assert collect_distinct_keys(
        Split.draw(df, seed=1).train(df)
    ) != collect_distinct_keys(split.train(df))


def test_null_keys_are_assigned_to_test_set(spark):
    df = households(spark, 11).replace(3, None)
    split = Split.draw(df, fraction=1.0)
    assert split.n_train == 10
    assert collect_sorted_rows(split.test(df)) == [(None,)]


def test_folds_differ_in_size_by_at_most_one(spark):
    fold_sizes_df = assign_folds(households(spark, 23), folds=5).groupBy("fold").count()
    assert collect_sorted_rows(fold_sizes_df) == [
        (0, 5),
        (1, 5),
        (2, 5),
        (3, 4),
        (4, 4),
    ]
