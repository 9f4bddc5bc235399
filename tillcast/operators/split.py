"""Seeded, exact-size household sampling, reproducible in any system that supports MD5.

Households are ordered by the MD5 hex digest of ``<seed>:<key>``. The order depends only on the
seed and the keys, so row order, partitioning and task retries cannot change a sample.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded
from tillcast.functions.predicates import all_not_null
from tillcast.operators.ranking import with_row_number
from tillcast.schema import HOUSEHOLD
from tillcast.session import checkpoint

TRAIN = "train"
TEST = "test"
DEFAULT_FRACTION = 0.7
DEFAULT_SEED = 42

_DIGEST_DIGITS = 32
_DIGITS_PER_PASS = 3


def sampling_hash(key: str, seed: int) -> Column:
    """Return the seeded MD5 hex digest that determines the sampling order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def compute_sample_size(n_keys: int, fraction: float) -> int:
    """Return the number of keys to sample from ``n_keys``, rounding half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    return round(fraction * n_keys)


@dataclass(frozen=True)
class Split:
    """A train/test split of households, represented by a boundary on their key hashes.

    A row's assignment depends only on its key, so applying a split needs no join or shuffle.
    """

    key: str
    seed: int
    n_train: int
    boundary: str

    @classmethod
    def draw(
        cls,
        df: DataFrame,
        fraction: float = DEFAULT_FRACTION,
        seed: int = DEFAULT_SEED,
        key: str = HOUSEHOLD,
    ) -> "Split":
        """Assign exactly ``fraction`` of the distinct keys in ``df`` to the training set.

        The boundary is found without sorting the keys: each pass extends the hash prefix by three
        hex digits, counts the keys per bucket and descends into the bucket containing the boundary.
        """
        digests = checkpoint(
            _keys(df, key).select(sampling_hash(key, seed).alias("digest"))
        )
        buckets = _count_digest_buckets(digests, "")
        n_train = compute_sample_size(sum(size for _, size in buckets), fraction)
        remaining, boundary = n_train, ""
        while remaining:
            prefix, size = buckets.pop()
            if size <= remaining:
                remaining = remaining - size
                boundary = prefix.ljust(_DIGEST_DIGITS, "f")
            else:
                buckets = _count_digest_buckets(digests, prefix)
        return cls(key, seed, n_train, boundary)

    def is_train(self) -> Column:
        """Return whether a row belongs to the training set. False for null keys."""
        return F.coalesce(
            sampling_hash(self.key, self.seed) <= self.boundary, F.lit(False)
        )

    def side(self) -> Column:
        """Return each row's split label, ``train`` or ``test``."""
        return F.when(self.is_train(), TRAIN).otherwise(TEST)

    def train(self, df: DataFrame) -> DataFrame:
        """Return the rows in the training set."""
        return df.filter(self.is_train())

    def test(self, df: DataFrame) -> DataFrame:
        """Return the rows in the test set."""
        return df.filter(~self.is_train())


def rank_keys_by_hash(
    df: DataFrame, seed: int = DEFAULT_SEED, key: str = HOUSEHOLD
) -> DataFrame:
    """Return each distinct key with its 1-based ``draw_rank``."""
    return with_row_number(_keys(df, key), "draw_rank", sampling_hash(key, seed), key)


def sample_keys(
    df: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = HOUSEHOLD,
) -> DataFrame:
    """Sample exactly ``fraction`` of the distinct keys without replacement, with their ranks."""
    ranked = rank_keys_by_hash(df, seed, key)
    return ranked.filter(
        F.col("draw_rank") <= compute_sample_size(ranked.count(), fraction)
    )


def assign_folds(
    df: DataFrame, folds: int, seed: int = DEFAULT_SEED, key: str = HOUSEHOLD
) -> DataFrame:
    """Assign distinct keys round-robin to 0-based folds whose sizes differ by at most one."""
    fold = ((F.col("draw_rank") - 1) % folds).cast("int")
    return rank_keys_by_hash(df, seed, key).select(key, fold.alias("fold"))


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).filter(all_not_null(key)).distinct()


def _count_digest_buckets(digests: DataFrame, prefix: str) -> list[tuple[str, int]]:
    """Return the prefix and size of each bucket under ``prefix``, in descending prefix order."""
    bucket = F.substring("digest", 1, len(prefix) + _DIGITS_PER_PASS)
    buckets = digests.filter(F.col("digest").startswith(prefix)).groupBy(bucket).count()
    return sorted(
        collect_bounded(buckets, 16**_DIGITS_PER_PASS, "digest buckets"), reverse=True
    )
