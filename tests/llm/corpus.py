"""Helpers for building small test corpora with edge-case rows. All text here is synthetic."""

import os
import random

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.frames import create_local_df

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "fingerprint",
        "component_id",
        "spans",
        "row",
        "block",
        "label",
        "tags",
        "order",
    ),
    *(
        "range",
        "start",
        "ids",
        "digest",
        "payload",
        "signatures",
        "count",
        "_salt",
        "a.b",
    ),
)


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "vor", "ni", "zu", "pa"]
    words = []
    for _ in range(n_words):
        rank = int(10 ** rng.uniform(0, 3.5))
        punctuation = rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0]
        words.append(
            "".join(syllables[int(digit)] for digit in str(rank)) + punctuation
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, short, non-ASCII and very long texts with extreme, duplicate and null ids."""
    rng = random.Random(0)
    duplicate_row = (7, generate_prose(rng, 40))
    return [
        (3, None),
        (1, ""),
        (2, " \t\n"),
        (-(2**63), "One"),
        (2**63 - 1, "Two WORDS"),
        (
            5,
            "İstanbul ΟΔΟΣ 😀 e\u0301\x00\u00a0漢字\r\n\r\n<|endoftext|> it's  over\u2028.",
        ),
        (6, generate_prose(rng, 60_000)),
        duplicate_row,
        duplicate_row,
        (None, generate_prose(rng, 30)),
        (8, "x" * 20_000),
    ]


def documents(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Build a repartitioned DataFrame from (doc_id, text) rows, adding the conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string"), n_partitions
    )


def with_conflicting_columns(df: DataFrame, n_partitions: int = 3) -> DataFrame:
    extra_cols = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return df.select("*", *extra_cols).repartition(n_partitions)


def failing_once(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing a retry by failing each task at the end of its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def get_test_data_dir(name: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_test_rows(table: str, *columns: str, dataset: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_test_data_dir(dataset)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
