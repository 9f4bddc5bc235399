"""DataFrame helpers, mainly for moving small, bounded results to and from the driver."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a job on Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` that lists every missing column."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"missing columns: {', '.join(missing_columns)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
