"""Column expressions that identify rows by file position or content hash."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_position() -> Column:
    """Return a sort key that orders rows by file path and line, regardless of input splits."""
    block_columns = ("_metadata.file_path", "_metadata.file_block_start")
    return F.struct(*block_columns, F.monotonically_increasing_id().alias("position"))


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash, as two 64-bit columns, that can be shuffled instead of ``columns``.

    The probability of any collision among a trillion distinct rows is about 1e-15. Spark's hash
    skips nulls, so a null flag for each column is hashed as well.
    """
    null_flags = [F.isnull(name) for name in columns]
    return [F.xxhash64(F.lit(salt), *null_flags, *columns) for salt in (0, 1)]
