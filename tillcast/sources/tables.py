"""Read and write logs, panels and predictions as Parquet tables or CSV files with a header."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

from tillcast.frames import require_columns
from tillcast.functions.identity import file_position
from tillcast.schema import (
    COLUMN_TYPES,
    DOUBLED_QUOTES,
    LINE,
    MISSING_TOKENS,
    WEEK,
    WEEK_LABEL_PREFIX,
)
from tillcast.session import materialize
from tillcast.sources import exports, filesystem
from tillcast.sources.headers import column_name
from tillcast.sources.outputs import is_output, write_output

MAX_ROWS_PER_CSV = 2_000_000

_WRITE_OPTIONS = {
    **DOUBLED_QUOTES,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a nullValue that never occurs in the data, so an empty field is null and "" is an empty string.
_READ_OPTIONS = {
    **DOUBLED_QUOTES,
    "header": True,
    "nullValue": "\x00null\x00",
    "mode": "FAILFAST",
}
# multiLine makes files unsplittable, so enable it only for our own size-limited part files.
_MULTI_LINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file (optionally compressed) or a directory of CSV files."""
    if path.rstrip("/").endswith((".csv", ".csv.gz", ".csv.bz2")):
        return True
    return filesystem.count_matches(spark, f"{path}/*.{{csv,csv.gz,csv.bz2}}") > 0


def read_table(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    numeric: Collection[str] = (),
) -> DataFrame:
    """Read a CSV or Parquet table and validate required columns. See ``read_csv`` for ``numeric``.

    For a table of ingested exports, only the accepted lines are returned.
    """
    df = (
        read_csv(spark, path, numeric)
        if is_csv(spark, path)
        else spark.read.parquet(path)
    )
    require_columns(df, required)
    return exports.accepted(df) if exports.is_ingested(df) else df


def read_materialized_table(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Like ``read_table``, but materialize CSV as Parquet in the shared directory to parse it once."""
    df = read_table(spark, path, required)
    return materialize(df) if is_csv(spark, path) else df


def read_csv(
    spark: SparkSession,
    path: str,
    numeric: Collection[str] = (),
    only_typed: Collection[str] = COLUMN_TYPES,
) -> DataFrame:
    """Read a well-formed CSV log or panel with columns in any order.

    Known columns (or the subset in ``only_typed``) are cast by name, including the aliases in
    ``headers``, which avoids a schema inference pass. Other columns are strings unless listed in
    ``numeric``. ``NA`` and ``NaN`` are read as null, except in string columns written by
    ``write_csv``. If a log has no line IDs, ``line_id`` is derived from each line's file position.
    """
    is_own_output = is_output(spark, path, "csv")
    multi_line_options = _MULTI_LINE_OPTIONS if is_own_output else {}
    raw_df = spark.read.csv(
        path, enforceSchema=False, **multi_line_options, **_READ_OPTIONS
    )
    fields = {column_name(header): f"`{header}`" for header in raw_df.columns}
    if "week_label" in fields and WEEK not in fields:
        fields[WEEK] = f"replace({fields['week_label']}, '{WEEK_LABEL_PREFIX}')"

    types = dict.fromkeys(numeric, DoubleType()) | {
        name: COLUMN_TYPES[name] for name in only_typed
    }
    columns = {}
    for name, field in fields.items():
        is_string = types.get(name, StringType()) == StringType()
        value_sql = field if is_string else _numeric_cast_sql(field, types[name])
        if not (is_string and is_own_output):
            value_sql = (
                f"CASE WHEN {field} NOT IN {MISSING_TOKENS} THEN {value_sql} END"
            )
        columns[name] = F.expr(value_sql)
    if "basket_id" in columns and LINE not in columns:
        columns[LINE] = file_position()
    return raw_df.select(*(column.alias(name) for name, column in columns.items()))


def find_numeric_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the CSV ``columns`` that have no known type and contain only numbers or nulls."""
    untyped_cols = [name for name in columns if name not in COLUMN_TYPES]
    non_numeric_counts = [
        F.count(name) - F.count(F.col(name).try_cast("double")) for name in untyped_cols
    ]
    counts = df.agg(*non_numeric_counts).first() if untyped_cols else []
    return [name for name, count in zip(untyped_cols, counts) if not count]


def write_csv(
    rows: DataFrame, path: str, rows_per_file: int = MAX_ROWS_PER_CSV
) -> DataFrame:
    """Write CSV part files, overwriting any previous output, and return the data read back."""
    write_output(rows, path, "csv", maxRecordsPerFile=rows_per_file, **_WRITE_OPTIONS)
    has_string_cols = any(
        isinstance(field.dataType, StringType) for field in rows.schema
    )
    multi_line_options = _MULTI_LINE_OPTIONS if has_string_cols else {}
    return rows.sparkSession.read.csv(
        path, rows.schema, **multi_line_options, **_READ_OPTIONS
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and return the data read back."""
    write_output(rows, path, "parquet", partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _numeric_cast_sql(field: str, data_type: DataType) -> str:
    """Build SQL that casts ``field`` to ``data_type`` and fails the job on invalid values."""
    value_sql = field
    type_name = data_type.simpleString()
    if isinstance(data_type, IntegralType):
        # Tools without nullable integers write flags and counts as 1.0.
        value_sql = (
            f"if(endswith({field}, '.0'), left({field}, length({field}) - 2), {field})"
        )
    error_prefix = f"{field} must be of type {type_name}, not "
    return f"coalesce(try_cast({value_sql} AS {type_name}), raise_error({error_prefix!r} || {field}))"
