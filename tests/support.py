"""Helpers for running Spark queries and their DuckDB reference SQL, and comparing the results."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession

from tillcast.operators.joins import BROADCAST_LIMIT_KEY
from tillcast.queries.catalog import discover_queries

QUERIES = discover_queries()


def _get_reference_sql(name: str) -> str | None:
    """Return the SQL constant named after the query from its sibling ``_sql`` module, if any."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[Row]
    types: list[str]

    def to_pandas(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=self.columns)


class CachedDataset:
    """A directory of Parquet tables with a cache of query results."""

    def __init__(
        self, spark: SparkSession, path: str, queries: Mapping[str, Callable] = QUERIES
    ):
        self.path = path
        self._queries = queries
        self._spark = spark
        self._results: dict[str, Future] = {}

    def prefetch(self, names: Iterable[str]) -> None:
        """Run uncached queries concurrently, since one query on small tables leaves most cores idle."""
        with ThreadPoolExecutor(6) as pool:
            for name in names:
                if name not in self._results:
                    self._results[name] = pool.submit(self._run, name)

    def result(self, name: str) -> QueryResult:
        self.prefetch([name])
        return self._results[name].result()

    def sql(self, query: str) -> duckdb.DuckDBPyConnection:
        """Run a query in an in-process DuckDB database with one view per table."""
        connection = duckdb.connect()
        for path in Path(self.path).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.execute(query)

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self.table_path(name))

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _run(self, name: str) -> QueryResult:
        df = self._queries[name](self._spark, self.path)
        return QueryResult(df.columns, df.collect(), [dtype for _, dtype in df.dtypes])


def make_large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session that mimics large-data plans by disabling broadcasts and partition coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def count_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the input records its jobs read, according to Spark's task metrics."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def count_records_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the shuffle records its jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted by their integer values first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats within a relative or absolute tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"


def assert_matches_sql(dataset: CachedDataset, name: str) -> None:
    """Assert that a query's column names, normalized types and rows match its reference SQL."""
    actual = dataset.result(name)
    expected = dataset.sql(REFERENCE_SQL[name])
    assert actual.columns == [column[0] for column in expected.description]
    assert list(map(_normalize_type, actual.types)) == [
        _normalize_type(column[1]) for column in expected.description
    ]
    assert_same_rows(actual.rows, expected.fetchall())


def read_csv_lines(directory: Path | str) -> tuple[str, list[str]]:
    """Return the header shared by all CSV part files in a directory and their sorted data lines."""
    parts = [part.read_text().splitlines() for part in Path(directory).glob("*.csv")]
    (header,) = {lines[0] for lines in parts}
    return header, sorted(line for lines in parts for line in lines[1:])


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _normalize_type(data_type: object) -> str:
    """Map a Spark or DuckDB type to a common name, ignoring integer width."""
    name = str(data_type).lower()
    type_aliases = {"varchar": "string", "double[]": "array<double>"}
    return "int" if "int" in name else type_aliases.get(name, name)


def _sort_rows(rows: Iterable) -> list[tuple]:
    def exact_values_first(row: tuple) -> tuple:
        return (
            [value for value in row if isinstance(value, int)],
            [
                str(v)
                for v in row
                if v is not None and not isinstance(v, int | float | list)
            ],
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=exact_values_first)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
