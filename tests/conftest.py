"""Shared fixtures: the Spark session and the datasets that queries are tested against."""

import os
from functools import cache

import pytest

from tests import messy_tables
from tests.support import QUERIES, CachedDataset, make_large_scale_session
from tillcast.session import build_session

PROVIDED_DATASETS = {"small": "sf0.001", "medium": "sf0.01"}
GENERATED_DATASETS = {
    "messy": lambda tables: tables,
    "large": lambda tables: tables,
    "empty": messy_tables.with_empty_data_tables,
    "modelless": messy_tables.with_empty_model_tables,
    "short": lambda tables: messy_tables.remap_days(tables, lambda day: 650 + day % 27),
    "undated": lambda tables: messy_tables.remap_days(tables, lambda day: None),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return a local Spark session that retries failed tasks, as a cluster would."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On tables this small the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folder_named(spark, tmp_path_factory, request):
    """Return a cached dataset factory that prefetches the queries named in the selected tests."""

    @cache
    def get_dataset(kind: str) -> CachedDataset:
        if kind in PROVIDED_DATASETS:
            path = os.path.join(os.environ["TEST_DATA_DIR"], PROVIDED_DATASETS[kind])
        else:
            tables = GENERATED_DATASETS[kind](messy_tables.build(seed=7))
            path = messy_tables.write(tables, tmp_path_factory.mktemp(kind))
        tests = [
            item.name
            for item in request.session.items
            if kind in item.name.partition("[")[2]
        ]
        dataset = CachedDataset(
            make_large_scale_session(spark) if kind == "large" else spark, path
        )
        dataset.prefetch(
            name for name in QUERIES if any(name in test for test in tests)
        )
        return dataset

    return get_dataset


@pytest.fixture
def data(folder_named, request) -> CachedDataset:
    """Return the dataset selected by indirect parametrisation, defaulting to ``messy``."""
    return folder_named(getattr(request, "param", "messy"))
