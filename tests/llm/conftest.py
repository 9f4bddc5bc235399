"""Fixtures for the corpus operators."""

import random

import pytest

from tests.support import make_large_scale_session


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(spark, request):
    """Return a Spark session, parametrised to use either broadcast joins or shuffle joins."""
    return spark if request.param == "broadcast" else make_large_scale_session(spark)


@pytest.fixture
def rng():
    return random.Random(1)
