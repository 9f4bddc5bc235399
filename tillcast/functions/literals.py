"""Array and map literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of any size in a single call. Catalyst constant-folds the result."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
