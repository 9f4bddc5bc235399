"""Row predicates and the labels derived from them."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN = "plain"
DEMOGRAPHIC = "demographic"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def cohort() -> Column:
    """Return a panel row's cohort: demographic if marital status is non-null, otherwise plain."""
    return F.when(F.col("marital_status_code").isNull(), PLAIN).otherwise(DEMOGRAPHIC)
