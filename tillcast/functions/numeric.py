"""Numeric column expressions for scoring and reporting."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.5


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability. Extreme values saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def clamp_to_finite(value: Column) -> Column:
    """Clamp infinities to the finite range so that opposite-sign overflows do not sum to NaN."""
    return F.signum(value) * F.least(F.abs(value), F.lit(sys.float_info.max))


def classify(probability: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 at or above the threshold, 0 below it, and null for a null probability."""
    return (probability >= threshold).cast("int")


def round_to_significant_digits(value: Column, digits: int) -> Column:
    """Round ``value`` to ``digits`` significant digits using half-even rounding."""
    scale = F.pow(10.0, digits - 1 - F.floor(F.log10(F.abs(value))))
    # Scaling can shift an exact tie by one ULP; the inner bround corrects that error.
    return F.when(value == 0, 0.0).otherwise(
        F.bround(F.bround(value * scale, 11)) / scale
    )
