"""Numeric string parsing and safe arithmetic that never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, greatest, lit, log10, try_divide, when

# Stricter than a cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal floats.
_DECIMAL_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def finite_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null. Allows a sign, an exponent and surrounding spaces."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER_PATTERN) & is_finite(value), value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (exp(-log_odds) + 1)


def damped_zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """Return ``log10(1 + z)`` for a value above the mean, and 0 for a lower or null value.

    The z-score is undefined without a positive standard deviation, so the raw value is log-scaled instead.
    """
    score = when(stddev > 0, (value - mean) / stddev).otherwise(value)
    return log10(greatest(score, lit(0.0)) + 1)
