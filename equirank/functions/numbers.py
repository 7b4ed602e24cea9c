"""Numeric expressions."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < math.inf, value)


def finite_columns(names: Iterable[str]) -> list[Column]:
    """Apply `finite_or_null` to each column, preserving its name."""
    return [finite_or_null(name).alias(name) for name in names]


def has_multiple_values(name: str) -> Column:
    """Aggregate function: check whether the column has more than one distinct value."""
    return F.max(name) > F.min(name)


def exact_stddev(name: str) -> Column:
    """Aggregate function: return the sample standard deviation, exactly 0 for constant values."""
    return F.when(has_multiple_values(name), F.stddev_samp(name)).when(
        F.count(name) > 1, 0.0
    )
