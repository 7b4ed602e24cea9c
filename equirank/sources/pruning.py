"""Prune table scans by pushing down small sets of keys as predicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys to push down to a scan. Larger sets touch most files anyway.
MAX_PUSHDOWN_KEYS = 1000


def collect_distinct_if_small(df: DataFrame, column: str) -> list | None:
    """Return the column's distinct values, or None if there are more than `MAX_PUSHDOWN_KEYS`."""
    rows = df.select(column).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    return [value for (value,) in rows] if len(rows) <= MAX_PUSHDOWN_KEYS else None


def build_pruning_filter(keys_df: DataFrame, *columns: str) -> Column:
    """Build a filter that keeps a superset of the rows matching `keys_df` on `columns`.

    Small value sets become IN predicates, which let Parquet skip files, row groups and pages.
    This only reduces I/O: the caller must still join to get the exact matches.
    """
    condition = F.lit(True)
    for column in columns:
        if (values := collect_distinct_if_small(keys_df, column)) is not None:
            condition &= F.col(column).isin(values)
    return condition
