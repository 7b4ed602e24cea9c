"""Encode strings as partition directory names that are safe on any file system and in any locale.

Values in canonical form are used as is. Others are sanitized and suffixed with a hash of the full
value, so `BRK/B`, `brk.b` and `BRK.B` don't collide. The data files store the original value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def symbol_partition_key(symbol: Column) -> Column:
    """Return the partition directory name for a symbol. The canonical form is upper case."""
    return _encode_partition_value(
        symbol, plain=r"\A[A-Z0-9]{1,24}([.-][A-Z0-9]{1,8})?\z"
    )


def universe_partition_key(universe: Column) -> Column:
    """Return the partition directory name for a universe. The canonical form is lower case."""
    return _encode_partition_value(universe, plain=r"\A[a-z0-9_-]{1,64}\z")


def _encode_partition_value(value: Column, plain: str) -> Column:
    sanitized = F.regexp_replace(F.left(value, F.lit(24)), "[^A-Za-z0-9]", "_")
    return F.when(value.rlike(plain), value).otherwise(
        F.concat_ws("~", sanitized, F.md5(value))
    )
