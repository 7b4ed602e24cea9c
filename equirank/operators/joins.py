"""Skew-resistant joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.session import shuffle_partitions
from equirank.sources.workspace import checkpoint

# Session config keys and their defaults. The default broadcast threshold fits 300 years of daily
# ranges for the 39 features, or 800,000 symbols.
BROADCAST_BYTES = "spark.equirank.broadcastBytes"
MATCHES_PER_TASK = "spark.equirank.matchesPerTask"
_DEFAULTS = {BROADCAST_BYTES: "64000000", MATCHES_PER_TASK: "5000000"}

_HASH_ENTRY_BYTES = 64
_ELEMENT_BYTES = 64

Transform = Callable[[DataFrame], DataFrame]


def _resolve_limit(df: DataFrame, config_key: str, override: int | None) -> int:
    configured = int(df.sparkSession.conf.get(config_key, _DEFAULTS[config_key]))
    return configured if override is None else override


def _fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the estimated hash table size of `df` is within the broadcast threshold.

    Supports strings, binary, fixed-width types, and arrays or maps of fixed-width types.
    """
    size_exprs = [f"{_HASH_ENTRY_BYTES + 8 * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith(("array", "map")):
            size_exprs.append(f"{_ELEMENT_BYTES}L * coalesce(cardinality({name}), 0)")
    n_bytes = df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return n_bytes <= _resolve_limit(df, BROADCAST_BYTES, max_bytes)


def prepare_lookup_table(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Checkpoint a lookup table and mark it for broadcast if it fits the size threshold.

    Larger tables get a sort-merge join hint, leaving skewed keys to adaptive query execution.
    """
    cached = checkpoint(df)
    return (
        F.broadcast(cached)
        if _fits_broadcast(cached, max_bytes)
        else cached.hint("merge")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_cols: Sequence[str],
    filter_early: bool = False,
) -> DataFrame:
    """Inner join with `lookup_df`, broadcasting it if it fits and salting hot keys otherwise.

    With `filter_early`, a broadcast lookup is also applied as a semi join, which drops unmatched
    rows at the scan, before any deduplication.
    """
    cached = checkpoint(lookup_df)
    if not _fits_broadcast(cached):
        return salted_join(df, cached.hint("merge"), keys, salt_cols)
    if filter_early:
        df = df.join(F.broadcast(cached), keys, "left_semi")
    return df.join(F.broadcast(cached), keys)


def filter_by_symbols(
    bars: DataFrame, symbols_df: DataFrame, max_bytes: int | None = None
) -> DataFrame:
    """Filter the deduplicated `bars` to the symbols in `symbols_df`.

    Spark pushes a semi join below the deduplication. That filters the scan for a small symbol
    list, but would shuffle every duplicate for a large one. An inner join is not pushed down.
    """
    symbols = checkpoint(symbols_df.select("symbol").distinct())
    if _fits_broadcast(symbols, max_bytes):
        return bars.join(F.broadcast(symbols), "symbol", "left_semi")
    return bars.join(symbols.hint("merge"), "symbol")


def anti_join(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti join on the columns of `excluded`, avoiding pushdown below a deduplication of `df`."""
    flagged = excluded.withColumn("_unwanted", F.lit(True))
    joined = df.join(flagged, excluded.columns, "left")
    return joined.filter("_unwanted IS NULL").select(*df.columns)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    salt_cols: Sequence[str],
    matches_per_task: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys.

    Adaptive query execution detects skew by input size, so it misses keys with a large output.
    This join counts the matches per key first. For each hot key, left rows are salted with a hash
    of `salt_cols` and right rows are replicated once per salt.
    """
    n_partitions = shuffle_partitions(left.sparkSession)
    matches_per_task = _resolve_limit(left, MATCHES_PER_TASK, matches_per_task)
    salts_per_key = F.least(
        F.ceil(F.col("_left") / matches_per_task * F.col("_right")), F.lit(n_partitions)
    )
    hot_keys = prepare_lookup_table(
        left.groupBy(*keys)
        .agg(F.count("*").alias("_left"))
        .join(right.groupBy(*keys).agg(F.count("*").alias("_right")), keys)
        .select(*keys, salts_per_key.alias("_salts"))
        .filter("_salts > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, keys)
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_left = left.join(hot_keys, keys, "left").select(
        *left.columns, F.pmod(F.xxhash64(*salt_cols), n_salts).alias("_salt")
    )
    replicated_right = right.join(hot_keys, keys, "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    # Repartition explicitly so a broadcast join or partition coalescing cannot undo the salting.
    join_keys = [*keys, "_salt"]
    joined = salted_left.repartition(n_partitions, *join_keys).join(
        replicated_right.repartition(n_partitions, *join_keys), join_keys
    )
    return joined.drop("_salt")


def apply_by_group_size(
    df: DataFrame, keys: list[str], threshold: int, small: Transform, large: Transform
) -> DataFrame:
    """Apply `small` to groups of at most `threshold` rows and `large` to the rest.

    This lets most groups use a cheap window, while the few oversized ones use a plan that splits
    them across tasks. Both transforms must return the same columns, and keys must not be null.
    """
    large_groups = prepare_lookup_table(
        df.groupBy(*keys).count().filter(F.col("count") > threshold).select(*keys)
    )
    if large_groups.isEmpty():
        return small(df)
    return small(df.join(large_groups, keys, "left_anti")).unionByName(
        large(df.join(large_groups, keys, "left_semi"))
    )
