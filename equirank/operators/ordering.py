"""Ordered window operations that scale to groups of any size.

A Spark window processes each group in one task, which does not scale to a date's cross-section or
a high-volume user or symbol. These functions range-partition by group keys and sort order instead,
splitting a large group into consecutive chunks of manageable size. Only one summary row per chunk
goes through a window over the whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equirank.sources.workspace import checkpoint

SortOrder = Sequence[Column | str]


def _range_partition_rows(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition `df`, adding the chunk ID `_piece` and `_row`, consecutive within a chunk.

    A chunk is one group's rows in one partition. Range bounds are sampled, so the result is
    checkpointed to keep chunks stable across reads. Structs compare null fields as equal, so null
    keys form a group like any other.
    """
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered = checkpoint(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _partition",
            "monotonically_increasing_id() AS _row",
        )
    )
    return numbered.select(
        *df.columns, "_row", F.struct(*keys, "_partition").alias("_piece")
    )


def _group_partitions_window(keys: Sequence[str]):
    return Window.partitionBy(*[f"_piece.{key}" for key in keys]).orderBy(
        "_piece._partition"
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    position_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add a zero-based row number per group and, if `size_col` is given, the group's row count.

    Without keys the whole table is one group. Ties in `order_by` are broken arbitrarily.
    """
    chunks = _range_partition_rows(df, keys, order_by)
    group_window = _group_partitions_window(keys)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        chunks.groupBy("_piece")
        .agg(F.count("*").alias("_count"), F.max("_row").alias("_last_row"))
        .select(
            "_piece",
            (F.sum("_count").over(group_window) - 1 - F.col("_last_row")).alias(
                "_shift"
            ),
            F.sum("_count").over(full_window).alias("_size"),
        )
    )
    if not keys:
        # A single group has one offset per partition, so this is always small enough to broadcast.
        offsets = F.broadcast(offsets)
    new_cols = [(F.col("_row") + F.col("_shift")).alias(position_col)]
    if size_col is not None:
        new_cols.append(F.col("_size").alias(size_col))
    return chunks.join(offsets, "_piece").select(*df.columns, *new_cols)


def with_previous_values(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **values: Column
) -> DataFrame:
    """Add the last non-null value of each named expression over the group's preceding rows."""
    chunks = _range_partition_rows(df, keys, order_by).withColumns(values)
    preceding_chunks = _group_partitions_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_values = [
        F.max_by(name, F.when(F.isnotnull(name), F.col("_row"))) for name in values
    ]
    prev_values = [
        F.last(name, ignorenulls=True).over(preceding_chunks).alias(name)
        for name in values
    ]
    carryover = (
        chunks.groupBy("_piece")
        .agg(*last_values)
        .toDF("_piece", *values)
        .select("_piece", *prev_values)
    )
    local_values = {
        name: F.last(name, ignorenulls=True).over(_preceding_rows_window())
        for name in values
    }
    return (
        chunks.withColumns(local_values)
        .join(carryover.select("_piece", F.struct(*values).alias("_carried")), "_piece")
        .select(*df.columns, *[F.coalesce(n, f"_carried.{n}").alias(n) for n in values])
    )


def with_exclusive_cumsum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `value_col` per group, excluding the current row."""
    chunks = _range_partition_rows(df, keys, order_by)
    preceding_chunks = _group_partitions_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_sums = chunks.groupBy("_piece").agg(F.sum(value_col).alias(value_col))
    offsets = chunk_sums.select(
        "_piece", F.sum(value_col).over(preceding_chunks).alias("_carried")
    )
    return (
        chunks.withColumn("_local", F.sum(value_col).over(_preceding_rows_window()))
        .join(offsets, "_piece")
        .select(
            *df.columns,
            (F.zeroifnull("_carried") + F.zeroifnull("_local")).alias(output_col),
        )
    )


def _preceding_rows_window():
    return (
        Window.partitionBy("_piece")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
