"""Hilbert curve sharding, so that a filter on any clustering column skips most files.

Each column is quantized by exact rank, which spreads skewed and string columns evenly over the
grid. Rows are range-sorted by the Hilbert index of their grid cell and then by id, so a hot cell
spans many tasks. The sorted rows are then split into equal-sized shards.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equirank.llm.columns import unpack_with_struct_fields
from equirank.operators.ordering import with_position
from equirank.sources.workspace import checkpoint

MAX_BITS = 16


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of grid cells, given as one coordinate array per dimension.

    This follows Skilling, "Programming the Hilbert Curve" (2004): undo the rotations and
    reflections of each level, interleave the bits, and decode the result as a Gray code.
    """
    axes = np.array(cells, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ (axis >> level)) & 1
    return index


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    id_col: str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Add each row's `curve_index`, zero-based `shard` and consecutive `slot` within the shard.

    `dimensions` are numeric, string or datetime columns, each bucketed into 2 ** `bits` cells.
    Shard sizes differ by at most one row. Nulls sort first and NaNs last. Ties on the curve are
    broken by `id_col`, and duplicate rows get consecutive positions. Existing columns with the
    output names are replaced.
    """
    if (
        n_shards < 1
        or not 1 <= bits <= MAX_BITS
        or not 1 <= bits * len(dimensions) <= 63
    ):
        raise ValueError(
            f"need a shard, 1 to {MAX_BITS} bits a dimension and 63 at most in all"
        )
    dim_cols = [F.col(name).alias(f"_{i}") for i, name in enumerate(dimensions)]
    grids = [
        _build_quantile_grid(df.select(col).toDF("value"), bits) for col in dim_cols
    ]

    @F.arrow_udf("long")
    def curve_index(points: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(list(map(_cells, points.flatten(), grids)), bits))

    indexed_df = df.select(F.struct("*"), curve_index(F.struct(*dim_cols)), id_col)
    indexed_df = indexed_df.toDF("row", "curve_index", "id")
    ranked_df = with_position(
        indexed_df, [], ["curve_index", "id"], "position", "n_rows"
    )
    sharded_df = ranked_df.withColumn(
        "shard", F.expr(f"int(position * {n_shards} DIV n_rows)")
    )
    slot = F.expr(
        f"position - (shard * n_rows + {n_shards - 1}) DIV {n_shards} AS slot"
    )
    return unpack_with_struct_fields(sharded_df, F.struct("curve_index", "shard", slot))


def write_shards(
    sharded_df: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Write the output of `assign_shards` to a new folder, one contiguous curve range per file.

    Returns each `file` with its `shard`, its `n_rows` and the `min_` and `max_` of each dimension.
    Parquet stores the same statistics, which let filtered reads skip files that cannot match.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(folder)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)
    min_max_aggs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    file_path = written_df.metadataColumn("_metadata")["file_path"].alias("file")
    return written_df.groupBy(file_path, "shard").agg(
        F.count("*").alias("n_rows"), *min_max_aggs
    )


def _build_quantile_grid(values: DataFrame, bits: int) -> pa.Table:
    """Return the `lowest` value of each non-empty `cell`, sorted by cell (up to 2 ** `bits` rows).

    A value's cell is determined by its midrank among all rows. Values are counted first and ranked
    within range partitions, so neither a hot value nor high cardinality overloads a single task.
    """
    counts_df = (
        values.filter("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
    )
    ranged_df = counts_df.repartitionByRange("value")
    partitioned_df = checkpoint(ranged_df.withColumn("piece", F.spark_partition_id()))
    sizes_df = partitioned_df.groupBy("piece").agg(F.sum("n").alias("size"))
    offsets_df = sizes_df.selectExpr(
        "piece",
        "sum(size) OVER (ORDER BY piece) - size AS earlier",
        "sum(size) OVER () AS total",
    )
    running_count = F.sum("n").over(Window.partitionBy("piece").orderBy("value"))
    midrank = F.col("earlier") + running_count - F.col("n") / 2
    return (
        partitioned_df.join(F.broadcast(offsets_df), "piece")
        .select(F.floor(midrank * 2**bits / F.col("total")).alias("cell"), "value")
        .groupBy("cell")
        .agg(F.min("value").alias("lowest"))
        .toArrow()
        .sort_by("cell")
    )


def _cells(values: pa.Array, grid: pa.Table) -> np.ndarray:
    cells = np.zeros(len(values), np.int64)
    non_null = values.drop_null().to_numpy(zero_copy_only=False)
    grid_idx = np.searchsorted(grid["lowest"].to_numpy(), non_null, "right") - 1
    cells[values.is_valid().to_numpy(zero_copy_only=False)] = grid["cell"].to_numpy()[
        grid_idx
    ]
    return cells
