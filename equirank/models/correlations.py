"""Pearson correlation for every pair of columns, using pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.sources.local_rows import create_local_dataframe

# Column statistics over pairwise-complete rows, and the operation that merges partial results.
_MERGE_OPS = {
    "n": "sum",
    "sum": "sum",
    "square": "sum",
    "product": "sum",
    "min": "min",
    "max": "max",
}
_NUMPY_MERGE_OPS = {"sum": np.add, "min": np.minimum, "max": np.maximum}

_CORRELATION_SQL = """
    IF(max_a > min_a AND max_b > min_b,
       try_divide(
           n_a * product_a - sum_a * sum_b,
           sqrt(greatest((n_a * square_a - sum_a * sum_a) * (n_a * square_b - sum_b * sum_b), 0D))
       ),
       NULL)
"""


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return one row per pair of `cols`, with `n_pairs` and `correlation`.

    Hundreds of `corr` aggregates would overwhelm code generation, so each partition is aggregated
    with a few matrix products. Intended for scaled columns, whose means are close to 0.
    """
    cols = sorted(cols)
    stat_ops = {
        f"{name}_{side}": op for name, op in _MERGE_OPS.items() for side in "ab"
    }
    schema = ", ".join(
        ["a bigint", "b bigint", *[f"{name} double" for name in stat_ops]]
    )
    correlation = F.expr(_CORRELATION_SQL)
    # An all-null row leaves the statistics unchanged but emits every pair even for empty input.
    null_df = create_local_dataframe(
        df.sparkSession, [([None] * len(cols),)], "vector array<double>"
    )
    return (
        df.selectExpr(f"array({', '.join(cols)}) AS vector")
        .unionByName(null_df)
        .mapInArrow(_summarise_pairs, schema)
        .groupBy("a", "b")
        .agg(*[F.expr(f"{op}({name}) AS {name}") for name, op in stat_ops.items()])
        .select(
            F.lit(cols)[F.col("a")].alias("column_a"),
            F.lit(cols)[F.col("b")].alias("column_b"),
            F.col("n_a").cast("bigint").alias("n_pairs"),
            (correlation / F.greatest(F.abs(correlation), F.lit(1.0))).alias(
                "correlation"
            ),
        )
    )


def _summarise_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        values = (
            batch["vector"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        for name, matrix in _compute_pair_statistics(values).items():
            merge = _NUMPY_MERGE_OPS[_MERGE_OPS[name]]
            totals[name] = merge(totals[name], matrix) if name in totals else matrix
    if totals:
        a, b = np.triu_indices(len(totals["n"]), 1)
        columns = {"a": a, "b": b}
        for name in _MERGE_OPS:
            columns |= {
                f"{name}_a": totals[name][a, b],
                f"{name}_b": totals[name][b, a],
            }
        yield pa.record_batch(columns)


def _compute_pair_statistics(values: np.ndarray) -> dict[str, np.ndarray]:
    """Return matrices whose entry (i, j) aggregates column i over rows with i and j non-null."""
    is_valid = ~np.isnan(values)
    indicators = is_valid.astype(float)
    zero_filled = np.where(is_valid, values, 0.0)
    # Columns with the same null mask select the same rows, so compute min and max once per mask.
    min_max_cache = {}
    for mask in is_valid.T:
        if mask.tobytes() not in min_max_cache:
            valid_rows = values[mask]
            col_mins = np.fmin.reduce(valid_rows, initial=np.inf)
            min_max_cache[mask.tobytes()] = col_mins, np.fmax.reduce(
                valid_rows, initial=-np.inf
            )
    mins, maxs = zip(*[min_max_cache[mask.tobytes()] for mask in is_valid.T])
    return {
        "n": indicators.T @ indicators,
        "sum": zero_filled.T @ indicators,
        "square": (zero_filled * zero_filled).T @ indicators,
        "product": zero_filled.T @ zero_filled,
        "min": np.column_stack(mins),
        "max": np.column_stack(maxs),
    }
