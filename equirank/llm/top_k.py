"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (PODS 2001). Queries
and candidates are hash-partitioned by id into bounded blocks, so duplicate vectors cause no skew.
Each task searches the sorted lists of a candidate block for a block of queries, and only each
query's top results per block are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equirank.session import shuffle_partitions
from equirank.sources.workspace import checkpoint

# The sorted lists are scanned in this many stages, with an early termination check after each.
_SCAN_STAGES = 16
_QUERIES_PER_STEP = 32


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x), or null if it is non-finite or overflows a long."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vec_col: str = "vector",
    skip_own_id: bool = True,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have integer ids and integer vectors; other columns are ignored. Ranks start at 1,
    and ties go to the smaller id. Shorter vectors are zero-padded. A row is dropped if its id, its
    vector or a component is null, or if its squared norm is at least 2 ** 63, since scores could
    then overflow a long. Rows with the same id are deduplicated, keeping the smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df, n_query_blocks = _assign_blocks(queries, id_col, vec_col, block_rows)
    candidate_df, n_blocks = _assign_blocks(candidates, id_col, vec_col, block_rows)
    query_tiles = f"explode(sequence(block * {n_blocks}, (block + 1) * {n_blocks} - 1))"
    candidate_tiles = (
        f"explode(sequence(block, {n_query_blocks * n_blocks - 1}L, {n_blocks}L))"
    )
    tiles_df = query_df.selectExpr(
        f"{query_tiles} AS tile", "true AS asks", "id", "vector"
    ).union(
        candidate_df.selectExpr(
            f"{candidate_tiles} AS tile", "false AS asks", "id", "vector"
        )
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k + skip_own_id)

    scores_df = (
        tiles_df.repartition(shuffle_partitions(tiles_df.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        (scores_df.filter("query_id != vec_id") if skip_own_id else scores_df)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _assign_blocks(
    df: DataFrame, id_col: str, vec_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    typed_df = df.select(F.col(id_col).cast("long"), F.col(vec_col).cast("array<long>"))
    norm_sq = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    valid_df = typed_df.toDF("id", "vector").filter(
        F.col("id").isNotNull() & (norm_sq < 2.0**63)
    )
    deduped_df = checkpoint(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))
    n_blocks = max(1, math.ceil(deduped_df.count() / block_rows))
    return (
        deduped_df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))),
        n_blocks,
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    lengths = pc.list_value_length(tile["vector"]).to_numpy()
    vectors = np.zeros((len(ids), max(lengths.max(), 1)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = pc.list_flatten(
        tile["vector"]
    )
    queries = vectors[is_query]
    candidates = vectors[~is_query]

    results = [np.empty((3, 0), np.int64)]
    for _, query_idx, cand_idx in find_top_k_candidates(queries, candidates, k):
        # Compute exact scores only for the few candidates that the bounds did not prune.
        scores = np.einsum("ij,ij->i", queries[query_idx], candidates[cand_idx])
        results.append(
            np.array([ids[is_query][query_idx], ids[~is_query][cand_idx], scores])
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def find_top_k_candidates(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (scan depth, query indices, candidate indices) for a superset of each query's top k.

    Each dimension is a list of the candidates' components sorted by descending magnitude, which
    supports query weights of either sign. The lists are only scanned sequentially. A candidate's
    scanned components give a partial score, and the remainder is bounded because no unread
    component exceeds the next entry of its list. A query terminates once fewer than 2k candidates
    have an upper bound at or above the kth largest lower bound, or once all such candidates have
    exact scores; ties are then broken by row order.
    """
    if not len(queries) or not len(candidates):
        return
    size = len(candidates)
    dimensions = np.arange(candidates.shape[1])
    k = min(k, size)
    dtype = _select_exact_dtype(queries, candidates)
    sort_idx = np.argsort(-np.abs(candidates), axis=0)
    sorted_values = np.take_along_axis(candidates, sort_idx, axis=0).astype(dtype)
    weights = queries.astype(dtype)
    seen = np.zeros(candidates.shape, dtype)
    unread = np.ones(candidates.shape, bool)

    pending, prev_depth = np.arange(len(queries)), 0
    for depth in sorted(
        {math.ceil(n * size / _SCAN_STAGES) for n in range(1, _SCAN_STAGES + 1)}
    ):
        if not len(pending):
            return
        seen[sort_idx[prev_depth:depth], dimensions] = sorted_values[prev_depth:depth]
        unread[sort_idx[prev_depth:depth], dimensions] = False
        unread_bounds = unread * np.abs(sorted_values[min(depth, size - 1)])
        prev_depth = depth
        unresolved = []
        while len(pending):
            batch, pending = np.split(pending, [_QUERIES_PER_STEP])
            partial = weights[batch] @ seen.T
            slack = np.abs(weights[batch]) @ unread_bounds.T
            done, query_idx, cand_idx = _check_early_termination(
                partial - slack, partial + slack, k
            )
            unresolved.append(batch[~done])
            yield depth, batch[done][query_idx], cand_idx
            # If most bounds are still too loose, scanning deeper is cheaper than recomputing
            # bounds for the remaining queries.
            if done.mean() < 0.5:
                break
        pending = np.concatenate([pending, *unresolved])


def _check_early_termination(lower: np.ndarray, upper: np.ndarray, k: int):
    """Return a mask of queries that can terminate, and their candidates (fewer than 2k each)."""
    cutoff = np.partition(lower, -k, axis=1)[:, [-k]]
    viable = upper >= cutoff
    done = (viable.sum(axis=1) < 2 * k) | ~(viable & (upper > lower)).any(axis=1)
    query_idx, cand_idx = np.nonzero(viable[done])
    rows = np.flatnonzero(done)[query_idx]
    # Only exact scores count as ties, so a candidate that may score lower cannot displace one.
    is_tie = (upper[rows, cand_idx] == cutoff[rows, 0]) & (
        lower[rows, cand_idx] == cutoff[rows, 0]
    )
    prior_ties = is_tie.cumsum() - is_tie
    keep_mask = ~is_tie | (
        prior_ties - prior_ties[np.searchsorted(query_idx, query_idx)] < k
    )
    return done, query_idx[keep_mask], cand_idx[keep_mask]


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that represents every score bound without rounding."""
    weights = np.abs(queries).astype(float)
    max_components = np.abs(candidates).max(axis=0)
    max_bound = (weights @ max_components).max()
    return (
        np.float32 if max_bound < 2**24 else np.float64 if max_bound < 2**52 else object
    )
