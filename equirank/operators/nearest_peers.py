"""Approximate nearest-neighbour search over symbols that shuffles sketches instead of profiles.

A sketch is a profile quantised to one byte per day. Each iteration rebuckets the sketches with
random-hyperplane LSH (Charikar, STOC 2002), then compares each symbol with its peers' peers
(NN-Descent; Dong et al., WWW 2011). Within a bucket, a symbol is compared with only one block of
bounded size. The search stops when nearly all top peers found in the new buckets were already
known; that fraction is a capture-recapture estimate of recall. Only the final candidates are
reranked using their full profiles.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equirank.operators.joins import prepare_lookup_table
from equirank.operators.similarity import BLOCK_SYMBOLS, to_dense_matrix
from equirank.sources.workspace import checkpoint

_TARGET_RECALL = 0.98

# Sketches have a cosine similarity error of about 0.001, so keep extra candidates for reranking.
_EXTRA_CANDIDATES = 3

# Initialise the search with random groups of at least this size so every symbol has enough peers.
_INITIAL_GROUP_SIZE = 64

_FIRST_TABLES, _MOST_TABLES = 4, 32
_SKETCH_SCHEMA = "symbol string, first_day int, levels binary"


def find_nearest_peers(
    profiles: DataFrame, n_peers: int, block_size: int = BLOCK_SYMBOLS
) -> DataFrame:
    """Return `n_peers` rows per symbol, each with a `peer`, rank `place` and exact `similarity`.

    `profiles` is read repeatedly and should be checkpointed.
    """
    sketches = checkpoint(profiles.mapInPandas(_compute_sketches, _SKETCH_SCHEMA))
    n_symbols = sketches.count()
    top_k = n_peers + _EXTRA_CANDIDATES
    n_planes = 1 + (n_symbols // block_size).bit_length()
    n_groups = max(1, n_symbols // max(_INITIAL_GROUP_SIZE, 8 * top_k))

    initial_blocks = sketches.withColumn(
        "block", F.pmod(F.xxhash64("symbol"), F.lit(n_groups))
    )
    candidates = checkpoint(
        _rank_peers(_find_top_peers_in_blocks(initial_blocks, ["block"], top_k), top_k)
    )
    for iteration in itertools.count():
        lsh_shape = (min(_FIRST_TABLES << iteration, _MOST_TABLES), n_planes)
        lsh_buckets = _assign_lsh_buckets(sketches, lsh_shape, seed=iteration)
        lsh_peers = checkpoint(
            _rank_peers(
                _find_top_peers_in_buckets(lsh_buckets, block_size, top_k), top_k
            )
        )
        previous = candidates
        candidates = checkpoint(_rank_peers(candidates.union(lsh_peers), top_k))
        if (
            _tie_aware_recall(
                candidates.where(F.col("place") <= n_peers), lsh_peers, previous
            )
            >= _TARGET_RECALL
        ):
            return _rank_peers(_with_exact_similarity(candidates, profiles), n_peers)
        neighbour_buckets = _build_neighbour_buckets(
            candidates, math.ceil(16 * top_k * n_symbols / block_size)
        )
        two_hop_peers = _find_top_peers_in_buckets(
            neighbour_buckets.join(sketches, "symbol"), block_size, top_k
        )
        candidates = checkpoint(
            _rank_peers(candidates.drop("place").unionByName(two_hop_peers), top_k)
        )


def _compute_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def quantise(days: np.ndarray, weights: np.ndarray) -> bytes:
        daily_weights = np.bincount(days - days[0], weights)
        return (
            np.rint(daily_weights * 127 / np.abs(weights).max())
            .astype(np.int8)
            .tobytes()
        )

    for batch in batches:
        quantised = list(map(quantise, batch["days"], batch["weights"]))
        yield batch[["symbol"]].assign(first_day=batch["days"].str[0], levels=quantised)


def _unpack_sketches(sketches: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    weights = [np.frombuffer(levels, np.int8) for levels in sketches["levels"]]
    days = [
        start + np.arange(len(w)) for start, w in zip(sketches["first_day"], weights)
    ]
    days, vectors = to_dense_matrix(pd.DataFrame({"days": days, "weights": weights}))
    return days, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_lsh_buckets(
    sketches: DataFrame, shape: tuple[int, int], seed: int
) -> DataFrame:
    """Return a row per sketch and hash table with its `bucket`. `shape` is (tables, planes)."""

    def hash_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bit_values = 1 << np.arange(shape[1])
        table_offsets = np.arange(shape[0]) << shape[1]
        for batch in batches:
            days, vectors = _unpack_sketches(batch)
            # Seed per day so all tasks use the same hyperplanes, whichever days they process.
            generators = [
                np.random.default_rng([seed, int(day) % 2**32]) for day in days
            ]
            normals = np.stack(
                [generator.standard_normal(shape) for generator in generators], 1
            )
            hashes = np.column_stack(
                [(vectors @ planes > 0) @ bit_values for planes in normals]
            )
            yield batch.assign(buckets=list(hashes + table_offsets))

    hashed = sketches.mapInPandas(
        hash_sketches, f"{_SKETCH_SCHEMA}, buckets array<bigint>"
    )
    return checkpoint(hashed).select(
        *sketches.columns, F.explode("buckets").alias("bucket")
    )


def _build_neighbour_buckets(candidates: DataFrame, n_buckets: int) -> DataFrame:
    """Bucket together symbols that share a neighbour, treating peer edges as undirected."""
    edges = candidates.selectExpr(
        "stack(2, symbol, peer, peer, symbol) AS (symbol, go_between)"
    )
    bucket = F.pmod(F.xxhash64("go_between"), F.lit(n_buckets)).alias("bucket")
    return checkpoint(edges.select("symbol", bucket).distinct())


def _find_top_peers_in_buckets(
    sketches: DataFrame, block_size: int, top_k: int
) -> DataFrame:
    """Split oversized buckets into blocks by hash, then apply `_find_top_peers_in_blocks`."""
    block_counts = sketches.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    block = F.pmod(F.xxhash64("symbol", "bucket"), F.coalesce("n_blocks", F.lit(1)))
    joined = sketches.join(
        prepare_lookup_table(block_counts.where("n_blocks > 1")), "bucket", "left"
    )
    return _find_top_peers_in_blocks(
        joined.withColumn("block", block), ["bucket", "block"], top_k
    )


def _find_top_peers_in_blocks(
    sketches: DataFrame, block_keys: list[str], top_k: int
) -> DataFrame:
    """Return each symbol's `top_k` peers within its block, with their sketch similarity."""
    schema = "symbol string, peer string, similarity double"
    return sketches.groupBy(*block_keys).applyInPandas(
        lambda pdf: _search_block(pdf, top_k), schema
    )


def _search_block(block: pd.DataFrame, top_k: int) -> pd.DataFrame:
    block = block.sort_values("symbol")
    _, vectors = _unpack_sketches(block)
    # Round so that identical profiles tie; argmax then breaks ties by symbol name.
    cosines = (vectors @ vectors.T).round(6)
    row_idx = np.arange(len(block))
    cosines[row_idx, row_idx] = -np.inf
    peers_by_rank = []
    for _ in range(top_k):
        best_idx = cosines.argmax(axis=1)
        peers = block["symbol"].to_numpy()[best_idx]
        peers_by_rank.append(
            block[["symbol"]].assign(peer=peers, similarity=cosines[row_idx, best_idx])
        )
        cosines[row_idx, best_idx] = -np.inf
    candidates = pd.concat(peers_by_rank)
    return candidates[np.isfinite(candidates["similarity"])]


def _rank_peers(candidates: DataFrame, top_k: int) -> DataFrame:
    rank_window = Window.partitionBy("symbol").orderBy(F.desc("similarity"), "peer")
    return (
        candidates.repartition("symbol")
        .groupBy("symbol", "peer")
        .agg(F.max("similarity").alias("similarity"))
        .select(
            "symbol",
            F.row_number().over(rank_window).alias("place"),
            "peer",
            "similarity",
        )
        .where(F.col("place") <= top_k)
    )


def _tie_aware_recall(
    top_peers: DataFrame, lsh_peers: DataFrame, previous: DataFrame
) -> float:
    """Estimate recall as the already known fraction of the `top_peers` found in `lsh_peers`.

    A peer counts as known if `previous` has a candidate of equal similarity for the same symbol.
    """
    recaptured = top_peers.join(lsh_peers, ["symbol", "peer"], "left_semi")
    known_scores = previous.select(
        "symbol", "similarity", F.lit(1).alias("was_known")
    ).distinct()
    flagged = recaptured.join(known_scores, ["symbol", "similarity"], "left")
    return flagged.agg(
        F.coalesce(F.avg(F.zeroifnull("was_known")), F.lit(1.0))
    ).first()[0]


def _with_exact_similarity(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    def compute_similarity(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left = batch[["days", "weights"]]
            right = batch[["peer_days", "peer_weights"]]
            _, vectors = to_dense_matrix(
                pd.concat([left, right.set_axis(left.columns, axis=1)])
            )
            similarity = np.einsum("ij,ij->i", *np.split(vectors, 2)).round(13)
            yield batch[["symbol", "peer"]].assign(similarity=similarity)

    peers = profiles.selectExpr(
        "symbol AS peer", "days AS peer_days", "weights AS peer_weights"
    )
    pairs = (
        candidates.select("symbol", "peer").join(peers, "peer").join(profiles, "symbol")
    )
    return pairs.mapInPandas(
        compute_similarity, "symbol string, peer string, similarity double"
    )
