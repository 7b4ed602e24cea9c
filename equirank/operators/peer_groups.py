"""Exact connected components of the graph linking symbols with highly similar returns.

Profiles are partitioned into cells around pivots, and cells are packed into regions. By the
triangle inequality for angular distance, a profile further from a pivot than the cell's radius
plus the threshold angle has no edge into that cell. Each profile therefore probes only the regions
that this bound cannot prune, and each pair of regions is compared in one direction. Pruning
depends on how tightly returns cluster: outlier profiles must still be compared with each other.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.operators.components import (
    find_component_roots,
    find_local_component_roots,
)
from equirank.operators.joins import prepare_lookup_table
from equirank.operators.similarity import BLOCK_SYMBOLS, to_dense_matrix
from equirank.sources.workspace import checkpoint

# These bound the number of pivots and cells, which are collected to the driver and broadcast.
_MAX_PIVOTS = 1024
_RING_RADIANS = 0.2

_SYMBOLS_PER_PIVOT = 4
_MIN_REGIONS = 8

# Covers floating-point error in angles and the rounding of cosines to nine decimals.
_ANGLE_MARGIN = 1e-4


def find_connected_components(
    profiles: DataFrame, min_similarity: float, block_size: int = BLOCK_SYMBOLS
) -> DataFrame:
    """Return each symbol's component, component size and degree in the similarity graph.

    Edges connect symbols with a similarity of at least `min_similarity`. Identical profiles are
    deduplicated first, and each block emits degrees and a spanning forest instead of its edges,
    so the output is linear in the size of a dense component.
    `profiles` is read repeatedly and should be checkpointed.
    """
    fingerprint = F.struct(F.xxhash64("days", "weights"), F.xxhash64("weights", "days"))
    fingerprinted = profiles.withColumn("fingerprint", fingerprint)
    deduplicated = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("symbol").alias("symbol"),
            F.count("*").alias("copies"),
            *[F.first(name).alias(name) for name in ("days", "weights")],
        )
    )
    probes = assign_candidate_regions(
        deduplicated.drop("fingerprint"), min_similarity, block_size
    )
    block_pairs = _build_block_pairs(probes, block_size).groupBy(
        "region", "visitor_block", "resident_block"
    )
    schema = "node string, root string, n_links bigint"
    forests = checkpoint(
        block_pairs.applyInPandas(
            lambda pdf: _compute_block_edges(pdf, min_similarity), schema
        )
    )

    nodes = checkpoint(
        deduplicated.selectExpr("fingerprint", "symbol AS node", "copies")
        .join(
            forests.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(
            find_component_roots(forests.where("root < node").select("node", "root")),
            "node",
            "left",
        )
        .selectExpr(
            "fingerprint",
            "copies",
            "coalesce(root, node) AS group_symbol",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    group_sizes = checkpoint(
        nodes.groupBy("group_symbol").agg(F.sum("copies").alias("group_size"))
    )
    return fingerprinted.join(
        nodes.join(group_sizes, "group_symbol"), "fingerprint"
    ).select("symbol", "group_symbol", "group_size", "n_links")


def assign_candidate_regions(
    profiles: DataFrame, min_similarity: float, block_size: int
) -> DataFrame:
    """Return one row per profile and candidate `region` that may contain a neighbour.

    `home` is the profile's own region. Only candidates with `region <= home` are returned.
    """
    n_profiles = profiles.count()
    sc = profiles.sparkSession.sparkContext
    if not n_profiles:
        return profiles.selectExpr("*", "0L AS home", "0L AS region")
    n_pivots = min(math.ceil(n_profiles / _SYMBOLS_PER_PIVOT), _MAX_PIVOTS)
    pivots = sc.broadcast(_sample_pivots(profiles, n_pivots, min_similarity))

    def compute_pivot_angles(batch: pd.DataFrame) -> np.ndarray:
        (days, vectors), (pivot_days, pivot_vectors) = (
            to_dense_matrix(batch),
            pivots.value,
        )
        _, day_idx, pivot_day_idx = np.intersect1d(
            days, pivot_days, return_indices=True
        )
        return np.arccos(
            (vectors[:, day_idx] @ pivot_vectors[:, pivot_day_idx].T).clip(-1, 1)
        )

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            angles = compute_pivot_angles(batch)
            # Bin by distance to the pivot so an outlier cannot inflate a tight cluster's radius.
            ring = (angles.min(axis=1) // _RING_RADIANS).astype(int)
            yield batch.assign(
                cell=ring * n_pivots + angles.argmin(axis=1), angle=angles.min(axis=1)
            )

    schema = f"{profiles.schema.toDDL()}, cell bigint, angle double"
    with_cells = checkpoint(profiles.mapInPandas(assign_cells, schema))
    cell_stats = with_cells.groupBy("cell").agg(
        F.max("angle").alias("radius"), F.count("*").alias("n")
    )
    cells = cell_stats.toArrow().to_pandas().set_index("cell").sort_index()
    capacity = min(math.ceil(0.9 * block_size), math.ceil(n_profiles / _MIN_REGIONS))
    cell_to_region = (cells["n"].cumsum() - cells["n"]) // capacity
    regions, region_starts = np.unique(cell_to_region, return_index=True)
    cell_pivots = cells.index.to_numpy() % n_pivots
    max_angles = cells["radius"].to_numpy() + math.acos(min_similarity) + _ANGLE_MARGIN

    def assign_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            home_regions = cell_to_region[batch["cell"]].to_numpy()
            candidate_regions = []
            for angles, home_region in zip(compute_pivot_angles(batch), home_regions):
                in_range = np.logical_or.reduceat(
                    angles[cell_pivots] <= max_angles, region_starts
                )
                candidate_regions.append(regions[in_range & (regions <= home_region)])
            yield batch.assign(home=home_regions, regions=candidate_regions)

    with_regions = with_cells.mapInPandas(
        assign_regions, f"{schema}, home bigint, regions array<bigint>"
    )
    return checkpoint(with_regions).selectExpr(
        *profiles.columns, "home", "explode(regions) AS region"
    )


def _sample_pivots(
    profiles: DataFrame, n_pivots: int, min_similarity: float
) -> tuple[np.ndarray, ...]:
    """Sample pivots by hash and return their days and vectors, with similar pivots adjacent."""
    sample = checkpoint(profiles.orderBy(F.xxhash64("symbol")).limit(n_pivots))
    days, vectors = to_dense_matrix(sample.toArrow().to_pandas())
    first_neighbours = (vectors @ vectors.T >= min_similarity).argmax(axis=1)
    return days, vectors[np.argsort(first_neighbours, kind="stable")]


def _build_block_pairs(probes: DataFrame, block_size: int) -> DataFrame:
    """Split each region's probes and members into bounded blocks and form their cross product."""
    members = probes.where("region = home").withColumn("visits", F.lit(False))
    block_counts = probes.groupBy("region").agg(
        F.ceil(F.count("*") / block_size).alias("visitor_blocks"),
        F.ceil(F.expr("count_if(region = home)") / block_size).alias("resident_blocks"),
    )
    own_block = "pmod(xxhash64(symbol), IF(visits, visitor_blocks, resident_blocks))"
    other_blocks = "sequence(0, IF(visits, resident_blocks, visitor_blocks) - 1)"
    return (
        members.union(probes.withColumn("visits", F.lit(True)))
        .join(prepare_lookup_table(block_counts), "region")
        .selectExpr("*", f"{own_block} AS own", f"explode({other_blocks}) AS other")
        .selectExpr(
            *members.columns,
            "IF(visits, own, other) AS visitor_block",
            "IF(visits, other, own) AS resident_block",
        )
    )


def _compute_block_edges(
    block_pair: pd.DataFrame, min_similarity: float
) -> pd.DataFrame:
    _, vectors = to_dense_matrix(block_pair)
    probe_idx = np.flatnonzero(block_pair["visits"])
    member_idx = np.flatnonzero(~block_pair["visits"])
    symbols, nodes = np.unique(block_pair["symbol"], return_inverse=True)
    adjacency = (vectors[probe_idx] @ vectors[member_idx].T).round(9) >= min_similarity
    # Members also probe their own region, so count those pairs in one direction only.
    is_member = (block_pair["home"] == block_pair["region"]).to_numpy()[probe_idx, None]
    left, right = np.nonzero(
        adjacency & (~is_member | (nodes[probe_idx, None] < nodes[member_idx]))
    )
    edges = np.array([probe_idx[left], member_idx[right]])
    copies = block_pair["copies"].to_numpy()[edges[::-1]]
    forest = pd.DataFrame(
        {
            "node": symbols,
            "root": symbols[find_local_component_roots(len(symbols), nodes[edges])],
            "n_links": np.bincount(
                nodes[edges].ravel(), copies.ravel(), len(symbols)
            ).astype(int),
        }
    )
    return forest[forest["n_links"] > 0]
