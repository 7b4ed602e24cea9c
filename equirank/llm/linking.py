"""Cluster matching members within groups of any size, without materializing candidate pairs.

Each task compares the members of a bounded tile, skips pairs that are already connected, and
emits only a spanning forest. A group that is too large for one tile is split into blocks, and its
most central member (the anchor) is replicated to every block. Members that connect to the anchor
within their block are never compared with each other again, so a skewed group of similar members
takes linear work. Only the unmatched members are then compared across blocks, skipping pairs in
which both members are flagged `remote`. No match is missed.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equirank.llm.columns import iter_rows
from equirank.llm.storage import checkpoint_and_compact
from equirank.operators.components import (
    find_component_roots,
    find_local_component_roots,
)
from equirank.operators.joins import prepare_lookup_table
from equirank.session import shuffle_partitions

# Takes a row index and candidate row indices within a tile, and returns the matching candidates.
Matcher = Callable[[int, np.ndarray], np.ndarray]

# Called once per task. Returns a function that builds a matcher from a tile's payload columns.
MatcherFactory = Callable[[], Callable[..., Matcher]]

_TILE_KEY = ["group", "for_remote", "block", "stray_block"]
_LINKS_PER_TASK = 1_000_000


def connect_matches(
    members: DataFrame,
    payload_cols: Sequence[str],
    matcher_factory: MatcherFactory,
    block_cost: int,
) -> DataFrame:
    """Compute the connected components of the graph of matches within groups.

    `members` has the integer columns `group`, `node`, `centrality` and `cost`, the `remote` flag
    and `payload_cols`; it is scanned several times. Pairs of remote members may be skipped. A node
    may belong to many groups. The total cost of a block is roughly `block_cost`. Returns each
    matched `node` with the smallest node of its component as `root`.
    """
    n_blocks = F.ceil(F.sum("cost") / block_cost)
    anchor = F.max(F.struct("centrality", "node"))["node"]
    groups = checkpoint_and_compact(
        members.groupBy("group").agg(anchor.alias("anchor"), n_blocks.alias("n_blocks"))
    )
    with_anchor = members.join(groups, "group")
    is_anchor = F.col("node") == F.col("anchor")
    block_ids = F.when(is_anchor, _all_block_ids("n_blocks")).otherwise(
        F.array(_assign_block_id("n_blocks"))
    )
    with_block = with_anchor.select(
        "*", F.lit(False).alias("for_remote"), F.explode(block_ids).alias("block")
    )
    tiles = with_block.selectExpr(
        "*", "0 AS stray_block", "node AS label", "true AS asks", "true AS answers"
    )
    links = checkpoint_and_compact(
        _find_spanning_links(tiles, payload_cols, matcher_factory)
    )

    if not groups.filter("n_blocks > 1").isEmpty():
        labelled = with_anchor.filter("n_blocks > 1").join(
            links, ["group", "node"], "left"
        )
        labelled = checkpoint_and_compact(
            labelled.withColumn("label", F.coalesce("root", "node"))
        )
        cross_block_links = _find_spanning_links(
            build_unmatched_tiles(labelled, block_cost), payload_cols, matcher_factory
        )
        links = links.union(checkpoint_and_compact(cross_block_links))
    return connected_components(links.select("node", "root"))


def connected_components(
    links: DataFrame, links_per_task: int = _LINKS_PER_TASK
) -> DataFrame:
    """Return each link endpoint as `node`, with the smallest node of its component as `root`.

    Each task first contracts a bounded partition of the links into star graphs. Further shuffles
    are needed only for components that span several partitions.
    """
    n_partitions = max(1, math.ceil(links.count() / links_per_task))
    star_edges = checkpoint_and_compact(
        links.repartition(n_partitions).mapInArrow(
            _contract_edges, "node long, root long"
        )
    )
    if n_partitions == 1:
        return star_edges
    roots = checkpoint_and_compact(
        find_component_roots(star_edges.filter("root < node"))
    )
    return roots.union(roots.selectExpr("root AS node", "root").distinct())


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(b.columns) for b in batches)]
    )
    nodes, endpoints = np.unique(links, return_inverse=True)
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes[find_local_component_roots(len(nodes), endpoints)],
        }
    )


def _assign_block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(n_blocks_col) - 1)


def build_unmatched_tiles(labelled: DataFrame, block_cost: int) -> DataFrame:
    """Pair each block of a group's unmatched members with each block of their candidate matches.

    Unmatched members (those not connected to the anchor) form the probe side, flagged `asks`, and
    their candidates are flagged `answers`. A non-remote probe is compared with all members, so a
    remote probe only needs to be compared with members that are neither remote nor unmatched.
    """
    is_unmatched = F.col("label") != F.col("anchor")
    is_remote = F.col("remote")
    is_probe = F.col("asks")

    def make_role(for_remote: Column | bool, probe: bool) -> Column:
        return F.struct(
            F.lit(for_remote).alias("for_remote"), F.lit(probe).alias("asks")
        )

    def count_blocks(side: Column) -> Column:
        return F.ceil(F.sum(F.when(side, F.col("cost"))) / block_cost)

    def explode_block_ids(side: Column, count_col: str) -> Column:
        return F.explode(
            F.when(side, F.array(_assign_block_id(count_col))).otherwise(
                _all_block_ids(count_col)
            )
        )

    roles = F.array(
        make_role(for_remote=False, probe=False),
        F.when(~is_unmatched & ~is_remote, make_role(for_remote=True, probe=False)),
        F.when(is_unmatched, make_role(for_remote=is_remote, probe=True)),
    )
    with_role = labelled.drop("n_blocks").select("*", F.inline(F.array_compact(roles)))
    block_counts = with_role.groupBy("group", "for_remote").agg(
        count_blocks(~is_probe).alias("n_blocks"),
        count_blocks(is_probe).alias("n_stray_blocks"),
    )
    return (
        with_role.join(
            prepare_lookup_table(block_counts.dropna()), ["group", "for_remote"]
        )
        .withColumn("block", explode_block_ids(~is_probe, "n_blocks"))
        .withColumn("stray_block", explode_block_ids(is_probe, "n_stray_blocks"))
        .withColumn("answers", ~is_probe)
    )


def _find_spanning_links(
    tiles: DataFrame, payload_cols: Sequence[str], matcher_factory: MatcherFactory
) -> DataFrame:
    """Link each label (`node`) to the first label of its component within the tile (`root`)."""

    def iter_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int]]:
        build_matcher = matcher_factory()
        for (group, *_), rows in groupby(
            iter_rows(batches), lambda row: row[: len(_TILE_KEY)]
        ):
            labels, is_probe, is_candidate, *payload = list(zip(*rows))[
                len(_TILE_KEY) :
            ]
            for node, root in _connect_tile(
                labels, is_probe, is_candidate, build_matcher(*payload)
            ):
                yield group, node, root

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links in batched(iter_partition_links(batches), 10_000):
            yield pa.record_batch(
                list(np.array(links, np.int64).T), ["group", "node", "root"]
            )

    return (
        tiles.repartition(shuffle_partitions(tiles.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(
            *_TILE_KEY, "answers", F.col("node") != F.col("anchor"), "node"
        )
        .select(*_TILE_KEY, "label", "asks", "answers", *payload_cols)
        .mapInArrow(link_tiles, "group long, node long, root long")
    )


def _connect_tile(
    labels: Sequence[int],
    is_probe: Sequence[bool],
    is_candidate: Sequence[bool],
    matcher: Matcher,
) -> list[tuple[int, int]]:
    """Compare each probe row with the later candidate rows that it is not yet connected to."""
    first_row_by_label = {}
    components = np.array(
        [first_row_by_label.setdefault(label, row) for row, label in enumerate(labels)]
    )
    pending = np.array(is_candidate)
    for row in np.flatnonzero(is_probe):
        pending[row] = False
        candidates = np.flatnonzero(pending & (components != components[row]))
        if len(candidates) and len(matches := matcher(row, candidates)):
            to_merge = np.zeros(len(components), bool)
            to_merge[components[matches]] = to_merge[components[row]] = True
            components[to_merge[components]] = to_merge.argmax()
    return [
        (label, labels[components[row]])
        for label, row in first_row_by_label.items()
        if components[row] != row
    ]
