"""Near-duplicate detection with ProbMinHash signatures, LSH banding and exact verification.

1. Compute each text's fingerprint and signature in one scan. Exact duplicates become one node.
2. Bucket the nodes that agree on a whole band of the signature. Only ids are shuffled.
3. Connect nodes that share a bucket and have similar enough signatures into candidate groups.
4. Fetch the texts of candidate group members only, and cluster them by exact similarity.

Steps 3 and 4 use `linking`, so no bucket or group has to fit in a task or materialize its pairs.
Pages generated from one template create large buckets without being near-duplicates. Counting
each page's unique shingles proves this in linear time, so comparisons between them are pruned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.llm.columns import map_texts, sanitize_utf8
from equirank.llm.linking import Matcher, connect_matches
from equirank.llm.probminhash import ExactComparer, Shingles
from equirank.llm.storage import checkpoint_and_compact
from equirank.llm.text_arrays import CharacterTables
from equirank.operators.joins import prepare_lookup_table

# Above this many blocks per bucket, counting shingles is cheaper than comparing all block pairs.
_LARGE_BUCKET_BLOCKS = 4
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity, banding and block size settings for near-duplicate detection.

    With the defaults, the false negative rate is about 7 in a million for a pair at the threshold,
    and about 1 in 100 million at a similarity of 0.85. The block sizes bound a task's memory and
    do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 40
    band_registers: int = 6
    block_rows: int = 256
    block_bytes: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(vars(self).values()) <= 0:
            raise ValueError(
                "all settings must be positive, and the threshold at most 1"
            )

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.band_registers

    @property
    def remote_share(self) -> float:
        """Cutoff for the weight fraction in unique shingles. Two texts above it cannot match.

        If both texts have a unique fraction p, their similarity is at most (1 - p) / (1 + p).
        """
        return (1 - self.threshold) / (1 + self.threshold) + _ROUNDING_TOLERANCE

    def plausible(self, signatures: Sequence[bytes]) -> Matcher:
        """Build a signature matcher that allows five standard deviations below the threshold."""
        expected = self.threshold * self.n_registers
        min_matches = expected - 5 * math.sqrt(expected * (1 - self.threshold))
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            -1, self.n_registers
        )
        return lambda row, candidates: candidates[
            (matrix[candidates] == matrix[row]).sum(axis=1) >= min_matches
        ]


def cluster_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    settings: NearDuplicateSettings = NearDuplicateSettings(),
) -> DataFrame:
    """Map each row's integer `doc_id` to `class_id`, the smallest id in its near-duplicate cluster.

    Two texts are near-duplicates if the probability Jaccard similarity of all their word shingles,
    weighted by count, is greater than or equal to the threshold. Case and whitespace type are
    ignored. A text shorter than one shingle, even an empty one, is a duplicate of texts with the
    same words. A null text forms a singleton cluster, and a null id gets a null `class_id`. Rows
    that share an id count as one document and each produce a row. Other columns are ignored.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("node"), sanitize_utf8(text).alias("text")
    )
    sketches = checkpoint_and_compact(_compute_sketches(texts, settings))
    distinct_sketches = checkpoint_and_compact(
        sketches.dropna()
        .groupBy("fingerprint", "signature")
        .agg(F.min("node").alias("node"))
    )
    candidates = _with_remote_flag(
        checkpoint_and_compact(_find_bucket_candidates(distinct_sketches, settings)),
        texts,
        settings,
    )
    roots = _verify_candidate_groups(
        texts, _build_candidate_groups(candidates, settings), settings
    )

    # Checkpoint both sides of the final join so AQE can split partitions skewed by duplicates.
    clusters = checkpoint_and_compact(
        distinct_sketches.join(roots, "node", "left").selectExpr(
            "fingerprint", "nvl(root, node) AS root"
        )
    )
    is_eligible = F.col("node").isNotNull() & F.col("fingerprint").isNotNull()
    clustered = (
        sketches.filter(is_eligible)
        .join(clusters, "fingerprint")
        .select("node", "root")
    )
    singletons = sketches.filter(~is_eligible).select(
        "node", F.col("node").alias("root")
    )
    return clustered.union(singletons).toDF("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    settings: NearDuplicateSettings = NearDuplicateSettings(),
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    See `cluster_near_duplicates`. Rows with the same id and text are deduplicated. All rows with
    a null id are kept.
    """
    duplicate_summary = checkpoint_and_compact(
        cluster_near_duplicates(docs, doc_id, text, settings)
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = class_id) AS stays"), F.count("*").alias("n_rows")
        )
        .filter("doc_id IS NOT NULL AND (NOT stays OR n_rows > 1)")
    )
    duplicate_ids = prepare_lookup_table(duplicate_summary.select("doc_id"))
    unique_docs = docs.join(
        duplicate_ids, docs[doc_id] == duplicate_ids["doc_id"], "left_anti"
    )
    if duplicate_summary.filter("stays").isEmpty():
        return unique_docs
    repeated_root_ids = prepare_lookup_table(
        duplicate_summary.filter("stays").select("doc_id")
    )
    repeated_root_docs = docs.join(
        repeated_root_ids, docs[doc_id] == repeated_root_ids["doc_id"], "left_semi"
    )
    return unique_docs.union(repeated_root_docs.dropDuplicates([doc_id, text]))


def _compute_sketches(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def make_kernel():
        char_tables = CharacterTables()

        def sketch_batch(batch: pa.Array) -> Sequence:
            values = batch.to_pylist()
            shingles = Shingles.of(values, settings.shingle_words, char_tables)
            fingerprints = [
                None if v is None else fp
                for v, fp in zip(values, shingles.fingerprints())
            ]
            return fingerprints, [
                row.tobytes() for row in shingles.signatures(settings.n_registers)
            ]

        return sketch_batch

    sketch = map_texts(
        [F.col("text")], make_kernel, "fingerprint binary, signature binary"
    )
    return texts.select("node", sketch.alias("sketch")).select("node", "sketch.*")


def _find_bucket_candidates(
    distinct_sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Find the nodes that share LSH `buckets`.

    `largest` is the size of a node's largest bucket, and `centrality` the sum of its bucket sizes.
    """
    width = settings.band_registers
    band_keys = [
        f"xxhash64({band}, substring(signature, {band * width + 1}, {width}))"
        for band in range(settings.n_bands)
    ]
    banded = distinct_sketches.selectExpr(
        "node", f"explode(array({', '.join(band_keys)})) AS bucket"
    )
    # Very similar texts collide in most bands, so deduplicate buckets with identical members.
    shared_buckets = checkpoint_and_compact(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .filter("size > 1")
        .groupBy("members", "size")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )
    return (
        banded.join(prepare_lookup_table(shared_buckets), "bucket")
        .groupBy("node")
        .agg(
            F.collect_set("bucket").alias("buckets"),
            F.max("size").alias("largest"),
            F.sum("size").alias("centrality"),
        )
        .join(distinct_sketches.select("node", "signature"), "node")
    )


def _with_remote_flag(
    candidates: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Add the `remote` flag by running `find_remote_nodes` on the members of large buckets."""
    large_bucket_nodes = candidates.filter(
        F.col("largest") > _LARGE_BUCKET_BLOCKS * settings.block_rows
    )
    if large_bucket_nodes.isEmpty():
        return candidates.withColumn("remote", F.lit(False))
    members = texts.dropna().join(
        prepare_lookup_table(large_bucket_nodes.select("node")), "node", "left_semi"
    )
    remote_nodes = prepare_lookup_table(
        find_remote_nodes(members, settings).withColumn("remote", F.lit(True))
    )
    return candidates.join(remote_nodes, "node", "left").fillna(False, ["remote"])


def find_remote_nodes(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return each `node` whose `text` has so many unique shingles that no two such nodes can match.

    Each shingle is aggregated to its min and max owner before the shuffle, which avoids hot keys.
    """

    def make_kernel():
        char_tables = CharacterTables()

        def compute_shingle_weights(batch: pa.Array) -> Sequence:
            shingles = Shingles.of(
                batch.to_pylist(), settings.shingle_words, char_tables
            )
            columns = shingles.hashes.view(np.int64), shingles.shares()
            return [
                pa.ListArray.from_arrays(shingles.offsets, values) for values in columns
            ]

        return compute_shingle_weights

    shingle_weights = map_texts(
        [F.col("text")], make_kernel, "shingles array<long>, shares array<double>"
    )
    # Append a zero-weight sentinel shingle so a text with no unique shingles is still counted.
    entries = "arrays_zip(array_append(weighed.shingles, owner), array_append(weighed.shares, 0D))"
    return (
        texts.select(
            "node",
            F.xxhash64("node", "text").alias("owner"),
            shingle_weights.alias("weighed"),
        )
        .selectExpr("node", "owner", f"inline({entries}) AS (shingle, share)")
        .groupBy("shingle")
        .agg(
            *[F.min(n).alias(n) for n in ("node", "owner", "share")],
            F.max("owner").alias("last"),
        )
        .filter(F.col("owner") == F.col("last"))
        .groupBy("node", "owner")
        .agg(F.sum("share").alias("share"))
        .groupBy("node")
        .agg(F.min("share").alias("share"))
        .filter(F.col("share") > settings.remote_share)
        .select("node")
    )


def _build_candidate_groups(
    candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Assign each `node` with potential near-duplicates to a `group` that contains all of them."""
    passthrough_cols = ["node", "centrality", "remote"]
    members = candidates.selectExpr(
        "explode(buckets) AS group", *passthrough_cols, "1 AS cost", "signature"
    )
    roots = connect_matches(
        members, ["signature"], lambda: settings.plausible, settings.block_rows
    )
    return checkpoint_and_compact(
        candidates.join(roots, "node").selectExpr("root AS group", *passthrough_cols)
    )


def _verify_candidate_groups(
    texts: DataFrame, candidate_groups: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def matcher_factory():
        char_tables = CharacterTables()

        def build_matcher(values: Sequence[str]) -> Matcher:
            shingles = Shingles.of(values, settings.shingle_words, char_tables)
            return ExactComparer(shingles, settings.threshold).matches

        return build_matcher

    min_cost = math.ceil(settings.block_bytes / settings.block_rows)
    cost = F.greatest(F.octet_length("text"), F.lit(min_cost))
    members = texts.dropna().join(prepare_lookup_table(candidate_groups), "node")
    members = checkpoint_and_compact(members.distinct().withColumn("cost", cost))
    return connect_matches(members, ["text"], matcher_factory, settings.block_bytes)
