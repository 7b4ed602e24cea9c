"""Tests for top-k search against brute-force inner products."""

import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equirank.llm import jobs
from equirank.llm.jobs_sql import NEAREST_EMBEDDINGS_SQL
from equirank.llm.top_k import find_top_k_candidates, top_inner_products
from equirank.sources.local_rows import create_local_dataframe
from tests.llm.support import run_sql, write_corpus
from tests.support import assert_same_rows, collect_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"
MATRICES = st.lists(
    st.lists(st.integers(-4, 4), min_size=3, max_size=3), min_size=1, max_size=40
)


@settings(deadline=None)
@given(
    MATRICES, MATRICES, st.integers(1, 6), st.sampled_from([1, 10**4 + 1, 10**8 + 1])
)
def test_pruning_retains_true_top_k(queries, candidates, k, scale):
    queries, candidates = (
        np.array(queries) * scale + 1,
        np.array(candidates) * scale - 1,
    )
    retained = {n: set() for n in range(len(queries))}
    for _, query_indices, candidate_indices in find_top_k_candidates(
        queries, candidates, k
    ):
        for query, candidate in zip(query_indices, candidate_indices):
            retained[query].add(candidate)
    for query, scores in enumerate(queries @ candidates.T):
        assert set(np.argsort(-scores, kind="stable")[:k]) <= retained[query]
        assert len(retained[query]) < 2 * k


def test_scan_stops_early_when_remaining_candidates_cannot_reach_top_k():
    candidates = np.random.default_rng(0).integers(-3, 4, (800, 8))
    candidates[:5] += 100
    ((depth, _, candidate_indices),) = find_top_k_candidates(
        np.ones((1, 8), np.int64), candidates, 5
    )
    assert depth <= 100 and candidate_indices.tolist() == [0, 1, 2, 3, 4]


def test_scan_stops_early_for_dense_vectors():
    vectors = np.floor(np.random.default_rng(3).normal(0, 8, (2_000, 64))).astype(
        np.int64
    )
    depths = np.zeros(100)
    retained = np.zeros((100, 2_000), bool)
    for depth, query_indices, candidate_indices in find_top_k_candidates(
        vectors[:100], vectors, 20
    ):
        depths[query_indices], retained[query_indices, candidate_indices] = depth, True
    true_top_k = np.argsort(-(vectors[:100] @ vectors.T), axis=1, kind="stable")[:, :20]
    assert np.take_along_axis(retained, true_top_k, axis=1).all()
    assert depths.max() < len(vectors)


def test_job_matches_reference_sql(spark, sample, tmp_path):
    vectors = np.random.default_rng(1).normal(0, 0.03, (90, 4)).tolist()
    vectors[20:24] = [
        None,
        [0.5, None, 0, 0],
        [math.nan, 0, 0, 0],
        [-math.inf, 0, 0, 0],
    ]
    vectors[40:75] = [[0.0] * 4, *[[-0.2, 0.2, 0.015625, -1e-9]] * 34]
    table = {
        "vec_id": range(-20, 70),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    for data_dir in (sample, write_corpus(tmp_path, embeddings=table)):
        expected = run_sql(data_dir, NEAREST_EMBEDDINGS_SQL)
        assert_same_rows(jobs.nearest_embeddings(spark, data_dir), expected)


def test_partially_scored_candidates_do_not_displace_ties(spark, tmp_path):
    # When query 0 terminates, ids 3 to 23 score exactly 12 and ids 1 and 2 have bounds [8, 12].
    quantized = [[1, 1], *[[10, 0]] * 2, *[[6, 6]] * 21, *[[2, 2]] * 344]
    embeddings = pa.array((np.array(quantized) / 64).tolist(), pa.list_(pa.float32()))
    table = {"vec_id": range(len(quantized)), "embedding": embeddings}
    data_dir = write_corpus(tmp_path, embeddings=table)
    expected = run_sql(data_dir, NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(jobs.nearest_embeddings(spark, data_dir), expected)


def test_blockwise_search_matches_brute_force(spark, as_if_large):
    vectors = np.random.default_rng(2).integers(-2, 3, (60, 3))
    df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    ).withColumn("block", F.lit("x"))
    expected = [
        (query, rank, candidate, scores[candidate])
        for query, scores in enumerate(vectors @ vectors.T)
        for rank, candidate in enumerate(np.argsort(-scores, kind="stable")[:4], 1)
    ]
    result = top_inner_products(df, df, 4, skip_own_id=False, block_rows=11)
    assert collect_tuples(result, "query_id", "rank") == expected


def test_edge_case_vectors_and_empty_tables(spark):
    rows = [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [4]),
        (3, []),
        (None, [9, 9]),
        (4, [2**40, 0]),
        (5, None),
    ]
    df = create_local_dataframe(spark, rows, VECTOR_SCHEMA)
    result = top_inner_products(df.filter("vec_id = 1"), df, 20)
    assert collect_tuples(result, "rank") == [(1, 1, 2, 8), (1, 2, 3, 0)]
    assert (
        top_inner_products(
            df, create_local_dataframe(spark, [], VECTOR_SCHEMA), 1
        ).count()
        == 0
    )
