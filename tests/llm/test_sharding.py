"""Tests for Hilbert curve indexing, shard assignment and file skipping."""

import zlib
from collections import Counter

import numpy as np
import pytest

from equirank.llm import jobs
from equirank.llm.sharding import assign_shards, hilbert_index, write_shards
from equirank.sources.local_rows import create_local_dataframe
from tests.llm.support import collect_sorted
from tests.support import session_settings, collect_tuples


def assert_contiguous_balanced_shards(rows: list[dict], n_shards: int) -> None:
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    sizes = Counter(row["shard"] for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert [(row["shard"], row["slot"]) for row in sorted_rows] == expected_slots
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    sort_keys = [(row["curve_index"], row["doc_id"]) for row in sorted_rows]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_dimensions, bits):
    cells = np.indices([2**bits] * n_dimensions).reshape(n_dimensions, -1)
    index = hilbert_index(list(cells), bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path, as_if_large):
    df = spark.range(4096).selectExpr(
        "id AS doc_id",
        "exp(id % 64) AS skewed",
        "lpad(string(id DIV 64), 2, '0') AS name",
    )
    sharded = assign_shards(df, ["skewed", "name"], 4)
    file_stats = write_shards(
        sharded, str(tmp_path / "shards"), ["skewed", "name"], 64
    ).toPandas()
    assert file_stats["n_rows"].sum() == 4096 and file_stats["n_rows"].max() == 64
    for column, value in {"skewed": np.exp(20.5), "name": "41"}.items():
        assert (
            (file_stats[f"min_{column}"] <= value)
            & (value <= file_stats[f"max_{column}"])
        ).mean() < 0.25


def test_sharding_of_edge_cases_and_skewed_keys_is_independent_of_partitioning(
    spark, as_if_large
):
    rows = [(n, "hot", 1.0, None) for n in range(40)] + [(40, None, None, None)] * 2
    rows += [(41, "é" * 50_000, float("nan"), None), (42, "", float("-inf"), None)]
    input_df = create_local_dataframe(
        spark, rows, "doc_id long, position string, value double, shard string"
    )
    dimensions = ["position", "value", "shard"]
    sharded = assign_shards(input_df, dimensions, 7)
    assert sharded.columns == [
        "doc_id",
        "position",
        "value",
        "curve_index",
        "shard",
        "slot",
    ]
    assert_contiguous_balanced_shards(collect_sorted(sharded), 7)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        resharded = assign_shards(input_df.repartition(5), dimensions, 7)
    expected, actual = (
        collect_tuples(df.drop("value"), "shard", "slot") for df in (sharded, resharded)
    )
    assert expected == actual


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    sharded = assign_shards(spark.range(n_rows).toDF("doc_id"), ["doc_id"], 8).collect()
    assert len({row.shard for row in sharded if row.slot == 0}) == n_rows


def test_job_assigns_every_document_to_a_shard(spark, sample):
    rows = collect_sorted(jobs.document_shards(spark, sample))
    assert_contiguous_balanced_shards(rows, 8)
    docs = collect_sorted(jobs.read_corpus_table(spark, sample, "documents"))
    expected = [
        (len(data) + 1, zlib.crc32(data)) for data in (d["text"].encode() for d in docs)
    ]
    assert [(row["size"], row["text_crc32"]) for row in rows] == expected
