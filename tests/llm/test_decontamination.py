"""Tests for benchmark decontamination against the reference SQL and hand-written cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from equirank.llm import decontamination, jobs
from equirank.llm.decontamination import drop_contaminated, find_benchmark_passages
from equirank.llm.jobs_sql import BENCHMARK_OVERLAP_SQL
from equirank.sources.local_rows import create_local_dataframe
from tests.llm.support import (
    collect_sorted,
    make_documents,
    random_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows, physical_plan

ITEM_SCHEMA = "item_id long, text string"


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    rng = random.Random(0)
    passage = random_text(rng, 30)
    other_passage = random_text(rng, 10)
    words = passage.split()
    items = [
        *[
            (2, passage),
            (2, passage),
            (10, " ".join(words[5:18])),
            (2, other_passage),
            (None, "no name"),
        ],
        *[(3, "Short É"), (4, None), (5, " ?! "), (6, "la " * 15)],
    ]
    texts = [
        *[
            None,
            "",
            "...",
            passage,
            passage.upper().replace(" ", ",\n"),
            " ".join(words[:9]),
        ],
        *[
            " ".join(words[9:14]),
            "SHORT-É, short é",
            "la " * 9,
            "la " * 50,
            "has no name",
        ],
        f"{random_text(rng, 100_000)} {other_passage} and {passage}",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents={"doc_id": range(len(texts)), "text": texts},
        benchmark=dict(zip(["item_id", "text"], zip(*items))),
    )


@pytest.mark.parametrize("tables", ["sample", "odd_corpus"])
def test_overlap_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    overlap = jobs.benchmark_overlap(spark, data_dir)
    expected = run_sql(data_dir, BENCHMARK_OVERLAP_SQL)
    assert "Exchange" not in physical_plan(overlap)
    assert_same_rows(overlap, expected)
    assert set(expected["contaminated"].to_pylist()) == {True, False}


def test_multi_pass_broadcast_matches_single_pass(spark, odd_corpus):
    docs, items = (
        jobs.read_corpus_table(spark, odd_corpus, t) for t in ("documents", "benchmark")
    )
    multi_pass_df = find_benchmark_passages(docs, items, bytes_per_pass=300)
    assert collect_sorted(multi_pass_df) == collect_sorted(
        find_benchmark_passages(docs, items)
    )


def test_removes_contaminated_spans_or_documents(spark):
    texts = ["😀 One, two three! Keep one two three four.", "one two", None, "one two"]
    docs = make_documents(spark, texts).withColumns(
        {"row": F.lit(1), "spans": F.lit(2)}
    )
    items = create_local_dataframe(spark, [(7, "one two three four")], ITEM_SCHEMA)
    rows = collect_sorted(find_benchmark_passages(docs, items, window_words=3))
    assert [row["clean_text"] for row in rows] == ["😀 ! Keep .", *texts[1:]]
    assert rows[0]["spans"] == [{"start": 2, "end": 16}, {"start": 23, "end": 41}]
    assert (rows[0]["item_ids"], rows[0]["n_hit"], rows[0]["row"]) == (["7"], 7, 1)
    assert (
        collect_sorted(drop_contaminated(docs, items, window_words=3))
        == collect_sorted(docs)[1:]
    )


def test_hash_collisions_are_caught_by_comparing_words(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "range_hashes",
        lambda _, starts, __: np.zeros(len(starts), "u8"),
    )
    index = decontamination._WindowIndex.of(
        pa.table({"item_id": ["1"], "text": ["a b c"]}), 2
    )
    texts = pa.array(["a c b", "x b c", "a", "b"])
    nulls = pa.nulls(4)
    assert decontamination._scan_texts(index, texts, nulls, nulls)[1].tolist() == [
        0,
        2,
        0,
        0,
    ]


def test_empty_tables(spark):
    no_items = create_local_dataframe(spark, [], ITEM_SCHEMA)
    one_item = create_local_dataframe(spark, [(1, "a")], ITEM_SCHEMA)
    assert drop_contaminated(make_documents(spark, ["a", None]), no_items).count() == 2
    assert drop_contaminated(make_documents(spark, [None]), one_item).count() == 1
    assert find_benchmark_passages(make_documents(spark, []), one_item).count() == 0
