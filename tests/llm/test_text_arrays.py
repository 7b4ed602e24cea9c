"""Tests for the text array helpers and for applying kernels to DataFrames."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equirank.llm.columns import (
    map_texts,
    text_slices,
    sanitize_utf8,
    with_struct_fields,
)
from equirank.llm.text_arrays import (
    to_code_points,
    expand_ranges,
    range_hashes,
    find_true_runs,
)
from tests.support import physical_plan


@given(st.lists(st.none() | st.text(max_size=5)), st.integers(1, 3))
def test_texts_round_trip_through_code_points_and_offsets(texts, gap):
    codes, offsets = to_code_points(texts, gap)
    decoded = [
        "".join(map(chr, codes[start : end - gap]))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert decoded == [text or "" for text in texts]


@given(st.lists(st.booleans()))
def test_runs_cover_exactly_the_true_values(values):
    mask = np.array(values, bool)
    starts, ends = find_true_runs(mask)
    assert (
        expand_ranges(starts, ends - starts).tolist() == np.flatnonzero(mask).tolist()
    )


def test_range_hash_depends_only_on_content():
    values = np.random.default_rng(0).integers(0, 4, 100_000).astype(np.uint32)
    starts = np.arange(len(values) - 5)
    content_ids = sum(
        values[starts + offset].astype(int) * 4**offset for offset in range(5)
    )
    hashes = range_hashes(values, starts, starts + 5)
    assert (
        len(set(zip(content_ids.tolist(), hashes.tolist())))
        == len(set(hashes.tolist()))
        == 4**5
    )


def test_slices_are_size_bounded_without_splitting_texts():
    texts = pa.array(["a" * 300, None, "b" * 5000, "", "c" * 400, "d" * 400])
    assert [(s.start, s.stop) for s in text_slices(texts, 1000)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_struct_fields_replace_conflicting_columns_and_are_computed_once(spark):
    # The synthetic text is deliberately invalid UTF-8.
    df = spark.range(1).selectExpr(
        "string(X'61FF') AS text", "1 SIZE", "2 `a.b`", "3 _0"
    )

    def make_kernel():
        return lambda texts: [[len(text) for text in texts.to_pylist()]]

    with_size_df = with_struct_fields(
        df, map_texts([sanitize_utf8("text")], make_kernel, "size long")
    )
    filtered_df = with_size_df.filter(F.col("size") > 0).drop("text")
    assert [row.asDict() for row in filtered_df.collect()] == [
        {"a.b": 2, "_0": 3, "size": 2}
    ]
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
