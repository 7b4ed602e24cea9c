"""Tests for shuffle and file size optimizations in the dataset jobs."""

import gzip
from pathlib import Path

from equirank.columns import CHANGES
from equirank.operators.features import pack_features, unpack_features
from equirank.plans import inputs
from equirank.settings import UNIVERSE
from equirank.sources.workspace import checkpoint
from tests.support import (
    assert_same_rows,
)


def gzipped_lines(directory: Path) -> list[str]:
    contents = [
        gzip.decompress(path.read_bytes()) for path in sorted(directory.glob("part-*"))
    ]
    return [line for content in contents for line in content.decode().splitlines()]


def test_feature_packing_round_trip_is_lossless(spark, odd):
    filled_df = checkpoint(inputs.filled_features(spark, odd, UNIVERSE))
    modified_df = filled_df.withColumn("cv_rel_5_10", filled_df["cv"])
    for df in (filled_df, modified_df):
        packed_df = checkpoint(pack_features(df))
        assert set(packed_df.columns).isdisjoint(CHANGES)
        assert_same_rows(unpack_features(packed_df), df, tolerance=0)
