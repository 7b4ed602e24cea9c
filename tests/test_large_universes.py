"""Tests that multi-universe jobs avoid shuffling a wide row per universe and bar."""

import pytest
from pyspark.sql import functions as F

from equirank.columns import CHANGES
from equirank.operators import datasets
from equirank.operators.bars import repartition_by_symbol
from equirank.operators.joins import BROADCAST_BYTES
from equirank.operators.universes import universe_members
from equirank.plans import inputs
from equirank.session import ROWS_PER_TASK
from equirank.sources.tables import read_table
from tests.odd_tables import TEST_DAYS
from tests.support import (
    assert_same_rows,
    session_settings,
    shuffled_columns,
    partition_sizes,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_universe_features_are_packed_and_shuffled_once(spark, odd):
    members = universe_members(read_table(spark, odd, "universe_lines"))
    df = datasets.build_universe_features(
        inputs.traded_values(spark, odd), members, window_symbols=4
    )
    (shuffle_cols,) = [cols for cols in shuffled_columns(df) if "cv" in cols]
    assert shuffle_cols.isdisjoint(CHANGES)


def test_scaling_a_date_range_matches_scaling_the_full_history(spark, odd):
    members = universe_members(read_table(spark, odd, "universe_lines"))
    features = datasets.UniverseFeatures(
        inputs.traded_values(spark, odd), members, window_symbols=4
    )
    universe_filter = F.col("universe").isin("all_listed", "Tech/Å=1")
    period_bounds = {
        "period_start": F.lit(TEST_DAYS[1]),
        "period_end": F.lit(TEST_DAYS[4]),
    }
    result = features.scaled(
        members.filter(universe_filter)
        .select("universe")
        .distinct()
        .withColumns(period_bounds)
    )
    expected = (
        features.scaled()
        .filter(universe_filter & F.col("trade_date").isin(TEST_DAYS[1:4]))
        .toArrow()
    )
    assert expected.num_rows
    assert_same_rows(result, expected, tolerance=0)


def test_features_are_shuffled_once_when_members_exceed_broadcast_limit(spark, odd):
    members = universe_members(read_table(spark, odd, "universe_lines"))
    expected = datasets.build_universe_features(
        inputs.traded_values(spark, odd), members
    ).toArrow()
    with session_settings(spark, {BROADCAST_BYTES: 0}):
        result = datasets.build_universe_features(
            inputs.traded_values(spark, odd), members
        )
        assert len([cols for cols in shuffled_columns(result) if "cv" in cols]) == 1
        assert_same_rows(result, expected, tolerance=0)


def test_symbol_histories_are_deduplicated_in_one_shuffle(spark, odd):
    histories = inputs.traded_values_by_symbol(spark, odd)
    assert len(shuffled_columns(histories.groupBy("symbol").sum("cv"))) == 1
    assert_same_rows(histories, inputs.traded_values(spark, odd), tolerance=0)


def test_hot_symbol_is_deduplicated_before_repartitioning(spark):
    date_expr = "date_add(DATE '2019-01-01', int(id % 3)) AS trade_date"
    bars = spark.range(900).selectExpr("'A' AS symbol", date_expr)
    with session_settings(spark, {ROWS_PER_TASK: 100}):
        assert partition_sizes(repartition_by_symbol(bars)) == [3]
