"""Tests for physical plan properties that cannot be verified from results on small inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from equirank.operators import features
from equirank.operators.joins import filter_by_symbols
from equirank.plans import (
    backtests,
    inputs,
)
from equirank.sources.tables import read_table
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_features_shuffle_only_narrow_rows(spark, sample):
    df = features.compute_volume_features(inputs.traded_values(spark, sample))
    plan = physical_plan(features.fill_with_symbol_means(df))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (2, 1)
    assert plan.rindex("Window") < plan.index("Exchange")
    assert "high_price" not in plan


def test_backtest_computes_only_ranking_features(spark, sample):
    plan = physical_plan(backtests.volume_momentum_backtest(spark, sample))
    assert "cv_10" in plan and "cv_22" not in plan and "collect_list" not in plan


@pytest.mark.parametrize("max_bytes", [0, 10**9])
def test_duplicate_bars_are_partially_aggregated_before_first_shuffle(
    spark, sample, max_bytes
):
    price_checks = read_table(spark, sample, "price_checks")
    plan = physical_plan(
        filter_by_symbols(inputs.traded_values(spark, sample), price_checks, max_bytes)
    )
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.rindex("HashAggregate") > plan_above_scan.rindex("Exchange")


def test_non_skewed_dates_are_ranked_after_one_shuffle(spark, sample):
    plan = physical_plan(backtests.portfolio_picks(spark, sample))
    assert "_salt" not in plan
    assert (
        len(re.findall(r"hashpartitioning\(model_id\S+ trade_date\S+ \d+\)", plan)) == 1
    )
