"""Tests for the random portfolio baseline and Monte Carlo p-values."""

import math
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from equirank.columns import CURVE_NAMES
from equirank.operators.significance import monte_carlo_p_values
from equirank.plans import backtests, reports
from equirank.plans.backtests_sql import (
    ALIGN_SCORE_FILES,
    LEG_RETURNS,
    SCORED_PANEL,
    curves_query,
    metrics_query,
)
from equirank.sources.local_rows import create_local_dataframe
from tests import brute_force
from tests.support import (
    assert_same_rows,
    csv_lines,
    to_pandas,
    session_settings,
    sql_frame,
)

PANEL_SCHEMA = """
    model_id bigint, trade_date date, symbol string, score double, log_return double, k int
"""

EXPECTED_RUNS = f"""
SELECT model_id, unnest(range(1, coalesce(backtest_config.n_simulations, 5) + 1)) AS simulation,
       trade_date, n_symbols, k, first_symbol
FROM (
    SELECT model_id, trade_date, k, count(*) AS n_symbols, min(symbol) AS first_symbol
    FROM ({SCORED_PANEL}) GROUP BY ALL
)
JOIN model_runs USING (model_id) WHERE backtest_config.random_backtest
"""


@pytest.fixture(scope="module")
def runs(spark, data_dir):
    result = to_pandas(backtests.random_baseline(spark, data_dir))
    return result.sort_values(
        ["model_id", "simulation", "trade_date"], ignore_index=True
    )


def test_legs_are_uniform_samples_of_expected_size(data_dir, runs):
    expected = sql_frame(data_dir, EXPECTED_RUNS)
    days = runs.merge(expected)
    assert len(days) == len(runs) == len(expected)
    n_selected = 0
    for day in days.itertuples():
        longs = day.long_symbols.split(",")
        shorts = day.short_symbols.split(",")
        assert longs == sorted(set(longs)) and shorts == sorted(set(shorts))
        assert len(longs) == len(shorts) == min(day.k, day.n_symbols)
        assert len({*longs, *shorts}) == min(2 * day.k, day.n_symbols)
        n_selected += day.first_symbol in longs
    probability = np.minimum(days["k"] / days["n_symbols"], 1)
    assert abs(n_selected - probability.sum()) <= 4 * np.sqrt(
        (probability * (1 - probability)).sum()
    )


def test_equity_curves_match_reported_legs(data_dir, runs):
    panel = sql_frame(data_dir, SCORED_PANEL).set_index(["trade_date", "symbol"])
    returns = {
        model_id: group.to_dict()
        for model_id, group in panel.groupby("model_id")["log_return"]
    }
    for (model_id, _), days in runs.groupby(["model_id", "simulation"]):
        expected = brute_force.curves_from_legs(days, returns[model_id])
        np.testing.assert_allclose(days[CURVE_NAMES], expected, rtol=1e-9)


def test_metrics_are_averaged_over_baseline_simulations(spark, data_dir, runs):
    by_run = runs.groupby(["model_id", "simulation"])[CURVE_NAMES]
    final_equity = by_run.last(skipna=False)
    volatility = by_run.std() * (by_run.max() > by_run.min())
    sharpe = (final_equity - 1) / volatility[volatility > 0]
    metrics = {"Final-Equity": final_equity, "Volatility": volatility, "Sharpe": sharpe}
    result = to_pandas(backtests.random_baseline_metrics(spark, data_dir)).sort_values(
        "model_id"
    )
    for metric, per_run in metrics.items():
        rows = result[result["metric"] == metric]
        np.testing.assert_allclose(
            rows[CURVE_NAMES], per_run.groupby("model_id").mean(), atol=1e-9
        )
        assert rows["n_runs"].to_list() == per_run.groupby("model_id").size().to_list()


def test_seeded_baseline_is_reproducible_across_partition_counts(
    spark, sample, tmp_path
):
    baseline = backtests.random_baseline(spark, sample, tmp_path, seed=3).toArrow()
    with session_settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert_same_rows(
            backtests.random_baseline(spark, sample, tmp_path, seed=3), baseline
        )
    header = "model_id,simulation,trade_date,long_only,long_the_short,long_short"
    assert sum(line != header for line in csv_lines(tmp_path / "simul_equity")) == len(
        baseline
    )
    assert csv_lines(tmp_path / "simul_metrics")[0].startswith(
        "model_id,metric,n_runs,"
    )
    reseeded = backtests.random_baseline(spark, sample, seed=4).toArrow()
    assert sorted(reseeded["long_symbols"].to_pylist()) != sorted(
        baseline["long_symbols"].to_pylist()
    )


@pytest.mark.parametrize(("leg_size", "holds_everything"), [(5, False), (100, True)])
def test_score_file_metrics_compare_real_and_random_picks(
    spark, odd, leg_size, holds_everything
):
    result = to_pandas(backtests.score_file_metrics(spark, odd, leg_size=leg_size))
    result = result.set_index(["picks", "metric"]).sort_index()
    panel_sql = f"SELECT *, 1 AS run, {leg_size} AS k FROM ({ALIGN_SCORE_FILES}) WHERE symbol NOT NULL"
    expected = sql_frame(
        odd, metrics_query(curves_query(panel_sql, ["run"]), ["run"])
    ).sort_values("metric")
    np.testing.assert_allclose(
        result.loc["real"][CURVE_NAMES], expected[CURVE_NAMES], atol=1e-9
    )
    assert result["n_runs"].to_list() == [5, 5, 5, 1, 1, 1]
    metrics_match = np.allclose(
        result.loc["random"][CURVE_NAMES], expected[CURVE_NAMES], equal_nan=True
    )
    assert metrics_match == holds_everything


def test_p_values_match_reference_permutation_test(spark, data_dir):
    result = (
        to_pandas(reports.model_vs_random(spark, data_dir))
        .set_index("model_id")
        .sort_index()
    )
    long_returns = sql_frame(data_dir, LEG_RETURNS).groupby("model_id")["longs"]
    assert result["n_dates"].to_dict() == long_returns.size().to_dict()
    np.testing.assert_allclose(result["real_total"], long_returns.sum(), atol=1e-12)
    rng = np.random.default_rng(5)
    for model_id, panel in sql_frame(data_dir, SCORED_PANEL).groupby("model_id"):
        k, totals = panel["k"].iloc[0], np.zeros(3000)
        for _, day in panel.groupby("trade_date"):
            samples = rng.permuted(np.tile(day["log_return"], (3000, 1)), axis=1)[:, :k]
            totals += np.nansum(samples, axis=1) / np.maximum(
                np.isfinite(samples).sum(axis=1), 1
            )
        model = result.loc[model_id]
        assert (
            abs(model["p_value"] - np.mean(totals >= model["real_total"] - 1e-9)) < 0.1
        )
        if panel.groupby("trade_date").size().max() <= k:
            assert model["p_value"] == 1


@pytest.mark.parametrize("chunk_rows", [2, 100])
def test_p_value_matches_exact_enumeration_across_chunk_sizes(spark, chunk_rows):
    daily_returns = [
        [0.03, None, -0.01, 0.02, None],
        [0.0, 0.01, 0.05, -0.04],
        [None, None, None],
    ]
    rows = [
        (
            2**60 + 1,
            date(2019, 1, 1) + timedelta(day_offset),
            f"S{rank}",
            -float(rank),
            log_return,
            2,
        )
        for day_offset, returns in enumerate(daily_returns)
        for rank, log_return in enumerate(returns)
    ]
    leg_means = [
        [pd.Series(leg, dtype=float).mean() for leg in combinations(returns, 2)]
        for returns in daily_returns
    ]
    totals = np.nansum(list(product(*leg_means)), axis=1)
    panel = create_local_dataframe(spark, rows, PANEL_SCHEMA)
    (result,) = monte_carlo_p_values(panel, 20_000, 1, chunk_rows).collect()
    assert (result.model_id, result.real_total) == (2**60 + 1, pytest.approx(totals[0]))
    assert result.p_value == pytest.approx(
        np.mean(totals >= totals[0] - 1e-9), abs=0.015
    )


def test_p_value_matches_closed_form_for_large_leg(spark):
    rows = [
        (1, date(2019, 1, 1), f"S{n}", -float(n), float(n < 2), 100) for n in range(150)
    ]
    (result,) = monte_carlo_p_values(
        create_local_dataframe(spark, rows, PANEL_SCHEMA), 4000, 1, 40
    ).collect()
    assert result.p_value == pytest.approx(
        math.comb(100, 2) / math.comb(150, 2), abs=0.03
    )


@pytest.mark.parametrize(
    "job",
    [
        backtests.random_baseline,
        backtests.random_baseline_metrics,
        reports.model_vs_random,
    ],
)
def test_empty_predictions_return_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0
