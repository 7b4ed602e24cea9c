"""Tests for portfolio legs, equity curves and metrics on small, hand-checkable inputs."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from equirank.operators import equity, portfolios
from equirank.operators.score_quality import quintile_returns, rank_correlation
from equirank.plans import backtests, inputs
from equirank.plans.backtests_sql import SCORED_PANEL
from equirank.plans.reports_sql import SCORE_QUINTILE_RETURNS, SCORE_RANK_CORRELATION
from equirank.sources.local_rows import create_local_dataframe
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_pandas,
    physical_plan,
    run_sql,
    session_settings,
    sql_frame,
    collect_tuples,
)


def make_panel(spark, k: int, *days: list[tuple]):
    """Build a panel from one list of (score, log_return) per date, using symbols A, B, C, etc."""
    rows = [
        (
            date(2019, 1, 1) + timedelta(day_offset),
            chr(ord("A") + symbol_index),
            score,
            log_return,
            k,
        )
        for day_offset, day in enumerate(days)
        for symbol_index, (score, log_return) in enumerate(day)
    ]
    schema = "trade_date date, symbol string, score double, log_return double, k int"
    return create_local_dataframe(spark, rows, schema)


def collect_leg_symbols(panel) -> tuple[str, str]:
    picks = portfolios.select_legs(panel).orderBy("place").collect()
    longs = "".join(row.symbol for row in picks if row.is_long)
    return longs, "".join(row.symbol for row in picks if row.is_short)


def collect_metrics(curves) -> dict[str, tuple]:
    return {
        metric: tuple(values)
        for metric, *values in equity.curve_metrics(curves).collect()
    }


@pytest.mark.parametrize(
    ("k", "scores", "legs"),
    [
        (1, [1, 1, 1], ("A", "C")),
        (1, [None, -5, 2], ("C", "A")),
        (2, [3, 2, 1], ("AB", "BC")),
        (5, [1, 2, 3], ("CBA", "CBA")),
    ],
)
def test_select_legs_handles_ties_null_scores_and_overlap(spark, k, scores, legs):
    assert (
        collect_leg_symbols(make_panel(spark, k, [(score, 0) for score in scores]))
        == legs
    )


def test_ranks_account_for_rows_pruned_by_salted_top_k(spark):
    panel = spark.range(5000).selectExpr(
        "DATE '2019-01-01' AS trade_date",
        "string(id) AS symbol",
        "double(-id) AS score",
        "2 AS k",
    )
    panel = panel.union(
        panel.limit(1).selectExpr("trade_date + 1", "'alone'", "score", "k")
    )
    picks = portfolios.select_legs(
        panel, crowded=portfolios.CrowdedDays(panel, limit=100)
    )
    assert "_salt" in physical_plan(picks)
    expected = [("alone", 1, 1), *[(str(n), n + 1, 5000) for n in (0, 1, 4998, 4999)]]
    assert (
        collect_tuples(
            picks.select("symbol", "place", "n_symbols"), "n_symbols", "place"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("measure", "statement"),
    [
        (rank_correlation, SCORE_RANK_CORRELATION),
        (quintile_returns, SCORE_QUINTILE_RETURNS),
    ],
    ids=["correlation", "quintiles"],
)
def test_rank_metrics_match_sql_for_skewed_and_non_skewed_dates(
    spark, odd, as_if_large, measure, statement
):
    result = measure(inputs.model_panel(spark, odd), window_rows=9)
    assert_same_rows(result, run_sql(odd, statement))


def test_buffered_holdings_match_reference_implementation(spark, data_dir):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result = to_pandas(backtests.buffered_portfolio(spark, data_dir))
    rows = []
    for model_id, panel in sql_frame(data_dir, SCORED_PANEL).groupby("model_id"):
        holdings, k = [], int(panel["k"].iloc[0])
        for trade_date, day in panel.groupby("trade_date"):
            ranked = brute_force.sort_by_score(day)["symbol"].to_list()
            retained = [symbol for symbol in holdings if symbol in ranked[: 2 * k]]
            holdings = (
                retained + [symbol for symbol in ranked if symbol not in retained]
            )[:k]
            long_return = day[day["symbol"].isin(holdings)]["log_return"].mean()
            n_added = len(holdings) - len(retained)
            rows.append(
                (model_id, trade_date, ",".join(sorted(holdings)), n_added, long_return)
            )
    expected = pd.DataFrame(rows, columns=result.columns[:-1])
    expected["long_only"] = np.exp(expected.groupby("model_id")["longs"].cumsum())
    sorted_result = result.sort_values(["model_id", "trade_date"], ignore_index=True)
    pd.testing.assert_frame_equal(sorted_result, expected, rtol=1e-9, atol=1e-12)
