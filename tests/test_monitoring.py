"""Tests that approximate aggregates match exact values within their error bounds."""

import numpy as np
import pytest

from equirank.columns import VOLUME_FEATURES
from equirank.plans import reports
from tests.support import to_pandas, sql_frame

PERIODS = "unnest([strftime(trade_date, '%Y-%m'), 'all']) AS period"


def assert_quantiles(
    row, values: np.ndarray, percentiles: list[int], rank_error: float
) -> None:
    for percentile in percentiles:
        estimate = row[f"p{percentile:02}"]
        is_close = np.isclose(values, estimate, rtol=1e-9, atol=0)
        assert is_close.any()
        assert np.mean((values < estimate) & ~is_close) <= percentile / 100 + rank_error
        assert np.mean((values < estimate) | is_close) >= percentile / 100 - rank_error


def test_approx_score_quantiles_are_within_rank_error(spark, data_dir):
    result = to_pandas(reports.approx_score_quantiles(spark, data_dir))
    result = result.set_index(["model_id", "period"]).to_dict("index")
    scores = sql_frame(
        data_dir, f"SELECT *, {PERIODS} FROM predictions WHERE isfinite(score)"
    )
    for key, values in scores.groupby(["model_id", "period"])["score"]:
        row = result.pop(key)
        assert row["n_scores"] == len(values)
        assert_quantiles(row, values.to_numpy(), [10, 50, 90], 0.01)
    assert not result


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    exact = sql_frame(
        data_dir,
        f"""
        SELECT user_id, period, count(*) AS n_rows, count(DISTINCT symbol) AS symbols,
               count(DISTINCT (symbol, trade_date)) AS symbol_days
        FROM (SELECT *, {PERIODS} FROM predictions JOIN model_runs USING (model_id)) GROUP BY ALL
        """,
    )
    result = to_pandas(reports.approx_scored_symbols(spark, data_dir))
    merged = result.merge(exact)
    assert len(merged) == len(result) == len(exact)
    exact_counts = merged[["symbols", "symbol_days"]].to_numpy()
    error = np.abs(merged[["n_symbols", "n_symbol_days"]].to_numpy() - exact_counts)
    assert np.mean(error <= np.maximum(0.05 * exact_counts, 2)) >= 0.95
    assert (error <= np.maximum(0.15 * exact_counts, 2)).all()


@pytest.mark.parametrize(
    "job",
    [
        reports.approx_score_quantiles,
        reports.approx_scored_symbols,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty, job):
    assert job(spark, empty).count() == 0
