"""Tests for how ensemble backtests shuffle model scores."""

import pytest

from equirank.operators.portfolios import CrowdedDays
from equirank.plans import backtests
from equirank.plans.backtests_sql import ENSEMBLE_BACKTEST
from tests.support import assert_same_rows, run_sql, shuffled_columns

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("job", [backtests.scored_panel, backtests.ensemble_backtest])
def test_panel_and_ensemble_each_shuffle_scores_once(spark, odd, job):
    shuffles = shuffled_columns(job(spark, odd))
    score_shuffles = [
        cols
        for cols in shuffles
        if "symbol" in cols and cols & {"model_id", "universe"}
    ]
    assert len(score_shuffles) == 1


def test_salting_skewed_dates_preserves_ensemble_results(spark, odd, monkeypatch):
    monkeypatch.setattr(
        backtests, "CrowdedDays", lambda df, keys: CrowdedDays(df, keys, 3)
    )
    result = backtests.ensemble_backtest(spark, odd)
    assert any("_salt" in cols for cols in shuffled_columns(result))
    assert_same_rows(result, run_sql(odd, ENSEMBLE_BACKTEST))
