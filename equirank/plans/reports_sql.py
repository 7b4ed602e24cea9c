"""DuckDB reference queries for the model reports."""

from equirank.plans.backtests_sql import (
    BACKTEST_METRICS,
    BACKTEST_MODELS,
    LEG_RETURNS,
    MODEL_PICKS,
    SCORED_PANEL,
    equity_expr,
)
from equirank.plans.features_sql import DAILY_RETURNS
from equirank.plans.ingest_sql import UNIVERSE_MEMBERS
from equirank.plans.shared_sql import stddev_expr

MODEL_LEADERBOARD = f"""
WITH measured AS (
    SELECT model_id, max(long_short) FILTER (metric = 'Final-Equity') AS final_equity,
           max(long_short) FILTER (metric = 'Sharpe') AS sharpe
    FROM ({BACKTEST_METRICS}) GROUP BY ALL
)
SELECT universe, model_id, user_id, n_dates, final_equity, sharpe,
       row_number() OVER (PARTITION BY universe ORDER BY round(sharpe, 6) DESC NULLS LAST, model_id)
           AS place
FROM measured JOIN model_runs USING (model_id)
JOIN (SELECT model_id, count(*) AS n_dates FROM ({BACKTEST_MODELS}) GROUP BY ALL) USING (model_id)
"""

SCORE_RANK_CORRELATION = f"""
WITH panel AS (
    SELECT model_id, trade_date, score AS x, round(log_return, 12) AS y FROM ({SCORED_PANEL})
), ranked AS (
    SELECT model_id, trade_date,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM panel WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW by_x AS (PARTITION BY model_id, trade_date ORDER BY x),
           by_y AS (PARTITION BY model_id, trade_date ORDER BY y)
)
SELECT model_id, trade_date, count(x_rank) AS n_pairs,
       nullif(corr(x_rank, y_rank), 'NaN'::DOUBLE) AS rank_correlation
FROM (SELECT DISTINCT model_id, trade_date FROM panel) LEFT JOIN ranked USING (model_id, trade_date)
GROUP BY ALL
"""

SCORE_QUINTILE_RETURNS = f"""
WITH placed AS (
    SELECT *, row_number() OVER (day ORDER BY score DESC, symbol) - 1 AS i, count(*) OVER day AS n
    FROM ({SCORED_PANEL}) WHERE score IS NOT NULL
    WINDOW day AS (PARTITION BY model_id, trade_date)
), daily AS (
    SELECT model_id, trade_date, (1 + 5 * i // n)::INT AS quintile, count(*) AS n_rows,
           avg(log_return) AS earned
    FROM placed WHERE n >= 5 GROUP BY ALL
)
SELECT model_id, quintile, sum(n_rows)::BIGINT AS n_rows, count(earned) AS n_dates,
       avg(earned) AS mean_return
FROM daily GROUP BY ALL
"""

PREDICTION_ERRORS = f"""
SELECT model_id, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_pairs,
       sqrt(avg((score - log_return) ** 2)) AS rmse, avg(abs(score - log_return)) AS mae,
       avg(score - log_return) AS bias, avg(((score > 0) = (log_return > 0))::INT) AS hit_rate
FROM ({SCORED_PANEL}) WHERE score IS NOT NULL AND log_return IS NOT NULL GROUP BY ALL
"""

TURNOVER_AND_COSTS = f"""
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY trade_date) AS step
    FROM ({LEG_RETURNS})
), held AS (
    SELECT model_id, dense_rank() OVER (PARTITION BY model_id ORDER BY trade_date) AS step, symbol,
           (is_long::INT - is_short::INT) / least(k, n_symbols) AS weight
    FROM ({MODEL_PICKS})
), traded AS (
    SELECT model_id, step, sum(abs(coalesce(a.weight, 0) - coalesce(b.weight, 0))) AS turnover
    FROM held a
    FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM held) b USING (model_id, step, symbol)
    GROUP BY ALL
), net AS (
    SELECT model_id, trade_date, turnover, long_short - 0.001 * turnover AS net_return
    FROM days JOIN traded USING (model_id, step)
)
SELECT *, {equity_expr("net_return", ["model_id"])} AS net_equity FROM net
"""

EQUITY_DRAWDOWNS = f"""
WITH levels AS (
    FROM ({BACKTEST_MODELS}) UNPIVOT (equity FOR curve IN (long_only, long_the_short, long_short))
), falls AS (
    SELECT *, round(1 - equity / greatest(1, max(equity) OVER so_far), 9) AS drawdown
    FROM levels WINDOW so_far AS (PARTITION BY model_id, curve ORDER BY trade_date)
), spells AS (
    SELECT *, count(*) FILTER (drawdown = 0) OVER so_far AS spell
    FROM falls WINDOW so_far AS (PARTITION BY model_id, curve ORDER BY trade_date)
), lengths AS (
    SELECT *, count(*) FILTER (drawdown > 0) OVER (PARTITION BY model_id, curve, spell) AS n_below
    FROM spells
)
SELECT model_id, curve, max(drawdown) AS max_drawdown,
       first(trade_date ORDER BY drawdown DESC, trade_date) FILTER (drawdown > 0) AS trough_date,
       max(n_below) AS longest_spell
FROM lengths GROUP BY ALL
"""

PERIODIC_PERFORMANCE = f"""
WITH days AS (
    SELECT model_id, long_short, market,
           unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS period
    FROM ({LEG_RETURNS})
    JOIN (SELECT trade_date, avg(filled_return) AS market FROM ({DAILY_RETURNS}) GROUP BY ALL)
        USING (trade_date)
    WHERE long_short IS NOT NULL
)
SELECT model_id, period, count(*) AS n_dates, exp(sum(long_short)) - 1 AS total_return,
       {stddev_expr("long_short")} * sqrt(252) AS annual_volatility,
       252 * avg(long_short) / nullif(annual_volatility, 0) AS annual_sharpe,
       if(max(market) > min(market), regr_slope(long_short, market), NULL) AS market_beta
FROM days GROUP BY model_id, period
"""

SYMBOL_ATTRIBUTION = f"""
WITH picks AS (
    SELECT *, count(log_return) FILTER (is_long) OVER day AS n_longs,
           count(log_return) FILTER (is_short) OVER day AS n_shorts
    FROM ({MODEL_PICKS}) WINDOW day AS (PARTITION BY model_id, trade_date)
)
SELECT model_id, symbol, count(*) FILTER (is_long) AS n_long, count(*) FILTER (is_short) AS n_short,
       coalesce(sum(log_return / n_longs) FILTER (is_long), 0) AS long_contribution,
       coalesce(sum(log_return / n_shorts) FILTER (is_short), 0) AS short_contribution
FROM picks GROUP BY ALL
"""

PREDICTION_COVERAGE = f"""
WITH bars AS (
    SELECT DISTINCT symbol, trade_date FROM prices
), listed AS (
    SELECT model_id, symbol FROM model_runs JOIN ({UNIVERSE_MEMBERS}) USING (universe)
), scored AS (
    SELECT model_id, trade_date, symbol, count(*) AS n_rows, count(DISTINCT scored_at) AS n_times
    FROM predictions GROUP BY ALL
), delivered AS (
    SELECT model_id, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_keys,
           count(*) FILTER (n_times > 1) AS n_rescored,
           count(*) FILTER (bars.symbol IS NULL) AS n_without_bar,
           count(*) FILTER (listed.symbol IS NULL) AS n_outside,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM scored LEFT JOIN bars USING (symbol, trade_date) LEFT JOIN listed USING (model_id, symbol)
    GROUP BY ALL
), missed AS (
    SELECT model_id, count(*) AS n_unscored
    FROM delivered JOIN listed USING (model_id) JOIN bars USING (symbol)
    ANTI JOIN scored USING (model_id, symbol, trade_date)
    WHERE trade_date BETWEEN first_date AND last_date GROUP BY ALL
)
SELECT model_id, user_id IS NOT NULL AS has_request, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_keys, 0) AS n_keys, coalesce(n_rescored, 0) AS n_rescored,
       coalesce(n_without_bar, 0) AS n_without_bar, coalesce(n_outside, 0) AS n_outside,
       coalesce(n_unscored, 0) AS n_unscored
FROM delivered LEFT JOIN missed USING (model_id) FULL JOIN model_runs USING (model_id)
"""
