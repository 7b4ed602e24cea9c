"""DuckDB reference queries for the backtest jobs."""

from collections.abc import Sequence

from equirank.columns import CURVE_RETURNS, CURVE_NAMES, RELATIVE_CHANGES
from equirank.plans.datasets_sql import EXPORT_MARKET_DATA
from equirank.plans.features_sql import BUILD_FEATURES, DAILY_RETURNS
from equirank.plans.shared_sql import (
    format_each,
    finite_or_null,
    parse_number,
    stddev_expr,
    trim_whitespace,
)

_MODEL_KEY = ["model_id"]


def picks_query(panel_sql: str, keys: Sequence[str] = ()) -> str:
    day_key = format_each("{}", [*keys, "trade_date"])
    return f"""
    SELECT *, place <= k AS is_long, place > n_symbols - k AS is_short
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {day_key} ORDER BY score DESC NULLS LAST, symbol)
                      AS place,
               count(*) OVER (PARTITION BY {day_key}) AS n_symbols
        FROM ({panel_sql})
    )
    WHERE is_long OR is_short
    """


def leg_returns_query(panel_sql: str, keys: Sequence[str] = ()) -> str:
    return f"""
    SELECT *, longs - shorts AS long_short
    FROM (
        SELECT {format_each("{}", [*keys, "trade_date"])}, n_symbols,
               avg(log_return ORDER BY place) FILTER (is_long) AS longs,
               avg(log_return ORDER BY place) FILTER (is_short) AS shorts
        FROM ({picks_query(panel_sql, keys)}) GROUP BY ALL
    )
    """


def equity_expr(return_col: str, keys: Sequence[str] = ()) -> str:
    partition_by = f"PARTITION BY {format_each('{}', keys)}" if keys else ""
    return f"if({return_col} IS NULL, NULL, exp(sum({return_col}) OVER ({partition_by} ORDER BY trade_date)))"


def curves_query(
    panel_sql: str, keys: Sequence[str] = (), keep: Sequence[str] = ()
) -> str:
    curve_exprs = [
        f"{equity_expr(col, keys)} AS {curve}" for curve, col in CURVE_RETURNS.items()
    ]
    columns = format_each("{}", [*keys, "trade_date", *keep, *curve_exprs])
    return f"SELECT {columns} FROM ({leg_returns_query(panel_sql, keys)})"


def metrics_query(curves_sql: str, keys: Sequence[str]) -> str:
    final_equity = "last({0} ORDER BY trade_date)"
    volatility = stddev_expr("{0}")
    template = f"[{final_equity}, {volatility}, ({final_equity} - 1) / nullif({volatility}, 0)] AS {{0}}"
    return f"""
    SELECT {format_each("{}", keys)}, unnest(['Final-Equity', 'Volatility', 'Sharpe']) AS metric,
           {format_each("unnest({0}) AS {0}", CURVE_NAMES)}
    FROM (SELECT {format_each("{}", keys)}, {format_each(template, CURVE_NAMES)} FROM ({curves_sql}) GROUP BY ALL)
    """


ALIGN_SCORE_FILES = f"""
WITH lines AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_index,
           {parse_number(trim_whitespace("line_text"))} AS score
    FROM score_lines WHERE {trim_whitespace("line_text")} <> ''
)
SELECT row_index, trade_date, symbol, log_return, score,
       CASE WHEN lines.row_index IS NULL THEN 'no_score'
            WHEN market.row_index IS NULL THEN 'no_market_row' ELSE 'matched' END AS status
FROM ({EXPORT_MARKET_DATA}) market FULL JOIN lines USING (row_index)
"""

BACKTEST_SCORE_FILES = curves_query(
    f"SELECT *, 5 AS k FROM ({ALIGN_SCORE_FILES}) WHERE trade_date >= DATE '2019-01-01'"
)

SCORED_PANEL = f"""
WITH latest AS (
    SELECT * FROM (SELECT * REPLACE ({finite_or_null("score")} AS score) FROM predictions)
    QUALIFY row_number() OVER (
        PARTITION BY model_id, trade_date, symbol ORDER BY scored_at DESC, score DESC NULLS LAST
    ) = 1
)
SELECT model_id, trade_date, symbol, score, filled_return AS log_return,
       coalesce(backtest_config.number_of_stocks, 20) AS k
FROM latest JOIN model_runs USING (model_id) JOIN ({DAILY_RETURNS}) USING (trade_date, symbol)
WHERE k >= 1 AND trade_date >= coalesce(backtest_config.backtest_period, DATE '2019-01-01')
"""

MODEL_PICKS = picks_query(SCORED_PANEL, _MODEL_KEY)
PORTFOLIO_PICKS = f"SELECT * EXCLUDE (log_return, k) FROM ({MODEL_PICKS})"
LEG_RETURNS = leg_returns_query(SCORED_PANEL, _MODEL_KEY)
BACKTEST_MODELS = curves_query(SCORED_PANEL, _MODEL_KEY)
BACKTEST_METRICS = metrics_query(BACKTEST_MODELS, _MODEL_KEY)

VOLUME_MOMENTUM_BACKTEST = curves_query(
    f"""
    SELECT trade_date, symbol, log_return, round(cv_rel_5_10, 9) AS score, 5 AS k
    FROM ({BUILD_FEATURES}) WHERE trade_date >= DATE '2019-01-01'
    """,
    keep=["longs", "shorts"],
)

_FEATURE_PANEL = f"""
WITH long AS (
    SELECT trade_date, symbol, log_return, unnest({RELATIVE_CHANGES}) AS feature,
           round(unnest([{format_each("{}", RELATIVE_CHANGES)}]), 9) AS today
    FROM ({BUILD_FEATURES})
), lagged AS (
    SELECT *, lag(today) OVER (PARTITION BY feature, symbol ORDER BY trade_date) AS earlier
    FROM long
)
SELECT *, unnest([0, 1]) AS lag_bars, unnest([today, earlier]) AS score, 5 AS k
FROM lagged WHERE trade_date >= DATE '2019-01-01'
"""

FEATURE_BACKTEST_SWEEP = metrics_query(
    curves_query(_FEATURE_PANEL, ["feature", "lag_bars"]), ["feature", "lag_bars"]
)

_LEG_SIZE_PANEL = f"""
SELECT * REPLACE (unnest([1, 5, 10, 20]) AS k), unnest([1, 5, 10, 20]) AS leg_size
FROM ({SCORED_PANEL})
"""

LEG_SIZE_SWEEP = metrics_query(
    curves_query(_LEG_SIZE_PANEL, ["model_id", "leg_size"]), ["model_id", "leg_size"]
)

_CONSENSUS = """
SELECT universe, trade_date, symbol, round(avg(scaled), 9) AS score,
       any_value(log_return) AS log_return, 5 AS k
FROM votes GROUP BY ALL
"""

ENSEMBLE_BACKTEST = f"""
WITH votes AS (
    SELECT universe, model_id, trade_date, symbol, log_return,
           (score - min(score) OVER day) / nullif(max(score) OVER day - min(score) OVER day, 0)
               AS scaled
    FROM ({SCORED_PANEL}) JOIN model_runs USING (model_id)
    WHERE universe IS NOT NULL
    WINDOW day AS (PARTITION BY model_id, trade_date)
    QUALIFY scaled IS NOT NULL
)
SELECT *
FROM (SELECT universe, trade_date, count(DISTINCT model_id) AS n_models FROM votes GROUP BY ALL)
JOIN ({curves_query(_CONSENSUS, ["universe"])}) USING (universe, trade_date)
"""
