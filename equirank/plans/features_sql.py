"""DuckDB reference queries for the feature jobs."""

from equirank.columns import (
    FEATURE_TABLE_COLUMNS,
    HORIZON_PAIRS,
    HORIZONS,
    LABEL,
    VOLUME_FEATURES,
)
from equirank.plans.ingest_sql import REFRESH_PRICES
from equirank.plans.shared_sql import DISTINCT_BARS, format_each

_HISTORY_WINDOW = "PARTITION BY symbol ORDER BY trade_date"
_PRICE_RATIO = f"adj_close / nullif(lag(adj_close) OVER ({_HISTORY_WINDOW}), 0)"
_LOG_RETURN = f"ln(CASE WHEN {_PRICE_RATIO} > 0 THEN {_PRICE_RATIO} END)"

_SUMS = ", ".join(
    f"sum(close_price * volume) OVER ({_HISTORY_WINDOW} ROWS {horizon - 1} PRECEDING) AS cv_{horizon}"
    for horizon in HORIZONS
)

# Count non-zero terms to detect equal window sums regardless of floating-point summation order.
_TERM_COUNTS = ", ".join(
    f"count(nullif(close_price * volume, 0)) OVER ({_HISTORY_WINDOW} ROWS {horizon - 1} PRECEDING)"
    f" AS n_{horizon}"
    for horizon in HORIZONS
)
_CHANGES = ", ".join(
    f"""cv_{short} - if(n_{short} = n_{long}, cv_{short}, cv_{long}) AS cv_abs_{short}_{long},
        cv_{short} / nullif(if(n_{short} = n_{long}, cv_{short}, cv_{long}), 0) * ({long} / {short})
            AS cv_rel_{short}_{long}"""
    for short, long in HORIZON_PAIRS
)


def symbol_index_query(bars_query: str, count_filter: str = "true") -> str:
    return f"""
    SELECT symbol, count(*) FILTER ({count_filter}) AS n_bars,
           (row_number() OVER (ORDER BY n_bars DESC, symbol) - 1)::DOUBLE AS symbol_idx
    FROM ({bars_query}) GROUP BY symbol
    """


def features_query(bars_query: str, count_filter: str = "true") -> str:
    return f"""
    WITH own_bars AS MATERIALIZED ({bars_query}), sums AS (
        SELECT symbol, trade_date, {_LOG_RETURN} AS log_return, close_price * volume AS cv,
               {_SUMS}, {_TERM_COUNTS}
        FROM own_bars
    )
    SELECT {format_each("{}", FEATURE_TABLE_COLUMNS)}
    FROM (SELECT *, {_CHANGES} FROM sums)
    JOIN ({symbol_index_query("FROM own_bars", count_filter)}) USING (symbol)
    """


def filled_features_query(bars_query: str) -> str:
    template = "coalesce({0}, avg({0}) OVER (PARTITION BY symbol)) AS {0}"
    return f"SELECT * REPLACE ({format_each(template, [LABEL, *VOLUME_FEATURES])}) FROM ({features_query(bars_query)})"


DAILY_RETURNS = f"""
SELECT *, coalesce(log_return, avg(log_return) OVER (PARTITION BY symbol)) AS filled_return
FROM (SELECT symbol, trade_date, {_LOG_RETURN} AS log_return FROM ({DISTINCT_BARS}))
"""

SYMBOL_INDEX = symbol_index_query(DISTINCT_BARS)
BUILD_FEATURES = features_query(DISTINCT_BARS)
EXPORT_FEATURE_FILES = filled_features_query(DISTINCT_BARS)
UPDATE_FEATURE_FILES = filled_features_query(REFRESH_PRICES)
