"""DuckDB reference queries for the final output of the price check streams."""

from equirank.plans.trading_sql import THRESHOLD_SIGNALS

SIGNAL_COUNTS = f"""
SELECT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', checked_at))) AS hour_start,
       count(*) FILTER (trade_signal = 'buy') AS n_buy,
       count(*) FILTER (trade_signal = 'sell') AS n_sell,
       count(*) FILTER (stock_price IS NULL) AS n_unpriced,
       count(*) FILTER (epoch_us(received_at) - epoch_us(checked_at) > 600000000) AS n_late
FROM ({THRESHOLD_SIGNALS})
JOIN (SELECT DISTINCT check_id, received_at FROM price_checks) USING (check_id)
GROUP BY ALL
"""

SIGNAL_CHANGES = f"""
SELECT *, lag(check_id) OVER timeline AS previous_check_id
FROM ({THRESHOLD_SIGNALS}) WHERE stock_price IS NOT NULL
WINDOW timeline AS (PARTITION BY symbol ORDER BY checked_at, check_id)
QUALIFY trade_signal <> lag(trade_signal) OVER timeline
"""

DAILY_BARS = f"""
SELECT symbol, timezone('UTC', checked_at)::DATE AS trade_date,
       first(stock_price ORDER BY checked_at, check_id) AS open_price,
       max(stock_price) AS high_price, min(stock_price) AS low_price,
       last(stock_price ORDER BY checked_at, check_id) AS close_price, count(*) AS n_checks
FROM ({THRESHOLD_SIGNALS}) WHERE stock_price IS NOT NULL GROUP BY ALL
"""
