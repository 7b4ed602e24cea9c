"""DuckDB SQL equivalents of the signal and ledger jobs."""

from equirank.plans.shared_sql import DISTINCT_BARS, finite_or_null, parse_number

THRESHOLD_SIGNALS = f"""
SELECT *, CASE WHEN stock_price <= 50 THEN 'buy' WHEN stock_price > 50 THEN 'sell' END
    AS trade_signal
FROM (
    SELECT DISTINCT check_id, symbol, checked_at, {finite_or_null("stock_price")} AS stock_price
    FROM price_checks
)
"""

_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

MERGED_LEDGER = f"""
WITH typed AS (
    SELECT trade_id, symbol, trade_type, {parse_number("price_text")} AS price,
           {parse_number("qty_text")} AS qty,
           timezone('UTC', try_cast(time_text AS TIMESTAMP)) AS traded_at, record_id
    FROM trade_records WHERE regexp_full_match(time_text, '{_TIME}') AND time_text >= '0001'
), applied AS (
    SELECT * FROM typed
    WHERE trade_id <> '' AND trade_type IS NOT NULL
      AND price IS NOT NULL AND qty IS NOT NULL AND traded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY record_id DESC) = 1
)
SELECT * FROM applied
UNION ALL
SELECT *, NULL FROM trade_ledger ANTI JOIN applied USING (trade_id)
"""

UPSERT_TRADE_LEDGER = f"SELECT * EXCLUDE (record_id) FROM ({MERGED_LEDGER})"

LEDGER_POSITIONS = f"""
WITH days AS (
    SELECT symbol, timezone('UTC', traded_at)::DATE AS trade_date, count(*) AS n_trades,
           sum(if(trade_type = 'buy', qty, -qty)) AS bought,
           sum(if(trade_type = 'buy', -qty, qty) * price) AS received
    FROM ({MERGED_LEDGER})
    WHERE symbol IS NOT NULL AND trade_type IN ('buy', 'sell') AND isfinite(price) AND isfinite(qty)
    GROUP BY ALL
), totals AS (
    SELECT symbol, trade_date, n_trades, sum(bought) OVER so_far AS net_qty,
           sum(received) OVER so_far AS cash
    FROM days WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT totals.*, close_price AS mark_price, cash + net_qty * close_price AS profit
FROM totals
ASOF LEFT JOIN (SELECT * FROM ({DISTINCT_BARS}) WHERE close_price IS NOT NULL) closes
    ON totals.symbol = closes.symbol AND totals.trade_date >= closes.trade_date
"""

TRADE_SIGNAL_AUDIT = f"""
WITH checks AS (
    SELECT * FROM ({THRESHOLD_SIGNALS}) WHERE trade_signal IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, checked_at ORDER BY check_id DESC) = 1
)
SELECT trade_id, check_id, trade_signal, {finite_or_null("price - stock_price")} AS price_gap,
       CASE WHEN check_id IS NULL THEN 'no_check'
            WHEN trade_type = trade_signal THEN 'agrees' ELSE 'differs' END AS verdict
FROM ({MERGED_LEDGER}) trades
ASOF LEFT JOIN checks ON trades.symbol = checks.symbol AND traded_at >= checked_at
"""

REALISED_TRADE_PROFIT = f"""
WITH lots AS (
    SELECT *, sum(qty) OVER (PARTITION BY symbol, trade_type ORDER BY traded_at, trade_id) AS upto,
           row_number() OVER (ORDER BY traded_at, trade_id) AS turn
    FROM ({MERGED_LEDGER})
    WHERE symbol IS NOT NULL AND trade_type IN ('buy', 'sell')
      AND isfinite(price) AND isfinite(qty) AND qty > 0
), matches AS (
    SELECT own.*, own.turn > other.turn AS closes,
           least(own.upto, other.upto) - greatest(own.upto - own.qty, other.upto - other.qty)
               AS shares,
           if(own.trade_type = 'sell', 1, -1) * (own.price - other.price) AS gain
    FROM lots own LEFT JOIN lots other
      ON own.symbol = other.symbol AND own.trade_type <> other.trade_type
     AND other.upto > own.upto - own.qty AND own.upto > other.upto - other.qty
)
SELECT trade_id, symbol, trade_type, sum(if(closes, shares, 0)) AS closed_qty,
       sum(if(closes, shares * gain, 0)) AS realised_profit,
       greatest(max(qty) - sum(if(closes IS NULL, 0, shares)), 0) AS open_qty
FROM matches GROUP BY ALL
"""
