"""DuckDB reference queries for the ingest jobs."""

from equirank.columns import MEASURES, QUOTE_FIELDS
from equirank.plans.shared_sql import (
    DISTINCT_BARS,
    format_each,
    finite_or_null,
    parse_number,
    split_expr,
    trim_whitespace,
)

READ_UNIVERSES = f"""
WITH cells AS (
    SELECT universe, line_no, unnest(string_split(line_text, ',')) AS cell,
           generate_subscripts(string_split(line_text, ','), 1) AS cell_no
    FROM universe_lines
), placed AS (
    SELECT universe, row_number() OVER (PARTITION BY universe ORDER BY line_no, cell_no) - 1 AS pos,
           {trim_whitespace("cell")} AS symbol
    FROM cells WHERE {trim_whitespace("cell")} <> ''
)
SELECT *, pos < 750 AS ingested FROM placed
"""

UNIVERSE_MEMBERS = f"SELECT DISTINCT universe, symbol FROM ({READ_UNIVERSES})"

_FIELD_VALUES = ", ".join(
    f"max(cell) FILTER (field_name = '{field}') AS {name}"
    for field, name in QUOTE_FIELDS.items()
)

UNPIVOT_QUOTES = f"""
WITH headings AS (
    SELECT download_id, unnest(headings) AS heading, generate_subscripts(headings, 1) AS place
    FROM quote_downloads
), places AS (
    SELECT download_id, heading.ticker AS symbol, heading.field_name, min(place) AS place
    FROM headings WHERE heading.ticker IS NOT NULL GROUP BY ALL
), long AS (
    SELECT download_id, trade_date, symbol, field_name, {finite_or_null("cells[place]")} AS cell
    FROM quote_rows JOIN places USING (download_id)
), bars AS (
    SELECT download_id, trade_date, symbol, {_FIELD_VALUES} FROM long GROUP BY ALL
)
SELECT * FROM bars WHERE coalesce({format_each("{}", MEASURES)}) IS NOT NULL
"""

REFRESHED_STORE = f"""
WITH fetched AS (
    SELECT symbol, trade_date, {format_each("{}", MEASURES)}, download_id
    FROM ({UNPIVOT_QUOTES}) JOIN quote_downloads USING (download_id)
    SEMI JOIN (SELECT * FROM ({READ_UNIVERSES}) WHERE ingested) USING (universe, symbol)
    WHERE trade_date >= DATE '1990-01-01'
    QUALIFY rank() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, download_id DESC) = 1
)
SELECT * FROM fetched
UNION ALL
SELECT *, NULL FROM ({DISTINCT_BARS}) WHERE symbol NOT IN (SELECT symbol FROM fetched)
"""

REFRESH_PRICES = f"SELECT * EXCLUDE (download_id) FROM ({REFRESHED_STORE})"

_CHANGED_FIELDS = format_each(
    "CASE WHEN a.{0} IS DISTINCT FROM b.{0} THEN '{0}' END", sorted(MEASURES)
)

RESTATED_BARS = f"""
WITH compared AS (
    SELECT symbol, trade_date,
           CASE WHEN a.symbol IS NULL THEN 'added'
                WHEN b.symbol IS NULL THEN 'removed' ELSE 'restated' END AS change_kind,
           CASE WHEN a.symbol = b.symbol THEN concat_ws(',', {_CHANGED_FIELDS}) END
               AS changed_fields,
           a.adj_close AS old_adj_close, b.adj_close AS new_adj_close
    FROM ({DISTINCT_BARS}) a FULL JOIN ({REFRESH_PRICES}) b USING (symbol, trade_date)
)
SELECT * FROM compared WHERE changed_fields IS DISTINCT FROM ''
"""

_CELL_VALUES = ", ".join(
    f"{parse_number(f'cells[{index}]')} AS {name}"
    for index, name in enumerate(MEASURES, start=3)
)

LOAD_PRICE_FILES = f"""
WITH cut AS (
    SELECT file_name, line_no,
           [{trim_whitespace("cell")} FOR cell IN string_split(line_text, ',')] AS cells
    FROM price_file_lines
)
SELECT cells[2] AS symbol, try_cast(cells[1] AS DATE) AS trade_date, {_CELL_VALUES}
FROM cut
WHERE len(cells) = 8 AND cells[2] <> ''
  AND regexp_full_match(cells[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_cast(cells[1] AS DATE) >= DATE '0001-01-01'
  AND list_bool_and([cell = '' OR ({parse_number("cell")}) IS NOT NULL FOR cell IN cells[3:8]])
QUALIFY rank() OVER (PARTITION BY symbol, trade_date ORDER BY file_name DESC, line_no DESC) = 1
"""

EXPORT_PRICE_FILES = DISTINCT_BARS

UNIVERSE_PRICE_COVERAGE = f"""
SELECT universe, symbol,
       count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'validation') AS n_validation,
       count(*) FILTER (split = 'test') AS n_test,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ({UNIVERSE_MEMBERS})
LEFT JOIN (SELECT *, {split_expr("trade_date")} AS split FROM ({DISTINCT_BARS})) USING (symbol)
GROUP BY ALL
"""

PRICE_QUALITY_REPORT = f"""
WITH calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
    FROM (SELECT DISTINCT trade_date FROM prices)
), bars AS (
    SELECT *, day_no - lag(day_no) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS gap
    FROM ({DISTINCT_BARS}) JOIN calendar USING (trade_date)
)
SELECT symbol, n_rows, count(*) AS n_bars,
       count(*) FILTER (list_count([{format_each("{}", MEASURES)}]) < 6) AS n_incomplete,
       count(*) FILTER (adj_close <= 0 OR close_price <= 0 OR high_price <= 0
                        OR low_price <= 0 OR open_price <= 0) AS n_nonpositive,
       count(*) FILTER (high_price < low_price) AS n_inverted,
       count(*) FILTER (volume = 0) AS n_zero_volume,
       max(day_no) - min(day_no) + 1 - count(*) AS n_missing_days,
       coalesce(max(gap), 0) AS longest_gap,
       (SELECT max(day_no) FROM calendar) - max(day_no) AS stale_days
FROM bars JOIN (SELECT symbol, count(*) AS n_rows FROM prices GROUP BY ALL) USING (symbol)
GROUP BY symbol, n_rows
"""

LIQUID_UNIVERSE_BY_MONTH = f"""
WITH monthly AS (
    SELECT date_trunc('month', trade_date)::DATE AS month_start, symbol,
           sum(close_price * volume) AS traded_value
    FROM ({DISTINCT_BARS}) GROUP BY ALL HAVING traded_value IS NOT NULL
), kept AS (
    SELECT month_start, symbol,
           row_number() OVER (PARTITION BY month_start ORDER BY round(traded_value, 2) DESC, symbol)
               AS place,
           traded_value
    FROM monthly QUALIFY place <= ceil(count(*) OVER (PARTITION BY month_start) / 5)
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM kept earlier
    WHERE earlier.symbol = kept.symbol AND earlier.month_start + INTERVAL 1 MONTH = kept.month_start
) AS entered
FROM kept
"""
