"""DuckDB reference queries for the peer jobs, using exact all-pairs similarity."""

from equirank.plans.features_sql import DAILY_RETURNS

_SIMILARITIES = f"""
centred AS (
    SELECT symbol, trade_date, log_return - avg(log_return) OVER own AS x
    FROM ({DAILY_RETURNS}) WHERE trade_date >= DATE '2019-01-01' AND log_return IS NOT NULL
    WINDOW own AS (PARTITION BY symbol)
    QUALIFY count(*) OVER own >= 22 AND max(log_return) OVER own > min(log_return) OVER own
), lengths AS (
    SELECT symbol, sqrt(sum(x * x)) AS length FROM centred GROUP BY ALL
), products AS (
    SELECT a.symbol, b.symbol AS peer, sum(a.x * b.x) AS product
    FROM centred a JOIN centred b USING (trade_date) GROUP BY ALL
), similarities AS (
    SELECT a.symbol, b.symbol AS peer, coalesce(product, 0) / a.length / b.length AS similarity
    FROM lengths a JOIN lengths b ON a.symbol <> b.symbol
    LEFT JOIN products ON products.symbol = a.symbol AND products.peer = b.symbol
)
"""

RETURN_PEERS = f"""
WITH {_SIMILARITIES}
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY round(similarity, 13) DESC, peer)::INT
           AS place,
       peer, similarity
FROM similarities QUALIFY place <= 5
"""

PEER_GROUPS = f"""
WITH RECURSIVE {_SIMILARITIES}, links AS MATERIALIZED (
    SELECT symbol, peer FROM similarities WHERE round(similarity, 9) >= 0.7
), reached(symbol, member) AS (
    SELECT symbol, symbol FROM lengths
    UNION
    SELECT reached.symbol, links.peer FROM reached JOIN links ON links.symbol = reached.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS n_links
FROM reached GROUP BY symbol
"""
