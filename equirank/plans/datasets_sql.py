"""DuckDB reference queries for the dataset jobs."""

from equirank.columns import FEATURE_TABLE_COLUMNS, FEATURES, LABEL, VOLUME_FEATURES
from equirank.plans.features_sql import (
    DAILY_RETURNS,
    EXPORT_FEATURE_FILES,
    features_query,
    filled_features_query,
)
from equirank.plans.ingest_sql import UNIVERSE_MEMBERS
from equirank.plans.shared_sql import DISTINCT_BARS, format_each, split_expr

_UNIVERSE_BARS = f"""
SELECT * FROM ({DISTINCT_BARS})
WHERE symbol IN (SELECT symbol FROM ({UNIVERSE_MEMBERS}) WHERE universe = 'all_listed')
"""

_MIN_MAX_TEMPLATE = """
    CASE WHEN max({0}) OVER day - min({0}) OVER day > 1e-12 * max(abs({0})) OVER day
         THEN ({0} - min({0}) OVER day) / (max({0}) OVER day - min({0}) OVER day) END AS {0}
"""


def _min_max_scale_query(source_sql: str, partition_by: str = "trade_date") -> str:
    return f"""
    SELECT * REPLACE ({format_each(_MIN_MAX_TEMPLATE, FEATURES)}) FROM ({source_sql}) WINDOW day AS (PARTITION BY {partition_by})
    """


EXPORT_MARKET_DATA = f"""
SELECT row_number() OVER (ORDER BY trade_date, symbol) - 1 AS row_index,
       filled_return AS log_return, trade_date, symbol
FROM ({DAILY_RETURNS}) WHERE trade_date >= DATE '2019-01-01'
"""

PREPARE_DATASETS = f"""
SELECT *, {split_expr("trade_date")} AS split FROM ({_min_max_scale_query(filled_features_query(_UNIVERSE_BARS))})
"""

_UNIVERSE_FEATURES = f"""
SELECT universe, filled.* REPLACE (own_idx AS symbol_idx)
FROM ({EXPORT_FEATURE_FILES}) filled
JOIN (
    SELECT universe, symbol,
           (row_number() OVER (PARTITION BY universe ORDER BY count(*) DESC, symbol) - 1)::DOUBLE
               AS own_idx
    FROM ({UNIVERSE_MEMBERS}) JOIN ({DISTINCT_BARS}) USING (symbol) GROUP BY universe, symbol
) USING (symbol)
"""

PREPARE_UNIVERSE_DATASETS = f"""
SELECT *, {split_expr("trade_date")} AS split
FROM ({_min_max_scale_query(_UNIVERSE_FEATURES, "universe, trade_date")})
"""

_IN_TRAINING = "trade_date < DATE '2016-01-01'"
_TRAINING_FILL = f"coalesce({{0}}, avg({{0}}) FILTER ({_IN_TRAINING}) OVER (PARTITION BY symbol)) AS {{0}}"
_LEAK_FREE_FEATURES = f"""
SELECT lead(log_return) OVER history AS next_return, trade_date, symbol, symbol_idx,
       {format_each(_TRAINING_FILL, VOLUME_FEATURES)}, lead(trade_date) OVER history AS label_date
FROM ({features_query(_UNIVERSE_BARS, _IN_TRAINING)})
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
"""

LEAK_FREE_DATASETS = f"""
SELECT *, {split_expr("label_date")} AS split
FROM ({_min_max_scale_query(_LEAK_FREE_FEATURES)}) WHERE next_return IS NOT NULL
"""

_PROFILED_VALUES = ", ".join(
    name if name in [LABEL, *FEATURES] else "0" for name in FEATURE_TABLE_COLUMNS
)

TRAINING_COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT split, unnest({FEATURE_TABLE_COLUMNS}) AS column_name,
           generate_subscripts({FEATURE_TABLE_COLUMNS}, 1)::INT AS column_no,
           unnest([{_PROFILED_VALUES}]) AS cell
    FROM ({PREPARE_DATASETS})
), described AS (
    SELECT *, CASE WHEN column_no = 1 THEN 'label' WHEN column_no <= 3 THEN 'key'
                   ELSE 'feature' END AS role
    FROM cells
)
SELECT split, column_name, column_no, role, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       avg(cell) FILTER (role <> 'key') AS mean_value,
       stddev_samp(cell) FILTER (role <> 'key') AS std_value
FROM described GROUP BY ALL
"""
