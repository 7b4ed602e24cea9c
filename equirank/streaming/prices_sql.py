"""DuckDB SQL equivalents of the price streaming jobs' final output."""

from equirank.columns import TRAILING_SUMS
from equirank.plans.features_sql import BUILD_FEATURES
from equirank.plans.shared_sql import format_each

VOLUME_FEATURES = f"""
SELECT symbol, trade_date, log_return, cv, {format_each("{}", TRAILING_SUMS)} FROM ({BUILD_FEATURES})
"""
