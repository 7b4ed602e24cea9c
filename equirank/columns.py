"""Column names shared across pipeline stages."""

# Maps raw quote field names to bar column names.
QUOTE_FIELDS = {
    "Adj Close": "adj_close",
    "Close": "close_price",
    "High": "high_price",
    "Low": "low_price",
    "Open": "open_price",
    "Volume": "volume",
}
MEASURES = list(QUOTE_FIELDS.values())
BAR_KEY = ["symbol", "trade_date"]
BAR_COLUMNS = [*BAR_KEY, *MEASURES]

# Window sizes, in bars, for the trailing traded-value sums: from one week to three years.
HORIZONS = [5, 10, 22, 44, 66, 126, 252, 504, 756]

# Maps each short horizon to the longer horizons it is compared with.
COMPARED_HORIZONS = {
    5: [10, 22, 44, 66],
    22: [44, 66, 126, 252],
    66: [126, 252, 504, 756],
    252: [504, 756],
}
HORIZON_PAIRS = [
    (short, long) for short, longs in COMPARED_HORIZONS.items() for long in longs
]

# "cv" is currency volume (traded value): close price times volume.
TRAILING_SUMS = [f"cv_{horizon}" for horizon in HORIZONS]
ABSOLUTE_CHANGES = [f"cv_abs_{short}_{long}" for short, long in HORIZON_PAIRS]
RELATIVE_CHANGES = [f"cv_rel_{short}_{long}" for short, long in HORIZON_PAIRS]
CHANGES = [name for pair in zip(ABSOLUTE_CHANGES, RELATIVE_CHANGES) for name in pair]
VOLUME_FEATURES = ["cv", *TRAILING_SUMS, *CHANGES]
FEATURES = ["symbol_idx", *VOLUME_FEATURES]

LABEL = "log_return"
FEATURE_TABLE_COLUMNS = [LABEL, "trade_date", "symbol", *FEATURES]
SPLITS = ["train", "validation", "test"]

# Maps each equity curve to the daily return column it compounds.
CURVE_RETURNS = {
    "long_only": "longs",
    "long_the_short": "shorts",
    "long_short": "long_short",
}
CURVE_NAMES = list(CURVE_RETURNS)

TRADE_COLUMNS = ["trade_id", "symbol", "trade_type", "price", "qty", "traded_at"]
