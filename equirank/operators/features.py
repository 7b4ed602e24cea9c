"""Compute the label and the 39 features for each bar.

Everything except the symbol index needs just one shuffle by symbol and one sort by date. Wide
projections use SQL strings, which are much faster to build than hundreds of Column objects.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.columns import (
    BAR_KEY,
    FEATURE_TABLE_COLUMNS,
    HORIZON_PAIRS,
    LABEL,
    VOLUME_FEATURES,
)
from equirank.operators.bars import deduplicate_bars, log_return
from equirank.operators.ordering import with_position
from equirank.session import compute_bound_partitions
from equirank.sources.workspace import checkpoint

_SYMBOL_WINDOW_SQL = "PARTITION BY symbol ORDER BY trade_date"

_FILLED_CHANGES = "filled_changes"

_SLIDING_HORIZONS = [5, 10, 22]

# Longer horizons split into consecutive spans, most recent first. Each layer builds on earlier ones.
_COMPOSED_HORIZONS = [
    {44: [22] * 2, 66: [22] * 3, 126: [22] * 5 + [10, 5, 1]},
    {252: [126] * 2, 504: [126] * 4, 756: [126] * 6},
]


def compute_traded_values(prices: DataFrame) -> DataFrame:
    """Deduplicate bars and select the feature inputs: `adj_close` and traded value `cv`."""
    bars = deduplicate_bars(prices, ["adj_close", "close_price", "volume"])
    return bars.selectExpr(*BAR_KEY, "adj_close", "close_price * volume AS cv")


def with_trailing_sums(
    traded_values: DataFrame, by_symbol_already: bool = False
) -> DataFrame:
    """Add `log_return` and rolling sums of `cv` over each symbol's last 5 to 756 bars.

    Spark recomputes a sliding frame for every row (1,781 additions for the nine horizons), and
    differencing a cumulative sum loses precision after one large value. Long horizons are instead
    built from lagged shorter sums, which takes about 60 additions per row and no subtraction.

    Set `by_symbol_already` to skip the shuffle when the input is already partitioned by symbol.
    """
    sliding_sums = [
        F.expr(
            f"sum(cv) OVER ({_SYMBOL_WINDOW_SQL} ROWS {horizon - 1} PRECEDING) AS cv_{horizon}"
        )
        for horizon in _SLIDING_HORIZONS
    ]
    if not by_symbol_already:
        traded_values = traded_values.repartition(
            compute_bound_partitions(traded_values), "symbol"
        )
    df = traded_values.select("*", log_return().alias(LABEL), *sliding_sums)
    for layer in _COMPOSED_HORIZONS:
        df = _with_composed_sums(df, layer)
    return df


def _with_composed_sums(df: DataFrame, layer: dict[int, list[int]]) -> DataFrame:
    lag_exprs, sum_exprs = {}, []
    for horizon, spans in layer.items():
        terms, offset = [], 0
        for span in spans:
            source = "cv" if span == 1 else f"cv_{span}"
            terms.append(f"_{source}_back_{offset}")
            lag_exprs[terms[-1]] = (
                f"lag({source}, {offset}) OVER ({_SYMBOL_WINDOW_SQL})"
                if offset
                else source
            )
            offset += span
        total = " + ".join(f"coalesce({term}, 0D)" for term in terms)
        sum_exprs.append(
            f"IF(coalesce({', '.join(terms)}) IS NULL, NULL, {total}) AS cv_{horizon}"
        )
    lagged = df.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in lag_exprs.items()]
    )
    return lagged.selectExpr(*df.columns, *sum_exprs)


def _build_change_exprs() -> dict[str, str]:
    change_exprs = {}
    for short, long in HORIZON_PAIRS:
        change_exprs[f"cv_abs_{short}_{long}"] = f"cv_{short} - cv_{long}"
        ratio = f"try_divide(cv_{short}, cv_{long})"
        change_exprs[f"cv_rel_{short}_{long}"] = f"{ratio} * ({long}D / {short}D)"
    return change_exprs


def with_volume_changes(df: DataFrame) -> DataFrame:
    """Add each short horizon's absolute and relative change against its long horizons.

    The relative change is the ratio of the two per-bar averages. The sums are divided first so
    equal sums give exactly long / short, leaving no floating-point error for scaling to amplify.
    """
    return df.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in _build_change_exprs().items()]
    )


def pack_features(df: DataFrame) -> DataFrame:
    """Pack unscaled feature rows to about a third of their width for shuffling or storage.

    The 28 change columns can be derived from the nine sums, so one struct column replaces them.
    It is null unless imputation has made the row's changes differ from the derived values.
    """
    change_exprs = _build_change_exprs()
    is_derivable = " AND ".join(
        f"{name} <=> ({sql})" for name, sql in change_exprs.items()
    )
    packed_expr = f"IF({is_derivable}, NULL, struct({', '.join(change_exprs)})) AS {_FILLED_CHANGES}"
    exprs = [packed_expr if name in change_exprs else name for name in df.columns]
    return df.selectExpr(*dict.fromkeys(exprs))


def is_packed(df: DataFrame) -> bool:
    return _FILLED_CHANGES in df.columns


def unpack_features(packed: DataFrame) -> DataFrame:
    """Reverse `pack_features`, restoring the original columns and values."""
    change_exprs = [
        f"IF({_FILLED_CHANGES} IS NULL, {sql}, {_FILLED_CHANGES}.{name}) AS {name}"
        for name, sql in _build_change_exprs().items()
    ]
    col_index = packed.columns.index(_FILLED_CHANGES)
    return packed.selectExpr(
        *packed.columns[:col_index], *change_exprs, *packed.columns[col_index + 1 :]
    )


def compute_volume_features(
    traded_values: DataFrame, by_symbol_already: bool = False
) -> DataFrame:
    """Compute the label and the 38 features that depend only on the symbol's own bars."""
    df = with_volume_changes(with_trailing_sums(traded_values, by_symbol_already))
    return df.selectExpr(*BAR_KEY, LABEL, *VOLUME_FEATURES)


def count_bars_by_symbol(bars: DataFrame, before: date | None = None) -> DataFrame:
    """Return `n_bars` per symbol, counting only dates earlier than `before` if it is given."""
    bar_count = (
        F.count("*") if before is None else F.count_if(F.col("trade_date") < before)
    )
    return bars.groupBy("symbol").agg(bar_count.alias("n_bars"))


def build_symbol_index(
    bar_counts: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based `symbol_idx`, ordered by descending `n_bars` and then by symbol."""
    indexed = with_position(
        bar_counts, group_keys, [F.desc("n_bars"), "symbol"], "symbol_idx"
    )
    return indexed.withColumn("symbol_idx", F.col("symbol_idx").cast("double"))


def build_feature_table(
    traded_values: DataFrame,
    symbol_index: DataFrame | None = None,
    by_symbol_already: bool = False,
) -> DataFrame:
    """Return the label, keys and all features. By default the index is built from the input."""
    if symbol_index is None:
        traded_values = checkpoint(traded_values)
        symbol_index = build_symbol_index(count_bars_by_symbol(traded_values))
    features = compute_volume_features(traded_values, by_symbol_already)
    # Features are already partitioned and sorted by symbol, so a merge join shuffles only the index.
    return features.join(symbol_index.hint("merge"), "symbol").selectExpr(
        *FEATURE_TABLE_COLUMNS
    )


def fill_with_symbol_means(
    df: DataFrame,
    columns: Sequence[str] = (LABEL, *VOLUME_FEATURES),
    before: date | None = None,
) -> DataFrame:
    """Impute nulls with per-symbol column means, using only dates earlier than `before` if given."""

    def build_fill_expr(name: str) -> str:
        mean_input = (
            name
            if before is None
            else f"IF(trade_date < DATE '{before}', {name}, NULL)"
        )
        return (
            f"coalesce({name}, avg({mean_input}) OVER (PARTITION BY symbol)) AS {name}"
        )

    return df.selectExpr(
        *[build_fill_expr(name) if name in columns else name for name in df.columns]
    )
