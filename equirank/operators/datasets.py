"""Model inputs: features scaled within each date and split by time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equirank.columns import FEATURE_TABLE_COLUMNS, FEATURES, LABEL, VOLUME_FEATURES
from equirank.operators.features import (
    count_bars_by_symbol,
    build_feature_table,
    fill_with_symbol_means,
    pack_features,
    build_symbol_index,
    unpack_features,
    compute_volume_features,
)
from equirank.operators.joins import (
    apply_by_group_size,
    filter_by_symbols,
    prepare_lookup_table,
    salted_join,
)
from equirank.session import sorting_partitions
from equirank.settings import Cutoffs
from equirank.sources.workspace import checkpoint, partitioned_checkpoint

# Universes with up to this many symbols are scaled with a window, which puts each date in one task.
MAX_WINDOW_SYMBOLS = 10_000

# For the shuffle, the dates of those universes are hashed into buckets of about this many rows.
_PART_ROWS = 25_000

# Relative tolerance below which a range is floating-point error and the feature is constant.
_RANGE_TOLERANCE = 1e-12


def assign_split(cutoffs: Cutoffs, date_col: str = "trade_date") -> Column:
    """Assign each date to train, validation or test. A cutoff date belongs to the later split."""
    return (
        F.when(F.col(date_col) < cutoffs.train_end, "train")
        .when(F.col(date_col) < cutoffs.validation_end, "validation")
        .otherwise("test")
    )


def scale_by_date(
    df: DataFrame, group_keys: Sequence[str] = (), ranges: DataFrame | None = None
) -> DataFrame:
    """Min-max scale each feature within its date. Constant features become null.

    The ranges are aggregated and joined back to avoid shuffling `df`. Unless `ranges` is given,
    `df` is scanned twice and should come from a checkpoint or a table.
    """
    if ranges is None:
        ranges = prepare_lookup_table(compute_daily_feature_ranges(df, group_keys))
    return _scale(df.join(ranges, [*group_keys, "trade_date"]), df.columns)


def compute_daily_feature_ranges(
    df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's minimum and span (max - min) per group and date, for scaling."""
    keys = [*group_keys, "trade_date"]
    ranges = df.groupBy(*keys).agg(*[F.expr(sql) for sql in _build_min_max_exprs()])
    return _with_spans(ranges, keys)


def _build_min_max_exprs(over_clause: str = "") -> list[str]:
    """Build SQL for each feature's minimum and maximum, as aggregates or window functions."""
    agg_funcs = ["min", "max"]
    return [
        f"{func}({name}) {over_clause} AS _{func}_{name}"
        for name in FEATURES
        for func in agg_funcs
    ]


def _with_spans(ranges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` plus each feature's minimum and span. Constant features get a null span."""
    exprs = list(columns)
    for name in FEATURES:
        span = f"_max_{name} - _min_{name}"
        exceeds_tolerance = f"{span} > {_RANGE_TOLERANCE}D * abs(_max_{name})"
        exprs += [
            f"_min_{name}",
            f"IF({exceeds_tolerance}, {span}, NULL) AS _span_{name}",
        ]
    return ranges.selectExpr(*exprs)


def _scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    template = "try_divide({0} - _min_{0}, _span_{0}) AS {0}"
    return df.selectExpr(
        *[template.format(name) if name in FEATURES else name for name in columns]
    )


def build_scaled_datasets(imputed: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Scale imputed features within each date and add the `split` column."""
    return scale_by_date(imputed).withColumn("split", assign_split(cutoffs))


def build_leak_free_datasets(traded_values: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Build datasets whose features have no leakage from the label or from later splits.

    The label is the next bar's return, and its date determines the split. Imputation means and
    the symbol index are computed from the training period only.
    """
    traded_values = checkpoint(traded_values)
    symbol_index = build_symbol_index(
        count_bars_by_symbol(traded_values, before=cutoffs.train_end)
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    labelled = build_feature_table(traded_values, symbol_index).withColumns(
        {
            "next_return": F.lead(LABEL).over(symbol_window),
            "label_date": F.lead("trade_date").over(symbol_window),
        }
    )
    imputed = fill_with_symbol_means(
        labelled, VOLUME_FEATURES, before=cutoffs.train_end
    )
    df = imputed.selectExpr(
        "next_return", "trade_date", "symbol", *FEATURES, "label_date"
    )
    return (
        scale_by_date(checkpoint(df))
        .filter(F.col("next_return").isNotNull())
        .withColumn("split", assign_split(cutoffs, "label_date"))
    )


def build_universe_features(
    traded_values: DataFrame,
    members: DataFrame,
    before: date | None = None,
    window_symbols: int = MAX_WINDOW_SYMBOLS,
) -> DataFrame:
    """Build imputed, scaled features with a separate symbol index and daily ranges per universe.

    A symbol's features are computed once and shared across universes. `members` has one row per
    universe and symbol, and its other columns are passed through. Rows dated on or after `before`
    are dropped, but still count towards the imputation means and the index. Rows stay packed
    while they are replicated per universe and shuffled.
    """
    return UniverseFeatures(traded_values, members, before, window_symbols).scaled()


class UniverseFeatures:
    """Two-step version of `build_universe_features` for callers that need one subset at a time.

    Each bar's imputed features are checkpointed once. Only the requested rows are replicated and
    scaled. If `traded_values` is partitioned by symbol, it is not shuffled until then: a
    membership table too large to broadcast is shuffled to match the bars' partitioning.
    """

    def __init__(
        self,
        traded_values: DataFrame,
        members: DataFrame,
        before: date | None = None,
        window_symbols: int = MAX_WINDOW_SYMBOLS,
    ) -> None:
        members = checkpoint(members)
        member_bars = partitioned_checkpoint(filter_by_symbols(traded_values, members))
        bar_counts = members.join(count_bars_by_symbol(member_bars), "symbol")
        imputed = pack_features(
            fill_with_symbol_means(
                compute_volume_features(member_bars, by_symbol_already=True)
            )
        )
        if before is not None:
            imputed = imputed.filter(F.col("trade_date") < before)
        self._index = checkpoint(build_symbol_index(bar_counts, ["universe"]))
        self._filled = partitioned_checkpoint(imputed)
        self._names = [
            *[name for name in members.columns if name != "symbol"],
            *FEATURE_TABLE_COLUMNS,
        ]
        self._window_symbols = window_symbols

    def scaled(self, periods: DataFrame | None = None) -> DataFrame:
        """Return the scaled rows, optionally filtered by `periods` (one row per selected universe).

        Dates are bounded by `period_start` (inclusive) and `period_end` (exclusive), if present.
        """
        symbol_index = (
            self._index if periods is None else self._index.join(periods, "universe")
        )
        max_symbols = self._window_symbols
        return apply_by_group_size(
            symbol_index,
            ["universe"],
            max_symbols,
            self._scale_small,
            self._scale_large,
        )

    def _with_features(self, members: DataFrame) -> DataFrame:
        df = salted_join(
            prepare_lookup_table(members), self._filled, ["symbol"], ["universe"]
        )
        if "period_start" in members.columns:
            df = df.filter("trade_date >= period_start")
        if "period_end" in members.columns:
            df = df.filter("trade_date < period_end")
        return df

    def _scale_small(self, members: DataFrame) -> DataFrame:
        # Hash dates into as few buckets as the universe needs, to limit files and partial sums.
        n_buckets = F.ceil(
            F.sum("n_bars").over(Window.partitionBy("universe")) / _PART_ROWS
        )
        features = self._with_features(members.withColumn("_n_parts", n_buckets))
        n_partitions = sorting_partitions(features.sparkSession, features.count())
        partitioned = (
            features.selectExpr("*", "pmod(xxhash64(trade_date), _n_parts) AS _part")
            .repartition(n_partitions, "universe", "_part")
            .sortWithinPartitions("trade_date", "universe", "_part")
        )
        range_exprs = _build_min_max_exprs(
            "OVER (PARTITION BY trade_date, universe, _part)"
        )
        return _scale(
            _with_spans(
                unpack_features(partitioned).selectExpr("*", *range_exprs), self._names
            ),
            self._names,
        )

    def _scale_large(self, members: DataFrame) -> DataFrame:
        df = unpack_features(self._with_features(members))
        return scale_by_date(df.selectExpr(*self._names), ["universe"])
