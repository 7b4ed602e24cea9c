"""Daily long and short portfolio legs.

A panel has one row per run, `trade_date` and `symbol`, with `score`, `log_return` and the leg
size `k`. `keys` are the columns that identify a run: none, a model, or a model and a simulation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equirank.operators.joins import apply_by_group_size, prepare_lookup_table
from equirank.operators.ordering import with_position
from equirank.operators.scores import MODEL_DAY_KEY
from equirank.session import compute_bound_partitions
from equirank.sources.workspace import checkpoint

# Derived scores are rounded before ranking so that floating-point error cannot break ties.
SCORE_DECIMALS = 9

# Row limit for ranking a cross-section in a single task.
WINDOW_ROWS = 50_000


def score_sort_order() -> list[Column]:
    """Return the sort order shared by both legs. Null scores sort last, so they are shorted."""
    return [F.desc_nulls_last("score"), F.asc("symbol")]


def with_daily_position(
    panel: DataFrame, max_window_rows: int = WINDOW_ROWS, day: list[str] = MODEL_DAY_KEY
) -> DataFrame:
    """Add the zero-based score rank `position` and row count `n_symbols` per `day` group."""

    def rank_with_window(df: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy(*day).orderBy(*score_sort_order())
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        position = F.row_number().over(rank_window).cast("bigint") - 1
        return df.withColumns(
            {"position": position, "n_symbols": F.count("*").over(full_window)}
        )

    def rank_with_range_partitions(df: DataFrame) -> DataFrame:
        return with_position(df, day, score_sort_order(), "position", "n_symbols")

    return apply_by_group_size(
        checkpoint(panel),
        day,
        max_window_rows,
        rank_with_window,
        rank_with_range_partitions,
    )


def with_leg_ranks(scored: DataFrame, leg_size: int) -> DataFrame:
    """Rank and flag a single run like `select_legs`, but also keep rows in neither leg."""
    with_positions = with_daily_position(scored, day=["trade_date"])
    ranked = with_positions.withColumns(
        {"place": F.col("position") + 1, "k": F.lit(leg_size)}
    )
    return _with_leg_flags(ranked).drop("position", "k")


class CrowdedDays:
    """Detect and salt skewed dates, where a run has too many symbols to rank in one task.

    Counts come from `df`: either the panel, or a table that is cheaper to read and has at least
    as many rows as the panel for each combination of `keys` and date.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str] = (), limit: int = WINDOW_ROWS
    ) -> None:
        self._day = [*keys, "trade_date"]
        salt_counts = df.groupBy(*self._day).agg(
            F.ceil(F.count("*") / limit).alias("_n_salts")
        )
        self._salts = salt_counts.filter("_n_salts > 1")
        self.exist = not self._salts.isEmpty()

    def salted(self, panel: DataFrame) -> DataFrame:
        """Add `_salt`, which splits skewed dates into buckets and is 0 for all other dates."""
        if "_salt" in panel.columns:
            return panel
        salt = F.pmod(F.xxhash64("symbol"), F.coalesce("_n_salts", F.lit(1))).alias(
            "_salt"
        )
        return panel.join(prepare_lookup_table(self._salts), self._day, "left").select(
            *panel.columns, salt
        )

    def spread(self, panel: DataFrame) -> DataFrame:
        """Repartition for `select_legs` up front, before rows are replicated across runs."""
        if not self.exist:
            return panel.repartition(compute_bound_partitions(panel), *self._day)
        return self.salted(panel).repartition(
            compute_bound_partitions(panel), *self._day, "_salt"
        )


def select_legs(
    panel: DataFrame, keys: Sequence[str] = (), crowded: CrowdedDays | None = None
) -> DataFrame:
    """Return each date's top and bottom `k` rows, with `place`, `n_symbols` and a flag per leg.

    The panel is shuffled once. Skewed dates are salted: each salt bucket keeps its own top and
    bottom `k` rows and counts those it drops, and only the retained rows are ranked again.
    """
    day_keys = [*keys, "trade_date"]
    crowded = crowded or CrowdedDays(panel, keys)
    candidates = panel.withColumn("_dropped", F.lit(0))
    if crowded.exist:
        candidates = _keep_top_and_bottom_k(
            crowded.salted(candidates), [*day_keys, "_salt"]
        )
    selected = _keep_top_and_bottom_k(candidates, day_keys)
    rank = F.expr("IF(_rank <= k, _rank, _rank + _dropped_before)")
    n_symbols = F.expr("_count + _dropped_before")
    ranked = selected.select(
        *panel.columns, rank.alias("place"), n_symbols.alias("n_symbols")
    )
    return _with_leg_flags(ranked.drop("_salt"))


def _keep_top_and_bottom_k(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Keep each group's top and bottom `k` rows. The first holds the running `_dropped` count."""
    rank_window = Window.partitionBy(*group_keys).orderBy(*score_sort_order())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dropped_expr = "IF(_rank = 1, _dropped_before + greatest(_count - 2L * k, 0), 0)"
    return (
        df.withColumns(
            {
                "_rank": F.row_number().over(rank_window),
                "_count": F.count("*").over(full_window),
                "_dropped_before": F.sum("_dropped").over(full_window),
            }
        )
        .filter("_rank <= k OR _rank > _count - k")
        .withColumn("_dropped", F.expr(dropped_expr))
    )


def _with_leg_flags(ranked: DataFrame) -> DataFrame:
    return ranked.withColumns(
        {"is_long": F.expr("place <= k"), "is_short": F.expr("place > n_symbols - k")}
    )


def select_legs_by_size(
    panel: DataFrame,
    keys: Sequence[str],
    leg_sizes: Sequence[int],
    crowded: CrowdedDays | None = None,
) -> DataFrame:
    """Select legs for several values of `leg_size`, reusing a single ranking."""
    largest_legs = select_legs(
        panel.withColumn("k", F.lit(max(leg_sizes))), keys, crowded
    )
    exploded = largest_legs.withColumn("k", F.explode(F.lit(sorted(set(leg_sizes)))))
    return (
        _with_leg_flags(exploded)
        .filter("is_long OR is_short")
        .withColumn("leg_size", F.col("k"))
    )


def leg_returns(
    legs: DataFrame, keys: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute the daily mean log return of the `longs` and `shorts`, and their spread.

    A symbol with a null return counts towards its leg's size but is excluded from the mean.
    `extra_aggs` are computed in the same aggregation.
    """
    return (
        legs.groupBy(*keys, "trade_date")
        .agg(
            F.max("n_symbols").alias("n_symbols"),
            F.avg(F.when(F.col("is_long"), F.col("log_return"))).alias("longs"),
            F.avg(F.when(F.col("is_short"), F.col("log_return"))).alias("shorts"),
            *extra_aggs,
        )
        .withColumn("long_short", F.col("longs") - F.col("shorts"))
    )


def leg_symbol_aggregates() -> list[Column]:
    """Return `leg_returns` aggregates that list each leg's symbols, sorted and comma-separated."""
    return [
        F.array_join(
            F.sort_array(F.collect_list(F.when(F.col(f"is_{leg}"), F.col("symbol")))),
            ",",
        ).alias(f"{leg}_symbols")
        for leg in ("long", "short")
    ]
