"""Operators for universes, the named ticker lists used for ingestion and modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equirank.columns import SPLITS
from equirank.functions.text import strip
from equirank.functions.times import month_start
from equirank.operators.bars import deduplicate_bars
from equirank.operators.datasets import assign_split
from equirank.operators.joins import filter_by_symbols
from equirank.operators.ordering import with_position
from equirank.settings import TICKER_LIMIT, Cutoffs


def parse_tickers(
    lines: DataFrame, universes: Sequence[str] | None = None
) -> DataFrame:
    """Parse ticker files into one row per non-empty cell, optionally filtered to `universes`."""
    if universes is not None:
        names = [universes] if isinstance(universes, str) else list(universes)
        lines = lines.filter(F.col("universe").isin(names))
    cells = F.posexplode(F.split("line_text", ",")).alias("cell_no", "cell")
    return (
        lines.select("universe", "line_no", cells)
        .select("universe", "line_no", "cell_no", strip(F.col("cell")).alias("symbol"))
        .filter(F.col("symbol") != "")
    )


def universe_members(
    lines: DataFrame, universes: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct (universe, symbol) pairs."""
    return parse_tickers(lines, universes).select("universe", "symbol").distinct()


def ordered_tickers(
    lines: DataFrame,
    universes: Sequence[str] | None = None,
    ticker_limit: int = TICKER_LIMIT,
) -> DataFrame:
    """Number each universe's tickers in file order and flag the first `ticker_limit` for ingest."""
    tickers = parse_tickers(lines, universes)
    return with_position(tickers, ["universe"], ["line_no", "cell_no"], "pos").select(
        "universe", "pos", "symbol", (F.col("pos") < ticker_limit).alias("ingested")
    )


def restrict_to_universe(bars: DataFrame, lines: DataFrame, universe: str) -> DataFrame:
    """Filter bars to the symbols in `universe`. Tickers with no bars are ignored."""
    return filter_by_symbols(bars, parse_tickers(lines, [universe]))


def price_coverage(
    members: DataFrame, prices: DataFrame, cutoffs: Cutoffs
) -> DataFrame:
    """Return each universe member's bar count per split and its first and last trade dates."""
    counts = [
        F.count_if(assign_split(cutoffs) == split).alias(f"n_{split}")
        for split in SPLITS
    ]
    coverage = (
        deduplicate_bars(prices, [])
        .groupBy("symbol")
        .agg(
            *counts,
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    return (
        members.join(coverage, "symbol", "left")
        .select("universe", *coverage.columns)
        .fillna(0, [f"n_{split}" for split in SPLITS])
    )


def most_traded_by_month(traded_values: DataFrame, n_quantiles: int) -> DataFrame:
    """Return each month's top `1 / n_quantiles` of symbols by traded value, flagging entrants."""
    monthly = (
        traded_values.filter(F.col("cv").isNotNull())
        .groupBy(month_start("trade_date").alias("month_start"), "symbol")
        .agg(F.sum("cv").alias("traded_value"))
    )
    order_by = [F.round("traded_value", 2).desc(), "symbol"]
    ranked = with_position(monthly, ["month_start"], order_by, "position", "n_symbols")
    prev_top_month = F.lag("month_start").over(
        Window.partitionBy("symbol").orderBy("month_start")
    )
    return ranked.filter(F.col("position") * n_quantiles < F.col("n_symbols")).select(
        "month_start",
        "symbol",
        (F.col("position") + 1).alias("place"),
        "traded_value",
        (~prev_top_month.eqNullSafe(F.add_months("month_start", -1))).alias("entered"),
    )
