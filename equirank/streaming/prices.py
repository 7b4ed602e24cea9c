"""Streaming jobs that incrementally update prices and their trailing sums."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equirank.columns import BAR_COLUMNS, BAR_KEY, HORIZONS, LABEL, TRAILING_SUMS
from equirank.operators import features, quotes
from equirank.operators.joins import prepare_lookup_table
from equirank.plans import inputs
from equirank.plans.ingest import open_price_store
from equirank.settings import HISTORY_START, TICKER_LIMIT, DateLike, as_date
from equirank.sources.keyed_table import KeyedTable
from equirank.sources.pruning import build_pruning_filter
from equirank.sources.tables import read_table, stream_table
from equirank.sources.workspace import checkpoint, output_folder
from equirank.streaming.runner import for_each_batch

__all__ = ["stream_refresh_prices", "stream_volume_features"]

# Years of lookback needed to cover the longest horizon for a symbol that trades on most days.
_RECENT_YEARS = 4


def stream_refresh_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    universes: Sequence[str] | None = None,
    ticker_limit: int = TICKER_LIMIT,
    start: DateLike = HISTORY_START,
) -> DataFrame:
    """Update the price store as quote downloads arrive.

    Each stored bar records its download, so a late-arriving older one never overwrites newer data.
    """
    start_date = as_date(start, "start")
    lines = inputs.universe_lines(spark, data_dir)
    tickers = inputs.ingested_tickers(lines, universes, ticker_limit)
    folder = output_folder(spark, output_dir, "stream_refresh_prices")
    store = open_price_store(spark, data_dir, folder)

    def process_batch(downloads: DataFrame, _: int) -> None:
        download_filter = build_pruning_filter(downloads, "download_id")
        quote_rows = read_table(spark, data_dir, "quote_rows").filter(download_filter)
        histories = checkpoint(
            quotes.fetched_histories(downloads, quote_rows, tickers, start_date)
        )
        store.replace(quotes.newer_than_stored(histories, store.read(histories)))

    download_stream = stream_table(spark, data_dir, "quote_downloads", files_per_batch)
    for_each_batch(download_stream, process_batch, folder, poll_seconds)
    return store.read().select(*BAR_COLUMNS, "download_id")


def stream_volume_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each bar's log return and trailing sums in `volume_features` as bars arrive.

    The table also serves as state. Each batch recomputes a symbol from its earliest new bar, so
    an in-order bar adds one row, while a late bar also rewrites that symbol's subsequent rows.
    """
    folder = output_folder(spark, output_dir, "stream_volume_features")
    numeric_ddl = ", ".join(
        f"{name} double" for name in ["adj_close", LABEL, "cv", *TRAILING_SUMS]
    )
    schema = f"symbol string, trade_date date, bar_no int, {numeric_ddl}"
    table = KeyedTable(
        spark, f"{folder}/volume_features", schema, BAR_KEY, F.year("trade_date")
    )
    symbol_window = Window.partitionBy("symbol")
    bar_offset = F.coalesce(F.min("bar_no").over(symbol_window), F.lit(1)) - 1
    bar_no = bar_offset + F.row_number().over(symbol_window.orderBy("trade_date"))

    def process_batch(prices: DataFrame, _: int) -> None:
        new_bars = checkpoint(features.compute_traded_values(prices))
        if table.exists():
            existing_bars = table.read(table.periods_of(new_bars)).filter(
                build_pruning_filter(new_bars, "symbol")
            )
            new_bars = checkpoint(new_bars.join(existing_bars, BAR_KEY, "left_anti"))
        start_dates = prepare_lookup_table(
            new_bars.groupBy("symbol").agg(F.min("trade_date").alias("since"))
        )
        history = _read_bars_with_lookback(table, start_dates).select(
            *new_bars.columns, "bar_no"
        )
        bars = history.unionByName(new_bars, allowMissingColumns=True).join(
            start_dates, "symbol"
        )
        features_df = features.with_trailing_sums(bars).withColumn("bar_no", bar_no)
        table.upsert(checkpoint(features_df.filter("trade_date >= since")))

    price_stream = stream_table(spark, data_dir, "prices", files_per_batch)
    for_each_batch(price_stream, process_batch, folder, poll_seconds)
    return table.read().drop("bar_no", "adj_close")


def _read_bars_with_lookback(table: KeyedTable, start_dates: DataFrame) -> DataFrame:
    """Read enough stored bars to recompute each symbol's trailing sums from its `since` date.

    Recent year partitions suffice if they contain a full horizon or the symbol's first bar.
    Older partitions are read only for the remaining symbols.
    """
    years = table.periods()
    first_year = start_dates.agg(F.min(F.year("since"))).first()[0] if years else None
    if first_year is None:
        return table.read([])
    old_years = [year for year in years if int(year) < first_year - _RECENT_YEARS]
    recent_bars = table.read(set(years) - set(old_years)).filter(
        build_pruning_filter(start_dates, "symbol")
    )
    if not old_years:
        return recent_bars
    has_lookback = F.expr(
        f"count_if(trade_date < since) >= {max(HORIZONS)} OR min(bar_no) = 1"
    )
    coverage = (
        recent_bars.join(start_dates, "symbol")
        .groupBy("symbol")
        .agg(has_lookback.alias("enough"))
    )
    sparse_symbols = prepare_lookup_table(
        start_dates.join(coverage.filter("enough"), "symbol", "left_anti")
    )
    if sparse_symbols.isEmpty():
        return recent_bars
    old_bars = table.read(old_years).filter(
        build_pruning_filter(sparse_symbols, "symbol")
    )
    return recent_bars.unionByName(old_bars.join(sparse_symbols, "symbol", "left_semi"))
