"""Loaders for the derived input tables shared across jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.columns import BAR_COLUMNS, BAR_KEY, SPLITS
from equirank.operators import datasets, features, scores, universes
from equirank.operators.bars import repartition_by_symbol, realised_returns
from equirank.operators.requests import backtest_settings
from equirank.settings import Cutoffs, require_at_least
from equirank.sources.symbol_store import SymbolStore
from equirank.sources.tables import BAR_SCHEMA, read_table
from equirank.sources.text_files import read_universe_files
from equirank.sources.workspace import checkpoint


def price_store(spark: SparkSession, base_dir: str) -> SymbolStore:
    """Return the refreshable price store in `base_dir`. Bars track their source download, if any."""
    schema = f"{BAR_SCHEMA}, fetched_at timestamp, download_id bigint"
    return SymbolStore(spark, f"{base_dir}/prices", schema)


def current_prices(
    spark: SparkSession,
    data_dir: str,
    symbols: DataFrame | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Read the price store if a refresh has seeded it, falling back to the `prices` table.

    `store_dir` points to an existing store outside `data_dir`. `symbols` is a pruning hint, not a
    strict filter: bars for other symbols may be skipped.
    """
    store = price_store(spark, store_dir or data_dir)
    if store.is_seeded():
        return store.read(symbols).select(*BAR_COLUMNS)
    if store_dir is not None:
        raise FileNotFoundError(f"{store_dir} holds no price store")
    return read_table(spark, data_dir, "prices")


def universe_lines(
    spark: SparkSession, data_dir: str, list_files: str | None = None
) -> DataFrame:
    """Read ticker list lines from the CSV files under `list_files` if given, else from the table."""
    if list_files is None:
        return read_table(spark, data_dir, "universe_lines")
    return read_universe_files(spark, list_files)


def ingested_tickers(
    lines: DataFrame, universe_names: Sequence[str] | None, ticker_limit: int
) -> DataFrame:
    """Return the `universe` and `symbol` of the tickers selected for ingestion from each list."""
    tickers = universes.ordered_tickers(
        lines, universe_names, require_at_least(ticker_limit, 1, "ticker_limit")
    )
    return tickers.filter("ingested").select("universe", "symbol")


def traded_values(
    spark: SparkSession,
    data_dir: str,
    universe: str | None = None,
    list_files: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the per-bar traded values used to build features, for one universe or all symbols."""
    if universe is None:
        return features.compute_traded_values(
            current_prices(spark, data_dir, store_dir=store_dir)
        )
    lines = universe_lines(spark, data_dir, list_files)
    prices = current_prices(
        spark, data_dir, universes.parse_tickers(lines, [universe]), store_dir
    )
    return universes.restrict_to_universe(
        features.compute_traded_values(prices), lines, universe
    )


def traded_values_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `traded_values` for all stored symbols, partitioned by symbol."""
    return features.compute_traded_values(
        repartition_by_symbol(current_prices(spark, data_dir))
    )


def filled_features(
    spark: SparkSession,
    data_dir: str,
    universe: str,
    list_files: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Load a universe's unscaled label and features, imputing nulls with per-symbol means."""
    table = features.build_feature_table(
        traded_values(spark, data_dir, universe, list_files, store_dir)
    )
    return features.fill_with_symbol_means(table)


def load_scaled_features(
    spark: SparkSession,
    data_dir: str,
    universe: str,
    cutoffs: Cutoffs,
    splits: Sequence[str] = SPLITS,
    store_dir: str | None = None,
) -> DataFrame:
    """Load a universe's scaled features for the given splits without writing dataset files."""
    split_filter = datasets.assign_split(cutoffs).isin(list(splits))
    imputed = filled_features(spark, data_dir, universe, store_dir=store_dir)
    packed = checkpoint(features.pack_features(imputed.filter(split_filter)))
    return datasets.build_scaled_datasets(features.unpack_features(packed), cutoffs)


def load_market_returns(spark: SparkSession, data_dir: str, start: date) -> DataFrame:
    """Load the indexed returns of all stored symbols from `start` onwards."""
    return scores.market_data(
        realised_returns(current_prices(spark, data_dir), F.lit(start))
    )


def backtest_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load each request's backtest settings and all returns since the earliest start date."""
    settings = backtest_settings(read_table(spark, data_dir, "model_runs"))
    earliest_start = settings.agg(F.min("start")).scalar()
    return settings, realised_returns(current_prices(spark, data_dir), earliest_start)


def model_panel(
    spark: SparkSession,
    data_dir: str,
    carry: Sequence[str] = (),
    only: Column | None = None,
) -> DataFrame:
    """Join each requested model's latest scores to realised returns. `only` filters the models."""
    # Repartition by bar key so prediction deduplication and the returns join share one shuffle.
    predictions = read_table(spark, data_dir, "predictions").repartition(*BAR_KEY)
    latest_scores = scores.latest_predictions(predictions)
    settings, returns = backtest_inputs(spark, data_dir)
    settings = settings if only is None else settings.filter(only)
    return scores.scored_panel(latest_scores, settings, returns, carry)
