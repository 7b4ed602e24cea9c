"""Jobs that turn scores into portfolios, equity curves and metrics."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.columns import CURVE_NAMES, RELATIVE_CHANGES
from equirank.operators import ensembles, equity, features, portfolios, scores
from equirank.operators.backtesting import (
    backtest,
    backtest_period,
    lagged_score_runs,
    random_backtest,
)
from equirank.operators.buffering import compute_buffered_holdings
from equirank.operators.portfolios import SCORE_DECIMALS, CrowdedDays
from equirank.plans import inputs
from equirank.plans.datasets import DatasetFolder
from equirank.session import run_concurrently
from equirank.settings import (
    BACKTEST_START,
    LEG_SIZE,
    RANDOM_RUNS,
    SEED,
    VALIDATION_END,
    DateLike,
    as_date,
    require_at_least,
)
from equirank.sources import files
from equirank.sources.csv_files import write_csv
from equirank.sources.tables import read_table
from equirank.sources.text_files import read_lines
from equirank.sources.workspace import checkpoint, output_folder

__all__ = [
    "align_score_files",
    "backtest_score_files",
    "score_file_metrics",
    "scored_panel",
    "portfolio_picks",
    "leg_returns",
    "backtest_models",
    "backtest_metrics",
    "random_baseline",
    "random_baseline_metrics",
    "volume_momentum_backtest",
    "feature_backtest_sweep",
    "leg_size_sweep",
    "ensemble_backtest",
    "buffered_portfolio",
]

MODEL_KEY = ["model_id"]

_log = logging.getLogger(__name__)


def write_real_results(
    curves: DataFrame, folder: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Write `real_equity` and `real_metrics` as CSV with headers and return the curves."""
    curves = checkpoint(curves)
    run_concurrently(
        curves.sparkSession,
        lambda: write_csv(
            curves.select(*keys, "trade_date", *CURVE_NAMES), f"{folder}/real_equity"
        ),
        lambda: write_csv(equity.curve_metrics(curves, keys), f"{folder}/real_metrics"),
    )
    return curves


def write_random_results(
    curves: DataFrame, folder: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Write `simul_equity` and `simul_metrics` as CSV with headers and return the curves."""
    curves = checkpoint(curves)
    equity_levels = curves.select(*keys, "simulation", "trade_date", *CURVE_NAMES)
    run_concurrently(
        curves.sparkSession,
        lambda: write_csv(equity_levels, f"{folder}/simul_equity"),
        lambda: write_csv(
            equity.average_metrics(curves, keys), f"{folder}/simul_metrics"
        ),
    )
    return curves


def align_score_files(
    spark: SparkSession, data_dir: str, validation_end: DateLike = VALIDATION_END
) -> DataFrame:
    """Join score lines to market data by row index, keeping unmatched rows from both sides."""
    market = inputs.load_market_returns(
        spark, data_dir, as_date(validation_end, "validation_end")
    )
    lines = read_table(spark, data_dir, "score_lines")
    return scores.align_scores(market, scores.parse_indexed_scores(lines))


def backtest_score_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: DateLike = BACKTEST_START,
    leg_size: int = LEG_SIZE,
    score_files: str | None = None,
    datasets_dir: str | None = None,
    n_runs: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Backtest positional score files against their corresponding market data.

    Scores are read from `score_files` if given, otherwise from the `score_lines` table. Market
    data is read from `datasets_dir` if given, otherwise it is exported first. Row index is the
    only join key, so both row counts are written to `alignment.json` alongside the curves and
    metrics, and a mismatch logs a warning. If `n_runs` is positive, results for that many random
    portfolios are also written as a benchmark.
    """
    start = as_date(start, "start")
    leg_size = require_at_least(leg_size, 1, "leg_size")
    folder = output_folder(spark, output_dir, "backtest_score_files")
    datasets = DatasetFolder(spark, datasets_dir or folder)
    if datasets_dir is None:
        datasets.write_market_data(
            inputs.load_market_returns(spark, data_dir, VALIDATION_END)
        )
    market = datasets.read_market_data()
    if score_files is None:
        indexed_scores = scores.parse_indexed_scores(
            read_table(spark, data_dir, "score_lines")
        )
    else:
        indexed_scores = scores.parse_indexed_scores(read_lines(spark, score_files))

    counts = {"n_scores": indexed_scores.count(), "n_market_rows": market.count()}
    files.write_json(spark, f"{folder}/alignment.json", counts)
    if counts["n_scores"] != counts["n_market_rows"]:
        _log.warning("%(n_scores)d scores for %(n_market_rows)d market rows", counts)

    panel = backtest_period(
        market.join(indexed_scores, "row_index", "left"), start, leg_size
    )
    skewed_days = CrowdedDays(market)
    if n_runs > 0:
        random_panel = panel.withColumn("n_runs", F.lit(n_runs))
        write_random_results(
            random_backtest(random_panel, [], seed, crowded=skewed_days), folder
        )
    return write_real_results(backtest(panel, crowded=skewed_days), folder)


def score_file_metrics(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = BACKTEST_START,
    leg_size: int = LEG_SIZE,
    n_runs: int = RANDOM_RUNS,
    seed: int = SEED,
) -> DataFrame:
    """Compare the score files' backtest metrics with the mean metrics of random portfolios.

    The result has three rows for each value of `picks`: `real` and `random`.
    """
    start = as_date(start, "start")
    leg_size = require_at_least(leg_size, 1, "leg_size")
    aligned = align_score_files(spark, data_dir).drop("row_index", "status")
    panel = checkpoint(backtest_period(aligned, start, leg_size))
    random_panel = panel.withColumn(
        "n_runs", F.lit(require_at_least(n_runs, 1, "n_runs"))
    )
    real = equity.curve_metrics(backtest(panel)).selectExpr(
        "'real' AS picks", "*", "1L AS n_runs"
    )
    random = equity.average_metrics(random_backtest(random_panel, [], seed))
    return random.selectExpr("'random' AS picks", "*").unionByName(real)


def scored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate predictions to each model's latest scores and join the realised returns."""
    return inputs.model_panel(spark, data_dir)


def _skewed_model_days(spark: SparkSession, data_dir: str) -> CrowdedDays:
    return CrowdedDays(read_table(spark, data_dir, "predictions"), MODEL_KEY)


def _skewed_market_days(spark: SparkSession, data_dir: str, start: date) -> CrowdedDays:
    return CrowdedDays(
        inputs.current_prices(spark, data_dir).filter(F.col("trade_date") >= start)
    )


def model_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's long and short picks, with their returns and the leg size."""
    panel = inputs.model_panel(spark, data_dir)
    return portfolios.select_legs(panel, MODEL_KEY, _skewed_model_days(spark, data_dir))


def portfolio_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols that each model buys and shorts on each date."""
    return model_picks(spark, data_dir).drop("log_return", "k")


def leg_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily equal-weighted long and short returns and their spread."""
    return portfolios.leg_returns(model_picks(spark, data_dir), MODEL_KEY)


def model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's equity curves without writing them."""
    return equity.equity_curves(leg_returns(spark, data_dir), MODEL_KEY)


def backtest_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each model with its configured start date and leg size, and write the results."""
    folder = output_folder(spark, output_dir, "backtest_models")
    return write_real_results(model_curves(spark, data_dir), folder, MODEL_KEY)


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's curves as final equity, volatility and Sharpe ratio."""
    return equity.curve_metrics(model_curves(spark, data_dir), MODEL_KEY)


def _random_curves(
    spark: SparkSession, data_dir: str, seed: int, keep: Sequence[str] = ()
) -> DataFrame:
    panel = inputs.model_panel(
        spark, data_dir, carry=["n_runs"], only=F.col("n_runs") >= 1
    )
    return random_backtest(
        panel, MODEL_KEY, seed, keep, _skewed_model_days(spark, data_dir)
    )


def random_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Backtest random portfolios sampled from each model's symbols and dates as a baseline."""
    curves = _random_curves(
        spark, data_dir, seed, ["n_symbols", "long_symbols", "short_symbols"]
    )
    return write_random_results(
        curves, output_folder(spark, output_dir, "random_baseline"), MODEL_KEY
    )


def random_baseline_metrics(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute each model's baseline metrics by averaging over its random runs."""
    return equity.average_metrics(_random_curves(spark, data_dir, seed), MODEL_KEY)


def volume_momentum_backtest(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = BACKTEST_START,
    leg_size: int = LEG_SIZE,
) -> DataFrame:
    """Backtest a daily long-short strategy that ranks symbols by weekly growth in traded value."""
    volume_features = features.compute_volume_features(
        inputs.traded_values(spark, data_dir)
    )
    score = F.round("cv_rel_5_10", SCORE_DECIMALS).alias("score")
    scored = volume_features.select("trade_date", "symbol", "log_return", score)
    start = as_date(start, "start")
    panel = backtest_period(scored, start, require_at_least(leg_size, 1, "leg_size"))
    return backtest(
        panel, [], ["longs", "shorts"], _skewed_market_days(spark, data_dir, start)
    )


def feature_backtest_sweep(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = BACKTEST_START,
    leg_size: int = LEG_SIZE,
) -> DataFrame:
    """Backtest each relative-change feature as a score at lag 0 and lag 1 (no look-ahead bias)."""
    k = F.lit(require_at_least(leg_size, 1, "leg_size"))
    volume_features = features.compute_volume_features(
        inputs.traded_values(spark, data_dir)
    )
    start = as_date(start, "start")
    skewed_days = _skewed_market_days(spark, data_dir, start)
    panel = lagged_score_runs(
        volume_features, RELATIVE_CHANGES, start, skewed_days
    ).withColumn("k", k)
    run = F.col("run")
    n_features = len(RELATIVE_CHANGES)
    return equity.curve_metrics(
        backtest(panel, ["run"], crowded=skewed_days), ["run"]
    ).select(
        F.lit(RELATIVE_CHANGES)[run % n_features].alias("feature"),
        (run >= n_features).cast("int").alias("lag_bars"),
        "metric",
        *CURVE_NAMES,
    )


def leg_size_sweep(
    spark: SparkSession, data_dir: str, leg_sizes: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Compute each model's backtest metrics for every leg size in `leg_sizes`."""
    require_at_least(min(leg_sizes), 1, "each leg size")
    keys = [*MODEL_KEY, "leg_size"]
    panel = inputs.model_panel(spark, data_dir)
    skewed_days = _skewed_model_days(spark, data_dir)
    picks = portfolios.select_legs_by_size(panel, MODEL_KEY, leg_sizes, skewed_days)
    curves = equity.equity_curves(portfolios.leg_returns(picks, keys), keys)
    return equity.curve_metrics(curves, keys)


def ensemble_backtest(
    spark: SparkSession, data_dir: str, leg_size: int = LEG_SIZE
) -> DataFrame:
    """Blend the scores of all models on the same universe and backtest the consensus."""
    k = F.lit(require_at_least(leg_size, 1, "leg_size"))
    panel = inputs.model_panel(
        spark, data_dir, carry=["universe"], only=F.isnotnull("universe")
    )
    panel = checkpoint(panel.drop("k"))
    score_ranges = ensembles.compute_score_ranges(panel)
    day_key = ["universe", "trade_date"]
    skewed_days = CrowdedDays(panel, ["universe"])
    consensus = ensembles.build_consensus_panel(panel, score_ranges, skewed_days)
    return (
        backtest(consensus.withColumn("k", k), ["universe"], crowded=skewed_days)
        .join(
            score_ranges.groupBy(*day_key).agg(F.count("*").alias("n_models")), day_key
        )
        .select(*day_key, "n_models", *CURVE_NAMES)
    )


def buffered_portfolio(spark: SparkSession, data_dir: str, band: int = 2) -> DataFrame:
    """Backtest a long leg that holds each symbol until it leaves the model's top `band * k`."""
    panel = inputs.model_panel(spark, data_dir)
    skewed_days = _skewed_model_days(spark, data_dir)
    holdings = compute_buffered_holdings(
        panel, require_at_least(band, 1, "band"), skewed_days
    )
    return holdings.withColumn("long_only", equity.compound("longs", MODEL_KEY))
