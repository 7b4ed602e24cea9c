"""Jobs that report on the performance, risk and prediction quality of users' models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.operators import audits, equity, holdings, monitoring, score_quality
from equirank.operators.ordering import with_position
from equirank.operators.significance import monte_carlo_p_values
from equirank.operators.universes import universe_members
from equirank.plans import inputs
from equirank.plans.backtests import MODEL_KEY, leg_returns, model_curves, model_picks
from equirank.settings import SEED, require_at_least
from equirank.sources.tables import read_table
from equirank.sources.workspace import checkpoint

__all__ = [
    "model_leaderboard",
    "score_rank_correlation",
    "score_quintile_returns",
    "prediction_errors",
    "turnover_and_costs",
    "equity_drawdowns",
    "periodic_performance",
    "symbol_attribution",
    "model_vs_random",
    "prediction_coverage",
    "approx_score_quantiles",
    "approx_scored_symbols",
]


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models of each universe by the Sharpe ratio of their long-short curve."""
    owners = read_table(spark, data_dir, "model_runs").select(
        "model_id", "user_id", "universe"
    )
    models = equity.long_short_summary(model_curves(spark, data_dir), MODEL_KEY).join(
        owners, MODEL_KEY
    )
    order_by = [F.round("sharpe", 6).desc_nulls_last(), "model_id"]
    return with_position(
        checkpoint(models), ["universe"], order_by, "position"
    ).selectExpr(
        "universe",
        "model_id",
        "user_id",
        "n_dates",
        "final_equity",
        "sharpe",
        "position + 1 AS place",
    )


def score_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation between scores and returns per model and day."""
    return score_quality.rank_correlation(inputs.model_panel(spark, data_dir))


def score_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean return by score quintile, to check that returns fall with score."""
    return score_quality.quintile_returns(inputs.model_panel(spark, data_dir))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly regression error and hit rate."""
    return score_quality.monthly_errors(inputs.model_panel(spark, data_dir))


def turnover_and_costs(
    spark: SparkSession, data_dir: str, cost: float = 0.001
) -> DataFrame:
    """Compute daily rebalancing turnover and net equity, charging `cost` per unit of turnover."""
    daily_df = holdings.with_turnover(model_picks(spark, data_dir), MODEL_KEY)
    net_return = (F.col("long_short") - cost * F.col("turnover")).alias("net_return")
    net_df = daily_df.select(*MODEL_KEY, "trade_date", "turnover", net_return)
    return net_df.withColumn("net_equity", equity.compound("net_return", MODEL_KEY))


def equity_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and longest drawdown duration for each equity curve."""
    return equity.drawdowns(model_curves(spark, data_dir), MODEL_KEY)


def periodic_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's long-short return, risk and market beta by month, year and overall."""
    _, returns = inputs.backtest_inputs(spark, data_dir)
    market = equity.market_returns(returns)
    return equity.periodic_performance(leg_returns(spark, data_dir), market, MODEL_KEY)


def symbol_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each model's long and short returns to individual symbols."""
    return holdings.symbol_attribution(model_picks(spark, data_dir), MODEL_KEY)


def model_vs_random(
    spark: SparkSession, data_dir: str, n_runs: int = 500, seed: int = SEED
) -> DataFrame:
    """Estimate a one-sided Monte Carlo p-value for each model's long leg against random picks.

    With 500 runs the standard error of the estimate is at most 0.023.
    """
    panel = inputs.model_panel(spark, data_dir)
    return monte_carlo_p_values(panel, require_at_least(n_runs, 1, "n_runs"), seed)


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile predictions against run requests, universe membership and prices."""
    return audits.prediction_coverage(
        read_table(spark, data_dir, "predictions"),
        read_table(spark, data_dir, "model_runs"),
        universe_members(read_table(spark, data_dir, "universe_lines")),
        inputs.current_prices(spark, data_dir),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly score quantiles to detect drift or constant predictions."""
    return monitoring.score_quantiles(
        read_table(spark, data_dir, "predictions"), [10, 50, 90]
    )


def approx_scored_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of scored symbols and symbol-days per user, by month and overall."""
    return monitoring.scored_symbol_counts(
        read_table(spark, data_dir, "predictions"),
        read_table(spark, data_dir, "model_runs"),
    )
