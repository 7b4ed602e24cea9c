"""Equity curves and performance metrics.

Inputs have one row per run and date, so the number of dates bounds each window partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from equirank.columns import CURVE_RETURNS, CURVE_NAMES
from equirank.functions.numbers import exact_stddev, has_multiple_values
from equirank.functions.times import month_start, period_name

TRADING_DAYS = 252


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    run_window = Window.partitionBy(*keys).orderBy("trade_date")
    return run_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def compound(return_col: str, keys: Sequence[str] = ()) -> Column:
    """Compound log returns from an initial equity of 1. A null return nulls only that date."""
    return F.when(
        F.isnotnull(return_col), F.exp(F.sum(return_col).over(_cumulative_window(keys)))
    )


def equity_curves(
    legs: DataFrame, keys: Sequence[str] = (), passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Compound the daily leg returns. `long_the_short` buys the short leg; it is not negated."""
    curves = [
        compound(return_col, keys).alias(curve)
        for curve, return_col in CURVE_RETURNS.items()
    ]
    return legs.select(*keys, "trade_date", *passthrough_cols, *curves)


def curve_metrics(curves: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return three `metric` rows per run, with one column per curve.

    The definitions are non-standard. Volatility is the standard deviation of equity levels, and
    Sharpe is the total return divided by that, with no annualisation and no risk-free rate.
    """
    summary = curves.groupBy(*keys).agg(
        F.count("*").alias("n_dates"),
        *[
            F.max_by(curve, "trade_date").alias(f"final_{curve}")
            for curve in CURVE_NAMES
        ],
        *[exact_stddev(curve).alias(f"spread_{curve}") for curve in CURVE_NAMES],
    )
    formulas = {
        "Final-Equity": "final_{0}",
        "Volatility": "spread_{0}",
        "Sharpe": "try_divide(final_{0} - 1, spread_{0})",
    }
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            *[F.expr(formula.format(curve)).alias(curve) for curve in CURVE_NAMES],
        )
        for metric, formula in formulas.items()
    ]
    return summary.filter("n_dates > 0").select(
        *keys, F.inline(F.array(*metric_structs))
    )


def average_metrics(curves: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Average each metric across a run's simulations. Sharpe is therefore a mean of ratios."""
    return (
        curve_metrics(curves, [*keys, "simulation"])
        .groupBy(*keys, "metric")
        .agg(
            F.count("*").alias("n_runs"),
            *[F.avg(curve).alias(curve) for curve in CURVE_NAMES],
        )
    )


def long_short_summary(curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_dates` and the long-short curve's `final_equity` and `sharpe` for each run."""
    final_equity = F.max_by("long_short", "trade_date")
    return curves.groupBy(*keys).agg(
        F.count("*").alias("n_dates"),
        final_equity.alias("final_equity"),
        F.try_divide(final_equity - 1, exact_stddev("long_short")).alias("sharpe"),
    )


def drawdowns(curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each curve's maximum drawdown, trough date and longest drawdown duration."""
    curve_keys = [*keys, "curve"]
    window = _cumulative_window(curve_keys)
    peak = F.greatest(F.lit(1.0), F.max("level").over(window))
    last_peak_step = F.max(F.when(F.col("drawdown") == 0, F.col("step"))).over(window)
    trough_date = F.min_by("trade_date", F.struct(-F.col("drawdown"), "trade_date"))
    return (
        curves.unpivot([*keys, "trade_date"], CURVE_NAMES, "curve", "level")
        .filter("level IS NOT NULL")
        .withColumns(
            {
                "drawdown": F.round(1 - F.col("level") / peak, 9),
                "step": F.count("*").over(window),
            }
        )
        .withColumn("spell", F.col("step") - F.zeroifnull(last_peak_step))
        .groupBy(*curve_keys)
        .agg(
            F.max("drawdown").alias("max_drawdown"),
            F.when(F.max("drawdown") > 0, trough_date).alias("trough_date"),
            F.max("spell").alias("longest_spell"),
        )
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute the daily `market_return` as the mean log return across all symbols."""
    return returns.groupBy("trade_date").agg(F.avg("log_return").alias("market_return"))


def periodic_performance(
    legs: DataFrame, market: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute long-short return, annualised risk and market beta by month, by year and overall."""
    volatility = exact_stddev("long_short") * math.sqrt(TRADING_DAYS)
    beta = F.when(
        has_multiple_values("market_return"),
        F.regr_slope("long_short", "market_return"),
    )
    metrics = {
        "n_dates": F.count("*"),
        "total_return": F.expm1(F.sum("long_short")),
        "annual_volatility": volatility,
        "annual_sharpe": F.try_divide(F.avg("long_short") * TRADING_DAYS, volatility),
        "market_beta": beta,
    }
    return (
        legs.filter("long_short IS NOT NULL")
        .join(market, "trade_date")
        .withColumns(
            {"month": month_start("trade_date"), "year": F.trunc("trade_date", "year")}
        )
        .groupingSets([[*keys, "month"], [*keys, "year"], keys], *keys, "month", "year")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(*keys, period_name("month", "year").alias("period"), *metrics)
    )
