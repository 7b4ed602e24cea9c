"""Clean daily bars and compute their returns.

Deduplication runs as an aggregate, so duplicates are combined map-side before the shuffle. Each
symbol then has at most one row per calendar day, which keeps per-symbol window partitions small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equirank.columns import BAR_KEY, MEASURES
from equirank.functions.numbers import finite_columns
from equirank.session import rows_per_task, sorting_partitions


def deduplicate_bars(
    prices: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return one row per symbol and date, replacing NaN and infinite measures with null."""
    return prices.select(*BAR_KEY, *finite_columns(measures)).dropDuplicates(BAR_KEY)


def repartition_by_symbol(bars: DataFrame) -> DataFrame:
    """Repartition bars by symbol, sizing partitions so each task can sort its features in memory.

    Deduplication and all per-symbol operations then reuse this shuffle. Bars are deduplicated
    before it only if a symbol would otherwise exceed the per-task row limit.
    """
    spark = bars.sparkSession
    counts = bars.groupBy("symbol").count()
    n_rows, max_symbol_rows = counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    if max_symbol_rows > rows_per_task(spark):
        bars = bars.dropDuplicates(BAR_KEY)
    return bars.repartition(sorting_partitions(spark, n_rows), "symbol")


def log_return() -> Column:
    """Return log(adj_close / previous adj_close), or null unless the ratio is positive."""
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    return F.log(F.try_divide("adj_close", F.lag("adj_close").over(symbol_window)))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute each bar's `log_return` and `filled_return` (nulls imputed with the symbol mean)."""
    mean_return = F.avg("log_return").over(Window.partitionBy("symbol"))
    return (
        deduplicate_bars(prices, ["adj_close"])
        .select(*BAR_KEY, log_return().alias("log_return"))
        .withColumn("filled_return", F.coalesce("log_return", mean_return))
    )


def realised_returns(prices: DataFrame, start_date: Column) -> DataFrame:
    """Select the imputed returns from `start_date` onwards as `log_return`, for backtesting."""
    return (
        daily_returns(prices)
        .filter(F.col("trade_date") >= start_date)
        .select(*BAR_KEY, F.col("filled_return").alias("log_return"))
    )
