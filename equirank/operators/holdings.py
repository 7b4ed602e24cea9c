"""Portfolio turnover and per-symbol return attribution for the selected legs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equirank.operators.portfolios import leg_returns


def with_turnover(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute leg returns and `turnover`, the sum of absolute weight changes since the prior date.

    All holdings on a date have the same absolute weight, so turnover only needs two counts: all
    holdings, and those on the same side as on the prior date. No leg is collected into an array.
    """
    side = F.col("is_long").cast("int") - F.col("is_short").cast("int")
    symbol_window = Window.partitionBy(*keys, "symbol").orderBy("trade_date")
    same_side = (side != 0) & (side == F.lag(side).over(symbol_window))
    annotated = positions.withColumn(
        "held_on", F.when(same_side, F.lag("trade_date").over(symbol_window))
    )
    latest_held_date = F.max("held_on").over(Window.partitionBy(*keys, "trade_date"))
    agg_exprs = [
        F.count_if(side != 0).alias("n_held"),
        F.max(1 / F.least("k", "n_symbols")).alias("weight"),
        F.max("held_on").alias("held_on"),
        F.count_if(F.col("held_on") == F.col("latest")).alias("n_held_then"),
    ]
    daily_legs = leg_returns(
        annotated.withColumn("latest", latest_held_date), keys, agg_exprs
    )

    def lag_column(name: str, default: float | None = None) -> Column:
        return F.lag(name, 1, default).over(
            Window.partitionBy(*keys).orderBy("trade_date")
        )

    n_retained = F.when(
        F.col("held_on") == lag_column("trade_date"), F.col("n_held_then")
    ).otherwise(0)
    opened = (F.col("n_held") - n_retained) * F.col("weight")
    closed = (lag_column("n_held", 0) - n_retained) * lag_column("weight", 0.0)
    resized = n_retained * F.abs(F.col("weight") - lag_column("weight", 0.0))
    daily_turnover = daily_legs.withColumn("turnover", opened + closed + resized)
    return daily_turnover.drop("n_held", "weight", "held_on", "n_held_then")


def symbol_attribution(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each symbol's days held per leg and its contribution to that leg's summed returns."""
    date_window = Window.partitionBy(*keys, "trade_date")
    contributions = {}
    for leg in ("long", "short"):
        position_return = F.when(F.col(f"is_{leg}"), F.col("log_return"))
        contributions[f"{leg}_contribution"] = F.try_divide(
            position_return, F.count(position_return).over(date_window)
        )
    return (
        positions.withColumns(contributions)
        .groupBy(*keys, "symbol")
        .agg(
            F.count_if("is_long").alias("n_long"),
            F.count_if("is_short").alias("n_short"),
            *[F.sum(F.zeroifnull(name)).alias(name) for name in contributions],
        )
    )
