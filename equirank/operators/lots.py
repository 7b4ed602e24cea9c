"""FIFO lot matching without a sequential pass over each symbol's trades.

FIFO pairs a symbol's nth share bought with its nth share sold, and the later of the two trades
closes the position. Each trade is therefore an interval of cumulative quantity on its side, and
matching reduces to merging the buy intervals with the sell intervals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.functions.numbers import finite_or_null
from equirank.operators.ordering import with_previous_values, with_exclusive_cumsum
from equirank.sources.workspace import checkpoint

_SIDE_KEY = ["symbol", "trade_type"]
_TRADE_ORDER = ["traded_at", "trade_id"]

# A remainder up to this fraction of the cumulative quantity is rounding error, not an open lot.
_ROUNDING_TOLERANCE = 1e-13


def match_lots(ledger: DataFrame) -> DataFrame:
    """Return each trade's `closed_qty`, `realised_profit` and remaining `open_qty` under FIFO.

    Only buys and sells with a symbol, a finite price and a finite positive quantity are included.
    """
    trades = ledger.filter(
        F.isnotnull("symbol") & F.col("trade_type").isin("buy", "sell")
    )
    trades = trades.filter(
        finite_or_null("price").isNotNull() & (finite_or_null("qty") > 0)
    )
    lots = checkpoint(
        with_exclusive_cumsum(trades, _SIDE_KEY, _TRADE_ORDER, "qty", "start")
    )

    unpivot_expr = (
        "stack(2, buy.turn.trade_id, buy > sell, sell.turn.trade_id, sell > buy)"
    )
    matched = (
        _find_lot_overlaps(lots)
        .selectExpr(
            f"{unpivot_expr} AS (trade_id, closes)",
            "shares",
            "sell.price - buy.price gain",
        )
        .groupBy("trade_id")
        .agg(
            F.expr("sum(shares) AS matched_qty"),
            F.expr("sum(IF(closes, shares, 0)) AS closed_qty"),
            F.expr("sum(IF(closes, shares * gain, 0)) AS realised_profit"),
        )
    )
    remaining_qty = F.col("qty") - F.zeroifnull("matched_qty")
    is_open = remaining_qty > _ROUNDING_TOLERANCE * (F.col("start") + F.col("qty"))
    return lots.join(matched, "trade_id", "left").select(
        "trade_id",
        *_SIDE_KEY,
        F.zeroifnull("closed_qty").alias("closed_qty"),
        F.zeroifnull("realised_profit").alias("realised_profit"),
        F.when(is_open | F.isnull("matched_qty"), remaining_qty)
        .otherwise(0.0)
        .alias("open_qty"),
    )


def _find_lot_overlaps(lots: DataFrame) -> DataFrame:
    """Return each overlapping `buy` and `sell` pair with the number of `shares` matched.

    An overlap of the two active intervals ends wherever a new interval starts or a side ends.
    """
    side_ends = lots.groupBy(*_SIDE_KEY).agg(
        F.max(F.col("start") + F.col("qty")).alias("start")
    )
    boundaries = lots.unionByName(side_ends, allowMissingColumns=True)
    lot = F.struct(F.struct(*_TRADE_ORDER).alias("turn"), "start", "price")
    lot_by_side = {
        side: F.when(F.col("trade_type") == side, lot) for side in ("buy", "sell")
    }
    order_by = ["start", *map(F.asc_nulls_last, _TRADE_ORDER)]
    return (
        with_previous_values(boundaries, ["symbol"], order_by, **lot_by_side)
        .selectExpr("buy", "sell", "start - greatest(buy.start, sell.start) AS shares")
        .filter("shares > 0 AND buy.price IS NOT NULL AND sell.price IS NOT NULL")
    )
