"""Transformations for buy/sell signals and the trade ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equirank.columns import BAR_KEY, TRADE_COLUMNS
from equirank.functions.numbers import finite_or_null
from equirank.functions.text import first_matching_name, to_number, to_utc_timestamp
from equirank.functions.times import utc_date, utc_hour
from equirank.operators.ordering import with_previous_values
from equirank.settings import BUY_THRESHOLD
from equirank.sources.workspace import checkpoint

CHECK_ORDER = ["checked_at", "check_id"]
LATE_AFTER_MINUTES = 10


def compute_signals(checks: DataFrame, threshold: float = BUY_THRESHOLD) -> DataFrame:
    """Deduplicate price checks and add `trade_signal`: buy at or below `threshold`, sell above.

    The signal is null if the price is null or non-finite. Supports batch and streaming input.
    """
    price = F.col("stock_price")
    signal = F.when(price <= threshold, "buy").when(price > threshold, "sell")
    # `check_id` determines `symbol`, but a string column must be among the keys for Spark to
    # deduplicate with a hash aggregate.
    return (
        checks.withColumn("stock_price", finite_or_null(price))
        .dropDuplicates(["check_id", "symbol"])
        .withColumn("trade_signal", signal)
    )


def hourly_signal_counts(signals: DataFrame) -> DataFrame:
    """Count buy, sell, unpriced and late-arriving checks per symbol and UTC hour."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("checked_at")
    return signals.groupBy("symbol", utc_hour("checked_at").alias("hour_start")).agg(
        F.count_if(F.col("trade_signal") == "buy").alias("n_buy"),
        F.count_if(F.col("trade_signal") == "sell").alias("n_sell"),
        F.count_if(F.isnull("trade_signal")).alias("n_unpriced"),
        F.count_if(delay_micros > LATE_AFTER_MINUTES * 60_000_000).alias("n_late"),
    )


def provisional_bars(signals: DataFrame) -> DataFrame:
    """Aggregate priced checks into one OHLC bar per symbol and UTC date."""
    sort_key = F.struct(*CHECK_ORDER)
    return (
        signals.filter("stock_price IS NOT NULL")
        .groupBy("symbol", utc_date("checked_at").alias("trade_date"))
        .agg(
            F.min_by("stock_price", sort_key).alias("open_price"),
            F.max("stock_price").alias("high_price"),
            F.min("stock_price").alias("low_price"),
            F.max_by("stock_price", sort_key).alias("close_price"),
            F.count("*").alias("n_checks"),
        )
    )


def signal_changes(signals: DataFrame) -> DataFrame:
    """Return the priced checks whose signal differs from the symbol's previous signal."""
    columns = ["check_id", "symbol", "checked_at", "stock_price", "trade_signal"]
    priced = signals.filter("trade_signal IS NOT NULL").select(*columns)
    return (
        with_previous_values(
            priced, ["symbol"], CHECK_ORDER, last=F.struct("check_id", "trade_signal")
        )
        .filter("trade_signal <> last.trade_signal")
        .select(*columns, F.col("last.check_id").alias("previous_check_id"))
    )


def parse_trade_records(records: DataFrame) -> DataFrame:
    """Parse `price`, `qty` and `traded_at`, and add a rejection `reason` to invalid records."""
    typed_columns = {
        "price": to_number(F.col("price_text")),
        "qty": to_number(F.col("qty_text")),
        "traded_at": to_utc_timestamp(F.col("time_text")),
    }
    reject_rules = {
        "missing_trade_id": F.coalesce("trade_id", F.lit("")) == "",
        "missing_trade_type": F.isnull("trade_type"),
        "bad_price": F.isnull("price"),
        "bad_qty": F.isnull("qty"),
        "bad_time": F.isnull("traded_at"),
    }
    return records.withColumns(typed_columns).withColumn(
        "reason", first_matching_name(reject_rules)
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return invalid records with their raw columns and rejection reason."""
    return parsed.filter("reason IS NOT NULL").drop("price", "qty", "traded_at")


def latest_trades(parsed: DataFrame) -> DataFrame:
    """Return the latest valid record per trade, as a ledger row with its `record_id`."""
    fields = F.struct(
        *[name for name in TRADE_COLUMNS if name != "trade_id"], "record_id"
    )
    return (
        parsed.filter("reason IS NULL")
        .groupBy("trade_id")
        .agg(F.max_by(fields, "record_id").alias("trade"))
        .select("trade_id", "trade.*")
    )


def unapplied_trades(trades: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return trades that are new or have a higher `record_id` than their ledger row."""
    existing = ledger.select("trade_id", F.col("record_id").alias("held"))
    upserts = trades.join(existing, "trade_id", "left").filter(
        "held IS NULL OR record_id > held"
    )
    return upserts.drop("held")


def daily_positions(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute position and cash per symbol and day with trades, marked to the latest close.

    Trades are aggregated by day before the running totals. Closes before the first trade date
    are reduced to one per symbol map-side, so older history is scanned but not shuffled.
    """
    signed_qty = F.when(F.col("trade_type") == "buy", F.col("qty")).otherwise(
        -F.col("qty")
    )
    daily_trades = checkpoint(
        ledger.filter(F.isnotnull("symbol") & F.col("trade_type").isin("buy", "sell"))
        .filter(finite_or_null("price").isNotNull() & finite_or_null("qty").isNotNull())
        .groupBy("symbol", utc_date("traded_at").alias("trade_date"))
        .agg(
            F.count("*").alias("n_trades"),
            F.sum(signed_qty).alias("bought"),
            F.sum(-signed_qty * F.col("price")).alias("received"),
        )
    )
    first_trade_date = daily_trades.agg(F.min("trade_date")).scalar()
    closes = (
        prices.filter(finite_or_null("close_price").isNotNull())
        .withColumn("known_on", F.greatest("trade_date", first_trade_date))
        .groupBy("symbol", "known_on")
        .agg(F.max_by("close_price", "trade_date").alias("close_price"))
        .withColumnRenamed("known_on", "trade_date")
    )
    running_window = Window.partitionBy("symbol").orderBy("trade_date")
    return (
        daily_trades.unionByName(closes, allowMissingColumns=True)
        .select(
            *BAR_KEY,
            "n_trades",
            F.sum("bought").over(running_window).alias("net_qty"),
            F.sum("received").over(running_window).alias("cash"),
            F.last("close_price", ignorenulls=True)
            .over(running_window)
            .alias("mark_price"),
        )
        .filter("n_trades IS NOT NULL")
        .withColumn("profit", F.expr("cash + net_qty * mark_price"))
    )


def audit_trades(ledger: DataFrame, signals: DataFrame) -> DataFrame:
    """Compare each trade with the latest signal for its symbol at or before the trade time.

    The as-of join unions and sorts checks and trades, so each trade matches at most one check.
    """
    checks = signals.filter("trade_signal IS NOT NULL").select(
        "symbol",
        F.col("checked_at").alias("moment"),
        "check_id",
        "trade_signal",
        "stock_price",
    )
    trades = ledger.select(
        "symbol", F.col("traded_at").alias("moment"), "trade_id", "trade_type", "price"
    )
    events = checks.unionByName(trades, allowMissingColumns=True)
    order_by = ["moment", F.asc_nulls_last("check_id"), "trade_id"]
    check = F.when(
        F.isnotnull("check_id"), F.struct("check_id", "trade_signal", "stock_price")
    )
    return (
        with_previous_values(events, ["symbol"], order_by, standing=check)
        .filter("trade_id IS NOT NULL")
        .select(
            "trade_id",
            "standing.check_id",
            "standing.trade_signal",
            finite_or_null(F.col("price") - F.col("standing.stock_price")).alias(
                "price_gap"
            ),
            _audit_status(F.col("standing.trade_signal")).alias("verdict"),
        )
    )


def _audit_status(signal: Column) -> Column:
    return (
        F.when(signal.isNull(), "no_check")
        .when(signal == F.col("trade_type"), "agrees")
        .otherwise("differs")
    )
