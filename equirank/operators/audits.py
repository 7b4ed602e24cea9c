"""Data quality reports that flag missing or invalid inputs before a model or backtest masks them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equirank.columns import BAR_KEY, MEASURES
from equirank.functions.numbers import finite_columns
from equirank.operators.bars import deduplicate_bars
from equirank.operators.joins import prepare_lookup_table, salted_join
from equirank.sources.workspace import checkpoint


def audit_price_quality(prices: DataFrame) -> DataFrame:
    """Report duplicates, missing or invalid values, and missing trading days for each symbol."""
    quality_checks = {
        "n_incomplete": F.greatest(*[F.isnull(name) for name in MEASURES]),
        "n_nonpositive": F.least(*[name for name in MEASURES if name != "volume"]) <= 0,
        "n_inverted": F.col("high_price") < F.col("low_price"),
        "n_zero_volume": F.col("volume") == 0,
    }
    flags = [F.max(condition).alias(name) for name, condition in quality_checks.items()]
    bars = (
        prices.select(*BAR_KEY, *finite_columns(MEASURES))
        .groupBy(*BAR_KEY)
        .agg(F.count("*").alias("n_rows"), *flags)
    )
    age_in_days = F.row_number().over(Window.orderBy(F.desc("trade_date"))) - 1
    calendar = (
        prices.select("trade_date")
        .distinct()
        .withColumn("age", age_in_days.cast("bigint"))
    )
    previous_age = F.lag("age").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return (
        bars.join(prepare_lookup_table(calendar), "trade_date")
        .withColumn("gap", F.coalesce(previous_age - F.col("age") - 1, F.lit(0)))
        .groupBy("symbol")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_bars"),
            *[F.count_if(name).alias(name) for name in quality_checks],
            F.sum("gap").alias("n_missing_days"),
            F.max("gap").alias("longest_gap"),
            F.min("age").alias("stale_days"),
        )
    )


def prediction_coverage(
    predictions: DataFrame, requests: DataFrame, members: DataFrame, prices: DataFrame
) -> DataFrame:
    """Report each model's duplicate, rescored and unmatched predictions and unscored universe bars."""
    min_date = predictions.agg(F.min("trade_date")).scalar()
    bars = checkpoint(
        deduplicate_bars(prices.filter(F.col("trade_date") >= min_date), [])
    )
    members = checkpoint(members)
    requests = requests.select("model_id", "universe", F.lit(True).alias("has_request"))
    delivered = checkpoint(
        _count_delivered_predictions(predictions, requests, members, bars)
    )
    range_keys = ["universe", "first_date", "last_date"]
    expected = _count_universe_bars(
        delivered.select(*range_keys).distinct(), members, bars
    )
    count_cols = [
        "n_rows",
        "n_keys",
        "n_rescored",
        "n_without_bar",
        "n_outside",
        "n_unscored",
    ]
    return (
        delivered.join(expected, range_keys, "left")
        .withColumn("n_unscored", F.col("n_bars") - F.col("n_scored_bars"))
        .join(requests.drop("universe"), "model_id", "full")
        .select(
            "model_id",
            F.col("has_request").isNotNull().alias("has_request"),
            *count_cols,
        )
        .fillna(0, count_cols)
    )


def _count_delivered_predictions(
    predictions: DataFrame, requests: DataFrame, members: DataFrame, bars: DataFrame
) -> DataFrame:
    """Count predictions per model, pre-aggregating by symbol before joining to the universes."""
    symbol_counts = (
        predictions.groupBy("model_id", *BAR_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            (F.max("scored_at") > F.min("scored_at")).alias("rescored"),
        )
        .join(bars.withColumn("has_bar", F.lit(True)), BAR_KEY, "left")
        .groupBy("model_id", "symbol")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_keys"),
            F.count_if("rescored").alias("n_rescored"),
            F.count("has_bar").alias("n_with_bar"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    return (
        symbol_counts.join(requests, "model_id", "left")
        .join(members.withColumn("listed", F.lit(True)), ["universe", "symbol"], "left")
        .groupBy("model_id", "universe")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_rows", "n_keys", "n_rescored")],
            F.sum(F.col("n_keys") - F.col("n_with_bar")).alias("n_without_bar"),
            F.sum(F.when(F.isnull("listed"), F.col("n_keys"))).alias("n_outside"),
            F.sum(F.when(F.col("listed"), F.col("n_with_bar")).otherwise(0)).alias(
                "n_scored_bars"
            ),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def _count_universe_bars(
    date_ranges: DataFrame, members: DataFrame, bars: DataFrame
) -> DataFrame:
    """Count a universe's bars per date range. Ranges are exploded into days to avoid a range join."""
    member_bars = salted_join(members, bars, ["symbol"], ["universe"])
    daily_counts = member_bars.groupBy("universe", "trade_date").count()
    return (
        date_ranges.withColumn(
            "trade_date", F.explode(F.sequence("first_date", "last_date"))
        )
        .join(daily_counts, ["universe", "trade_date"])
        .groupBy(*date_ranges.columns)
        .agg(F.sum("count").alias("n_bars"))
    )
