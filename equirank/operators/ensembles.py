"""Combine the scores of several models into a consensus score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.operators.joins import prepare_lookup_table
from equirank.operators.portfolios import SCORE_DECIMALS, CrowdedDays
from equirank.operators.scores import MODEL_DAY_KEY


def compute_score_ranges(panel: DataFrame) -> DataFrame:
    """Compute the `low` and `high` score per model and date, skipping constant-score groups."""
    return prepare_lookup_table(
        panel.groupBy("universe", *MODEL_DAY_KEY)
        .agg(F.min("score").alias("low"), F.max("score").alias("high"))
        .filter("high > low")
    )


def build_consensus_panel(
    panel: DataFrame, ranges: DataFrame, crowded_days: CrowdedDays | None = None
) -> DataFrame:
    """Average the min-max scaled scores across models for each universe, date and symbol.

    If the universes' `crowded_days` are given, `select_legs` can reuse the aggregation's shuffle.
    """
    scaled_score_sql = "try_divide(score - low, high - low) AS score"
    scaled = (
        panel.filter("score IS NOT NULL")
        .join(ranges.drop("universe"), MODEL_DAY_KEY)
        .selectExpr("universe", "trade_date", "symbol", scaled_score_sql, "log_return")
    )
    if crowded_days is not None:
        scaled = crowded_days.spread(scaled)
    return scaled.groupBy(*scaled.drop("score", "log_return").columns).agg(
        F.round(F.avg("score"), SCORE_DECIMALS).alias("score"),
        F.first("log_return").alias("log_return"),
    )
