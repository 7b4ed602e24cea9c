"""Metrics for how well each model's scores predict realised returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equirank.functions.times import month_start
from equirank.operators.joins import apply_by_group_size, prepare_lookup_table
from equirank.operators.ordering import with_position
from equirank.operators.portfolios import WINDOW_ROWS, with_daily_position
from equirank.operators.scores import MODEL_DAY_KEY
from equirank.sources.workspace import checkpoint

_RANK_COLUMNS = ("score", "log_return")
_IS_COMPLETE_PAIR = "score IS NOT NULL AND log_return IS NOT NULL"


def rank_correlation(panel: DataFrame, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Compute the Spearman correlation between score and return per model and date."""
    rows = checkpoint(
        panel.select(
            *MODEL_DAY_KEY,
            "symbol",
            "score",
            F.round("log_return", 12).alias("log_return"),
        )
    )
    ranks = apply_by_group_size(
        rows.filter(_IS_COMPLETE_PAIR),
        MODEL_DAY_KEY,
        window_rows,
        small=_ranks_by_window,
        large=_ranks_by_range_partition,
    )
    x = F.col("score_rank")
    y = F.col("log_return_rank")
    correlation = F.try_divide(F.sum(x * y), F.sqrt(F.sum(x * x) * F.sum(y * y)))
    return (
        ranks.unionByName(
            rows.filter(f"NOT ({_IS_COMPLETE_PAIR})"), allowMissingColumns=True
        )
        .groupBy(*MODEL_DAY_KEY)
        .agg(F.count(x).alias("n_pairs"), correlation.alias("rank_correlation"))
    )


def _ranks_by_window(pairs: DataFrame) -> DataFrame:
    """Add zero-centred score and return ranks, using the average rank for ties."""
    day_window = Window.partitionBy(*MODEL_DAY_KEY)
    ranks = {}
    for name in _RANK_COLUMNS:
        n_below = F.rank().over(day_window.orderBy(name)) - 1
        n_above = F.count("*").over(day_window) - F.count("*").over(
            day_window.orderBy(name)
        )
        ranks[f"{name}_rank"] = (n_below - n_above) / 2
    return pairs.withColumns(ranks)


def _ranks_by_range_partition(pairs: DataFrame) -> DataFrame:
    """Add the same ranks as `_ranks_by_window`, splitting large dates and ties across tasks."""
    for name in _RANK_COLUMNS:
        ranked = with_position(
            pairs, MODEL_DAY_KEY, [name, "symbol"], "position", "size"
        )
        ties = (
            ranked.groupBy(*MODEL_DAY_KEY, name)
            .agg(F.min("position").alias("first"), F.max("position").alias("last"))
            .filter("last > first")
        )
        rank = F.expr("coalesce((first + last) / 2, position) - (size - 1) / 2")
        pairs = ranked.join(
            prepare_lookup_table(ties), [*MODEL_DAY_KEY, name], "left"
        ).select(*pairs.columns, rank.alias(f"{name}_rank"))
    return pairs


def quintile_returns(panel: DataFrame, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Compute each model's mean daily return by score quintile (1 has the highest scores)."""
    ranked = with_daily_position(
        panel.filter("score IS NOT NULL").drop("k"), window_rows
    )
    return (
        ranked.filter("n_symbols >= 5")
        .groupBy(
            *MODEL_DAY_KEY, F.expr("int(1 + (5 * position) DIV n_symbols) AS quintile")
        )
        .agg(F.count("*").alias("n_rows"), F.avg("log_return").alias("daily_return"))
        .groupBy("model_id", "quintile")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("daily_return").alias("n_dates"),
            F.avg("daily_return").alias("mean_return"),
        )
    )


def monthly_errors(panel: DataFrame) -> DataFrame:
    """Compute RMSE, MAE, bias and directional hit rate per model and month."""
    error = F.col("score") - F.col("log_return")
    is_hit = (F.col("score") > 0) == (F.col("log_return") > 0)
    return (
        panel.filter(_IS_COMPLETE_PAIR)
        .groupBy("model_id", month_start("trade_date").alias("month_start"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
            F.avg(is_hit.cast("int")).alias("hit_rate"),
        )
    )
