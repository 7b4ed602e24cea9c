"""Parse and deduplicate model scores and join them to realised returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.columns import BAR_KEY
from equirank.functions.numbers import finite_or_null
from equirank.functions.text import strip, to_number
from equirank.operators.joins import lookup_join
from equirank.operators.ordering import with_position

MODEL_DAY_KEY = ["model_id", "trade_date"]
PREDICTION_KEY = [*MODEL_DAY_KEY, "symbol"]


def with_row_index(df: DataFrame) -> DataFrame:
    """Prepend a consecutive `row_index` column, ordered by date and symbol."""
    indexed = with_position(df, [], ["trade_date", "symbol"], "row_index")
    return indexed.select("row_index", *df.columns)


def market_data(returns: DataFrame) -> DataFrame:
    """Index returns by `row_index`, the join key for scores that have no date or symbol."""
    return with_row_index(returns.select("log_return", "trade_date", "symbol"))


def parse_indexed_scores(lines: DataFrame) -> DataFrame:
    """Parse one `score` per non-empty line, with a `row_index` that is consecutive across files.

    Malformed lines are kept with a null score so that later rows stay aligned.
    """
    text = strip(F.col("line_text"))
    scores = lines.filter(text != "").select(
        "file_name", "line_no", to_number(text).alias("score")
    )
    indexed = with_position(scores, [], ["file_name", "line_no"], "row_index")
    return indexed.select("row_index", "score")


def align_scores(market: DataFrame, scores: DataFrame) -> DataFrame:
    """Full outer join scores to market rows on `row_index` and add a match `status`."""
    status = (
        F.when(F.isnull("has_line"), "no_score")
        .when(F.isnull("trade_date"), "no_market_row")
        .otherwise("matched")
    )
    return market.join(
        scores.withColumn("has_line", F.lit(True)), "row_index", "full"
    ).select(
        "row_index",
        "trade_date",
        "symbol",
        "log_return",
        "score",
        status.alias("status"),
    )


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per model, date and symbol, breaking ties by highest score."""
    latest = F.max(F.struct("scored_at", finite_or_null("score").alias("score")))
    return (
        predictions.groupBy(*PREDICTION_KEY)
        .agg(latest.alias("current"))
        .select(*PREDICTION_KEY, "current.score", "current.scored_at")
    )


def predictions_to_upsert(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `incoming` predictions that are new or supersede an `existing` one.

    Both inputs must already be deduplicated. Versions are compared by `scored_at`, then `score`.
    """
    version = F.struct("scored_at", "score")
    existing_versions = existing.select(*PREDICTION_KEY, version.alias("held"))
    joined = incoming.join(existing_versions, PREDICTION_KEY, "left")
    return joined.filter(F.isnull("held") | (version > F.col("held"))).drop("held")


def scored_panel(
    latest: DataFrame,
    settings: DataFrame,
    returns: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Join the latest scores to returns and the leg size `k`, from each model's start date on.

    `extra_columns` lists additional `settings` columns to include in the result.
    """
    model_settings = settings.select("model_id", "start", "k", *extra_columns)
    return (
        lookup_join(latest, model_settings, ["model_id"], BAR_KEY, filter_early=True)
        .filter(F.col("trade_date") >= F.col("start"))
        .join(returns, BAR_KEY)
        .select(*MODEL_DAY_KEY, "symbol", "score", "log_return", "k", *extra_columns)
    )
