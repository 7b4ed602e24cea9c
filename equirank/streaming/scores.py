"""Streaming jobs that score feature rows and compute daily returns from incoming predictions."""

from pyspark.sql import DataFrame, SparkSession

from equirank.functions.times import month_start
from equirank.operators import portfolios, scores
from equirank.operators.scores import MODEL_DAY_KEY, PREDICTION_KEY
from equirank.plans import inputs, training
from equirank.plans.backtests import MODEL_KEY
from equirank.plans.datasets import DatasetFolder
from equirank.plans.features import FEATURE_SCHEMA
from equirank.settings import UNIVERSE, Cutoffs
from equirank.sources import files
from equirank.sources.keyed_table import KeyedTable
from equirank.sources.local_rows import create_local_dataframe
from equirank.sources.parquet_files import SMALL_PAGE_OPTIONS, materialize_parquet
from equirank.sources.pruning import build_pruning_filter
from equirank.sources.tables import SCHEMAS, stream_parquet, stream_table
from equirank.sources.workspace import checkpoint, output_folder
from equirank.streaming.runner import for_each_batch, run_stream, drop_local_duplicates

__all__ = ["stream_score_features", "stream_leg_returns"]

_SCORE_SCHEMA = "trade_date date, symbol string, score double"
_LEG_SCHEMA = """
    model_id bigint, trade_date date, n_symbols bigint, longs double, shorts double,
    long_short double
"""


def stream_score_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    model_id: str = training.RETURN_MODEL,
    landing_dir: str | None = None,
) -> DataFrame:
    """Score prepared feature rows as they arrive, in place of a hosted prediction service.

    Reads Parquet from `landing_dir` (by default, the prepared test set) and writes one score per
    date and symbol to `streamed_scores`. The default model is trained first if not yet registered.
    """
    folder = output_folder(spark, output_dir, "stream_score_features")
    datasets = DatasetFolder(spark, f"{folder}/datasets")
    model = training.registered_model(spark, folder, model_id)
    needs_test_rows = landing_dir is None and not files.is_complete(
        spark, datasets.scoring_rows_path
    )
    if model is None or needs_test_rows:
        model, test_df = training.model_and_test_rows(
            spark, data_dir, folder, model_id, UNIVERSE, Cutoffs()
        )
        if needs_test_rows:
            datasets.write_scoring_rows(test_df)
    if model is None:
        return create_local_dataframe(spark, [], _SCORE_SCHEMA)

    source_path = landing_dir or datasets.scoring_rows_path
    feature_stream = stream_parquet(spark, source_path, FEATURE_SCHEMA, files_per_batch)
    keys = ["trade_date", "symbol"]
    score_stream = drop_local_duplicates(
        model.score(feature_stream).select(*keys, "score"), keys
    ).dropDuplicates(keys)
    output_path = f"{folder}/streamed_scores"
    writer = score_stream.writeStream.format("parquet").option("path", output_path)
    run_stream(spark, writer, folder, poll_seconds)
    return spark.read.schema(_SCORE_SCHEMA).parquet(output_path)


def stream_leg_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each model's daily leg returns in `leg_returns` as predictions arrive.

    Lowering a score can move any other symbol into a leg, so `current_scores` retains every symbol.
    Each batch upserts only changed scores and reselects legs for the affected models and dates.
    """
    folder = output_folder(spark, output_dir, "stream_leg_returns")
    month = month_start("trade_date")
    scores_table = KeyedTable(
        spark, f"{folder}/current_scores", SCHEMAS["predictions"], PREDICTION_KEY, month
    )
    legs_table = KeyedTable(
        spark, f"{folder}/leg_returns", _LEG_SCHEMA, MODEL_DAY_KEY, month
    )
    settings, returns = inputs.backtest_inputs(spark, data_dir)
    sorted_returns = returns.repartitionByRange(
        "trade_date", "symbol"
    ).sortWithinPartitions("trade_date")
    returns = materialize_parquet(
        sorted_returns, output_folder(spark, None, "returns"), **SMALL_PAGE_OPTIONS
    )

    def process_batch(predictions: DataFrame, _: int) -> None:
        updates = latest_scores = checkpoint(scores.latest_predictions(predictions))
        if scores_table.exists():
            existing_scores = scores_table.read(
                scores_table.periods_of(updates)
            ).filter(build_pruning_filter(updates, *MODEL_DAY_KEY))
            updates = checkpoint(scores.predictions_to_upsert(updates, existing_scores))
            affected_scores = existing_scores.join(updates, MODEL_DAY_KEY, "left_semi")
            latest_scores = checkpoint(
                scores.latest_predictions(updates.unionByName(affected_scores))
            )
        if updates.isEmpty():
            return
        batch_returns = returns.filter(build_pruning_filter(updates, "trade_date"))
        panel = scores.scored_panel(latest_scores, settings, batch_returns)
        positions = portfolios.select_legs(
            panel, MODEL_KEY, portfolios.CrowdedDays(latest_scores, MODEL_KEY)
        )
        # Upsert scores last so that a batch replayed after a failure still detects the changes.
        legs_table.upsert(checkpoint(portfolios.leg_returns(positions, MODEL_KEY)))
        scores_table.upsert(updates)

    prediction_stream = stream_table(spark, data_dir, "predictions", files_per_batch)
    for_each_batch(prediction_stream, process_batch, folder, poll_seconds)
    return legs_table.read()
