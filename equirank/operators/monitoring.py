"""Single-pass profiling of features and scores for drift detection. Sketches merge map-side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.columns import FEATURE_TABLE_COLUMNS, FEATURES, LABEL, VOLUME_FEATURES
from equirank.functions.numbers import finite_or_null
from equirank.functions.times import month_start, period_name
from equirank.operators.joins import lookup_join

# A KLL sketch of this size has a rank error within 0.15% at 99% confidence.
_SKETCH_SIZE = 2000

# Upper bound on the relative standard error of the distinct counts.
_APPROX_DISTINCT_ERROR = 0.02


def _get_column_role(name: str) -> str:
    return "label" if name == LABEL else "feature" if name in FEATURES else "key"


def _build_manifest_entries() -> dict[str, str]:
    return {
        name: f"'{name}' AS column_name, {ordinal} AS column_no, '{_get_column_role(name)}' AS role"
        for ordinal, name in enumerate(FEATURE_TABLE_COLUMNS, start=1)
    }


def _struct_array(entries: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'struct({entry})' for entry in entries)})")


def build_column_manifest(spark: SparkSession) -> DataFrame:
    """Return the name, ordinal position and role of each column in the prepared datasets."""
    entries = _struct_array(list(_build_manifest_entries().values()))
    return spark.range(1, numPartitions=1).select(F.inline(entries))


def profile_columns(datasets: DataFrame) -> DataFrame:
    """Return the column manifest per split with row count, null count, mean and stddev."""
    entries = []
    for name, manifest_entry in _build_manifest_entries().items():
        value_expr = "double(NULL)" if _get_column_role(name) == "key" else name
        entries.append(
            f"{manifest_entry}, count(*) AS n_rows, count(*) - count({name}) AS n_null,"
            f" avg({value_expr}) AS mean_value, stddev_samp({value_expr}) AS std_value"
        )
    profiles = datasets.groupBy("split").agg(_struct_array(entries).alias("columns"))
    return profiles.select("split", F.inline("columns"))


def _build_kll_sketch_expr(col_name: str) -> str:
    return f"kll_sketch_agg_double({col_name}, {_SKETCH_SIZE})"


def _quantile_columns(percentiles: Sequence[int]) -> list[Column]:
    return [
        F.kll_sketch_get_quantile_double("sketch", F.lit(pct / 100)).alias(f"p{pct:02}")
        for pct in percentiles
    ]


def yearly_feature_quantiles(
    features: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate quantiles of each traded-value feature by year."""
    entries = [
        f"'{name}' AS feature, count({name}) AS n_values, {_build_kll_sketch_expr(name)} AS sketch"
        for name in VOLUME_FEATURES
    ]
    return (
        features.groupBy(F.year("trade_date").alias("trade_year"))
        .agg(_struct_array(entries).alias("features"))
        .select("trade_year", F.inline("features"))
        .filter("n_values > 0")
        .select("trade_year", "feature", "n_values", *_quantile_columns(percentiles))
    )


def _aggregate_monthly_and_overall(
    df: DataFrame, key: str, measures: dict[str, Column]
) -> DataFrame:
    return (
        df.withColumn("month", month_start("trade_date"))
        .groupingSets([[key, "month"], [key]], key, "month")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(key, period_name("month").alias("period"), *measures)
    )


def score_quantiles(predictions: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return approximate quantiles of each model's finite scores, by month and overall."""
    measures = {
        "n_scores": F.count("*"),
        "sketch": F.expr(_build_kll_sketch_expr("score")),
    }
    scores = predictions.filter(finite_or_null("score").isNotNull())
    return _aggregate_monthly_and_overall(scores, "model_id", measures).select(
        "model_id", "period", "n_scores", *_quantile_columns(percentiles)
    )


def scored_symbol_counts(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return approximate distinct counts of the symbols and symbol-days scored per user."""
    measures = {
        "n_rows": F.count("*"),
        "n_symbols": F.approx_count_distinct("symbol", _APPROX_DISTINCT_ERROR),
        "n_symbol_days": F.approx_count_distinct("symbol_day", _APPROX_DISTINCT_ERROR),
    }
    hashed = predictions.withColumn("symbol_day", F.xxhash64("symbol", "trade_date"))
    joined = lookup_join(
        hashed, requests.select("model_id", "user_id"), ["model_id"], ["symbol_day"]
    )
    return _aggregate_monthly_and_overall(joined, "user_id", measures)
