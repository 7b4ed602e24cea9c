"""Jobs that find symbols with correlated returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.operators.bars import daily_returns
from equirank.operators.nearest_peers import find_nearest_peers
from equirank.operators.peer_groups import find_connected_components
from equirank.operators.similarity import return_profiles
from equirank.plans import inputs
from equirank.settings import VALIDATION_END, DateLike, as_date, require_at_least
from equirank.sources.workspace import checkpoint

__all__ = ["approx_return_peers", "peer_groups"]

# Similarity is only meaningful with at least one trading month of returns.
MIN_RETURNS = 22


def _load_profiles(spark: SparkSession, data_dir: str, start: DateLike) -> DataFrame:
    returns = daily_returns(inputs.current_prices(spark, data_dir))
    recent_returns = returns.filter(F.col("trade_date") >= as_date(start, "start"))
    return checkpoint(return_profiles(recent_returns, MIN_RETURNS))


def approx_return_peers(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = VALIDATION_END,
    n_peers: int = 5,
) -> DataFrame:
    """Find each symbol's approximate nearest neighbours by returns, as hedges or substitutes."""
    require_at_least(n_peers, 1, "n_peers")
    return find_nearest_peers(_load_profiles(spark, data_dir, start), n_peers)


def peer_groups(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = VALIDATION_END,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Group symbols into connected components by return similarity to detect concentrated legs."""
    return find_connected_components(
        _load_profiles(spark, data_dir, start), min_similarity
    )
