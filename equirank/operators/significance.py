"""Monte Carlo significance test of each model's long leg against random portfolios."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.operators.portfolios import with_daily_position
from equirank.operators.scores import MODEL_DAY_KEY
from equirank.session import shuffle_partitions

# Maximum number of a date's returns passed to NumPy in one chunk.
CHUNK_ROWS = 10_000

# Absolute tolerance for comparing total returns.
_TOLERANCE = 1e-9

# Up to this leg size, all portfolios for a date are sampled in one vectorised pass.
_MAX_VECTORISED_LEG_SIZE = 64

_DRAWS_SCHEMA = "model_id bigint, day int, run int, total double, n_returns bigint"


def monte_carlo_p_values(
    panel: DataFrame, n_runs: int, seed: int, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute each model's `p_value`: the share of random runs returning at least `real_total`.

    Each draw samples `k` positions from the date's cross-section, so its cost is independent of
    the symbol count. All chunks of a date generate the same draws, and each chunk looks up only
    the positions in its own range.
    """
    ranked = with_daily_position(panel)
    observed_totals = (
        ranked.where("position < k")
        .groupBy(*MODEL_DAY_KEY)
        .agg(F.avg("log_return").alias("longs"))
        .groupBy("model_id")
        .agg(
            F.count("*").alias("n_dates"),
            F.sum(F.zeroifnull("longs")).alias("real_total"),
        )
    )
    offset = (F.col("position") - F.col("position") % chunk_rows).alias("offset")
    sorted_rows = F.sort_array(F.collect_list(F.struct("position", "log_return")))
    # Salt large dates to spread them across tasks. A model's small dates share one partition
    # so that they can be pre-aggregated.
    salt = F.when(F.col("n_symbols") > n_runs, F.struct("day", "offset"))
    random_totals = (
        ranked.groupBy(
            "model_id", F.unix_date("trade_date").alias("day"), "k", "n_symbols", offset
        )
        .agg(sorted_rows["log_return"].alias("returns"))
        .repartition(shuffle_partitions(panel.sparkSession), "model_id", salt)
        .sortWithinPartitions("model_id")
        .mapInPandas(partial(_draw_portfolios, n_runs=n_runs, seed=seed), _DRAWS_SCHEMA)
        .groupBy("model_id", "run", "day")
        .agg(
            (F.sum("total") / F.greatest(F.sum("n_returns"), F.lit(1))).alias("earned")
        )
        .groupBy("model_id", "run")
        .agg(F.sum("earned").alias("total"))
    )
    at_least_observed = F.col("total") >= F.col("real_total") - _TOLERANCE
    return (
        random_totals.join(observed_totals, "model_id")
        .groupBy(*observed_totals.columns)
        .agg(F.avg(at_least_observed.cast("int")).alias("p_value"))
    )


def _draw_portfolios(
    batches: Iterator[pd.DataFrame], n_runs: int, seed: int
) -> Iterator[pd.DataFrame]:
    """Yield the sum and count of sampled returns per run for each chunk of a multi-chunk date.

    Single-chunk dates are averaged here, summed per model and emitted with a null `day` and a
    zero count.
    """

    def to_frame(
        model_id: int, day: int | None, total: np.ndarray, n_returns
    ) -> pd.DataFrame:
        columns = {"run": np.arange(n_runs), "total": total, "n_returns": n_returns}
        return pd.DataFrame({"model_id": model_id, "day": day, **columns})

    for batch in batches:
        totals_by_model = defaultdict(float)
        for chunk in batch.itertuples():
            total, n_returns = _chunk_totals(chunk, n_runs, seed)
            if len(chunk.returns) == chunk.n_symbols:
                totals_by_model[chunk.model_id] += total / np.maximum(n_returns, 1)
            else:
                yield to_frame(chunk.model_id, chunk.day, total, n_returns)
        for model_id, total in totals_by_model.items():
            yield to_frame(model_id, None, total, 0)


def _chunk_totals(chunk, n_runs: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    # Pad both ends with NaN so that positions outside this chunk clip to a missing value.
    returns = np.concatenate(
        [[np.nan], np.asarray(chunk.returns, dtype=float), [np.nan]]
    )
    is_valid = ~np.isnan(returns)
    returns[~is_valid] = 0.0
    if chunk.k >= chunk.n_symbols:
        return np.full(n_runs, returns.sum()), np.full(n_runs, is_valid.sum())
    rng = np.random.default_rng(
        [part % 2**64 for part in (seed, chunk.model_id, chunk.day)]
    )
    totals, counts = [], []
    for positions in _draw_positions(rng, chunk.n_symbols, chunk.k, n_runs):
        indices = positions - chunk.offset + 1
        totals.append(returns.take(indices, mode="clip").sum(axis=0))
        counts.append(is_valid.take(indices, mode="clip").sum(axis=0))
    return np.concatenate(totals), np.concatenate(counts)


def _draw_positions(
    rng: np.random.Generator, n: int, k: int, n_runs: int
) -> Iterator[np.ndarray]:
    """Sample `k` of `n` positions without replacement, yielding arrays with one column per run."""
    if k > _MAX_VECTORISED_LEG_SIZE:
        for _ in range(n_runs):
            yield rng.choice(n, (k, 1), replace=False, shuffle=False)
        return
    # Floyd's algorithm: sample from a growing range and use its upper bound on a collision.
    upper_bounds = np.arange(n - k, n)
    positions = (rng.random((k, n_runs)) * (upper_bounds[:, None] + 1)).astype(np.int64)
    for step in range(1, k):
        positions[step, (positions[:step] == positions[step]).any(axis=0)] = (
            upper_bounds[step]
        )
    yield positions
