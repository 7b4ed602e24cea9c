"""Normalised return profiles for computing cosine similarity between symbols."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.functions.numbers import has_multiple_values

# Profiles per block. Comparing two blocks in a task produces a 32 MB similarity matrix.
BLOCK_SYMBOLS = 2048


def return_profiles(returns: DataFrame, min_returns: int) -> DataFrame:
    """Build a sparse unit vector (`days`, `weights`) of each symbol's mean-centred returns.

    Symbols with fewer than `min_returns` returns, or with constant returns, are excluded.
    """
    dated_return = F.struct(F.unix_date("trade_date").alias("day"), "log_return")
    return (
        returns.where("log_return IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(dated_return)).alias("history"),
            F.avg("log_return").alias("mean"),
            F.sqrt(F.var_pop("log_return") * F.count("*")).alias("length"),
            (has_multiple_values("log_return") & (F.count("*") >= min_returns)).alias(
                "qualifies"
            ),
        )
        .where("qualifies")
        .selectExpr(
            "symbol",
            "history.day AS days",
            "transform(history.log_return, value -> (value - mean) / length) AS weights",
        )
    )


def to_dense_matrix(profiles: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct days and a dense matrix with one row per profile."""
    col_indices, days = pd.factorize(
        np.concatenate(profiles["days"].to_list()), sort=True
    )
    row_indices = np.repeat(np.arange(len(profiles)), profiles["days"].map(len))
    vectors = np.zeros((len(profiles), len(days)))
    vectors[row_indices, col_indices] = np.concatenate(profiles["weights"].to_list())
    return days, vectors
