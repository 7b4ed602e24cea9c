"""Tests for model fitting utilities on inputs with known results."""

import numpy as np
import pandas as pd
import pytest

from equirank.columns import FEATURES, LABEL
from equirank.models.correlations import pairwise_correlations
from equirank.models.moments import Moments, compute_product_sums
from equirank.sources.local_rows import create_local_dataframe
from tests.support import to_pandas, session_settings


def make_moments(features: np.ndarray, label: np.ndarray) -> Moments:
    matrix = np.column_stack([np.ones(len(label)), features, label])
    return Moments(matrix.T @ matrix)


def test_product_sums_are_complete_with_many_groups_per_task(spark):
    columns = [f"double(id) AS {name}" for name in [*FEATURES, LABEL]]
    df = spark.range(0, 4200, 1, 1).selectExpr("id % 2100 AS part", *columns)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000}
    ):
        sums = compute_product_sums(df, ["part"])
        assert sums.where("sums[0] = 2 AND sums[1] = 2 * part + 2100").count() == 2100


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.random((300, 5)), columns=list("abcde"))
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    pdf["d"] = np.where(pdf["a"].isna(), pdf["d"], 0.1)
    pdf["e"] = np.nan
    rows = pdf.astype(object).where(pdf.notna(), None).values
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        df = create_local_dataframe(
            spark, rows, ", ".join(f"{name} double" for name in pdf)
        )
        result = to_pandas(pairwise_correlations(df, list(pdf)))
    assert len(result) == 10
    for a, b, n_pairs, correlation in result.values:
        assert n_pairs == len(pdf[[a, b]].dropna())
        expected = np.nan if (a, b) == ("a", "d") else pdf[a].corr(pdf[b])
        assert correlation == pytest.approx(expected, nan_ok=True)
