"""Tests for processing all users' training requests in a single run."""

import csv
import json
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from equirank.columns import LABEL
from equirank.operators.requests import build_training_configs
from equirank.plans.datasets_sql import PREPARE_UNIVERSE_DATASETS
from equirank.plans.requests_sql import VALIDATE_RUN_REQUESTS
from equirank.plans.shared_sql import parse_number
from equirank.sources.local_rows import create_local_dataframe
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    csv_lines,
    sql_frame,
    write_tables,
)

VALID_REQUESTS = f"""
SELECT model_id, universe, algorithm, train_period, validation_period,
       if(json_valid(hyperparameters), hyperparameters, '{{}}') AS chosen,
       chosen ->> '$.predictor_type' AS predictor_type, chosen ->> '$.l2' AS l2,
       if(({parse_number("l2")}) > 0, {parse_number("l2")}, 0.001) AS penalty
FROM model_runs JOIN ({VALIDATE_RUN_REQUESTS}) USING (model_id) WHERE valid
"""


def requests_with_rows(data_dir: str):
    """Yield each valid request with its training and test rows."""
    datasets = sql_frame(data_dir, PREPARE_UNIVERSE_DATASETS)
    for universe, universe_requests in sql_frame(data_dir, VALID_REQUESTS).groupby(
        "universe"
    ):
        df = datasets[datasets["universe"] == universe].sort_values(
            ["trade_date", "symbol"]
        )
        for request in universe_requests.itertuples():
            train_df = df[(df["trade_date"] < request.train_period) & df[LABEL].notna()]
            yield request, train_df, df[df["trade_date"] >= request.validation_period]


def read_rejection_reasons(output_dir) -> dict[int, str]:
    rows = csv.reader(csv_lines(output_dir / "untrained"))
    return {
        int(model_id): reason for model_id, reason in rows if model_id != "model_id"
    }


def read_stored_models(output_dir) -> dict[int, dict]:
    """Return model metadata by model ID, with forest splits under `trees[tree][branch]`."""
    metadata_rows = pq.read_table(output_dir / "requested_models").to_pylist()
    models = {
        metadata["model_id"]: metadata | {"trees": {}} for metadata in metadata_rows
    }
    for row in pq.read_table(output_dir / "requested_trees").to_pylist():
        models[row["model_id"]]["trees"].setdefault(row["tree"], {})[row["branch"]] = (
            row["splits"]
        )
    return models


def with_direction_labels(df):
    return df.assign(log_return=np.heaviside(df[LABEL], 0))


def write_request_tables(
    sample_dir: str, data_dir, *model_configs: tuple[str, dict]
) -> str:
    """Write the sample prices and universes, plus one all-symbols request per model config."""
    base_request = make_edge_case_tables()["model_runs"][0]
    requests = [
        (
            model_id,
            *base_request[1:3],
            algorithm,
            json.dumps(hyperparameters),
            *base_request[5:],
        )
        for model_id, (algorithm, hyperparameters) in enumerate(model_configs)
    ]
    prices, lines = (
        pq.read_table(f"{sample_dir}/{t}.parquet") for t in ("prices", "universe_lines")
    )
    return write_tables(
        data_dir, model_runs=requests, prices=prices, universe_lines=lines
    )


def test_hyperparameters_are_ignored_unless_a_single_valid_json_object(spark):
    cases = {
        ' {"l2": "0.5"} ': (0.5, ""),
        '{"l2": 2, "num_trees": 3, "a": {"b": 1}}': (2.0, "a,num_trees"),
        '{"l2": "much"}': (0.001, "l2"),
        None: (0.001, ""),
        **dict.fromkeys(
            ['{"l2":"0.5"}]x', '{"l2":1},{"l2":2}', '{"l2":1', "", "7"], (0.001, "*")
        ),
    }
    blank_cols = dict.fromkeys(
        ["problems", "universe", "train_period", "validation_period"], F.lit("")
    )
    df = create_local_dataframe(
        spark, enumerate(cases), "model_id int, hyperparameters string"
    )
    df = df.withColumns({**blank_cols, "algorithm": F.lit("linear")})
    configs = build_training_configs(df, ["linear"]).orderBy("model_id").collect()
    assert [(row.penalty, row.ignored_hyperparameters) for row in configs] == list(
        cases.values()
    )
