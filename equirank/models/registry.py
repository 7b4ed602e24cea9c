"""Registry for persisting individual models by id.

A model's `model.json` is its commit marker and is written last, atomically. If a fit or save
fails before then, nothing is registered and any existing model with that id remains active.
"""

import uuid
from dataclasses import asdict
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from equirank.sources import files


def encode_model_id(model_id: str | int) -> str:
    """URL-encode the model id so it is safe to use as a single path segment."""
    encoded_id = quote(str(model_id), safe="")
    if model_id is None or not encoded_id.strip("."):
        raise ValueError(f"{model_id!r} is not a usable model id")
    return encoded_id
