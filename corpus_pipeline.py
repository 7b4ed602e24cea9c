"""Five-stage pipeline from raw documents to training tokens.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns and accept an empty DataFrame.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.llm.bpe import encode_texts
from equirank.llm.decontamination import drop_contaminated
from equirank.llm.jobs import read_corpus_table, read_vocabulary
from equirank.llm.language import fit_language_model, filter_by_language_score
from equirank.llm.near_duplicates import drop_near_duplicates
from equirank.llm.pii import fit_tagger_on_corpus, mask_pii
from equirank.sources.files import read_json, write_json
from equirank.sources.workspace import output_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop low-confidence documents.

    Null texts and texts with no letters are dropped. A null label never causes a document to be
    dropped, even if all labels are null.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars` for the modified texts."""
    return mask_pii(docs, fit_tagger_on_corpus(docs), length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as `token_ids` and check the round trip, treating null text as empty."""
    encoded = encode_texts(docs, read_vocabulary(), round_trip=True)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.expr("decoded_text = nvl(text, '') AS round_trips"),
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_private_details),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output as Parquet.

    Pass the `output_dir` of an interrupted run to resume after its last completed stage.
    """
    run_dir = output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_path = f"{run_dir}/{name}.json"
        marker = read_json(spark, marker_path)
        if marker is None:
            marker = {"input": str(sf_dir), "table": f"{name}-{uuid.uuid4().hex}"}
            stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{marker['table']}")
            write_json(spark, marker_path, marker, overwrite=False)
        elif marker["input"] != str(sf_dir):
            raise ValueError(f"{run_dir} holds a run on other input, {marker['input']}")
        docs = spark.read.parquet(f"{run_dir}/{marker['table']}")
    return docs
