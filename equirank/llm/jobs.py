"""Jobs that run the corpus operators, each taking a SparkSession and a directory of Parquet tables.

The jobs report sizes and digests instead of large values, so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.llm.bpe import encode_texts
from equirank.llm.bpe_vocabulary import Vocabulary, load_vocabulary
from equirank.llm.chat import rotate_perspectives
from equirank.llm.decontamination import find_benchmark_passages
from equirank.llm.language import fit_language_model, identify_languages
from equirank.llm.licenses import scan_licenses
from equirank.llm.near_duplicates import cluster_near_duplicates
from equirank.llm.pii import detect_pii, fit_tagger_on_corpus
from equirank.llm.sharding import assign_shards
from equirank.llm.top_k import quantize_vector, top_inner_products
from equirank.llm.warc import read_archive, write_archive
from equirank.sources.tables import table_path
from equirank.sources.workspace import checkpoint, output_folder

__all__ = [
    "document_licenses",
    "document_languages",
    "personal_data",
    "chat_perspectives",
    "near_duplicate_documents",
    "archive_round_trip",
    "token_round_trip",
    "benchmark_overlap",
    "nearest_embeddings",
    "document_shards",
]

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_vocabulary(tokenizer_file: str | None = None) -> Vocabulary:
    """Load the vocabulary from `tokenizer_file`, or from the default tokenizer in TOKENIZER_DIR."""
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to find {DEFAULT_TOKENIZER}"
        )
    return load_vocabulary(
        tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and classify their usage restrictions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(docs).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "usage",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them.

    The remaining third is marked `held_out`, so it can give an unbiased accuracy estimate.
    """
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(CAST(doc_id AS string)) % 3 = 1 AS held_out"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and report the spans as kind:start:end.

    The counts and digest cover pattern matches only; `spans` also includes the tagger's detections.
    """

    def format_spans(spans_col: str) -> Column:
        return F.expr(
            f"transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )

    counts = [
        F.expr(
            f"bigint(size(filter(pattern_spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    ]
    docs = read_corpus_table(spark, data_dir, "documents")
    return detect_pii(docs, fit_tagger_on_corpus(docs)).select(
        "doc_id",
        *counts,
        _list_digest(format_spans("pattern_spans")).alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each speaker's perspective, with loss masks."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a `class_id` shared with its exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return the record metadata."""
    archive_dir = output_folder(spark, output_dir, "archive_round_trip")
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archive(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document; report its token count and digests of both results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(docs, read_vocabulary(tokenizer_file), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of contaminated words and matched benchmark items for each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_benchmark_passages(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_step: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top `k` neighbours of each embedding whose id is a multiple of `query_step`.

    Components are quantized to floor(`scale` * x), so the inner product scores are exact integers.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", scale).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_step == 0), vectors, k
    )


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size.

    `law` is the balancing criterion. `grown_shard` is null, as adding a shard moves every boundary.
    """
    metadata = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        "octet_length(nvl(text, '')) + 1L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
    )
    sharded = assign_shards(checkpoint(metadata), ["lang", "source", "size"], n_shards)
    shard_exprs = [
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    ]
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)
