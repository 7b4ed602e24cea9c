"""A deterministic, sharded WARC writer, and a reader for committed archives.

The same pages and settings produce byte-identical files regardless of input partitioning: shard
bounds come from key hashes, ids from the content, and the date from the caller. Each file is
written under a temporary name and renamed to include its digest, so retried or duplicate tasks
are idempotent. The manifest is written last; without it the archive is not committed.

Tasks open files through PyArrow, so the folder must be on a file system that PyArrow supports.
"""

import gzip
import hashlib
import math
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equirank.llm.columns import SLICE_BYTES, iter_rows, sanitize_utf8
from equirank.llm.warc_format import Capture, gzip_record, read_records
from equirank.operators.joins import prepare_lookup_table
from equirank.operators.ordering import with_position
from equirank.session import shuffle_partitions
from equirank.sources.files import qualify_path, read_json, write_json
from equirank.sources.workspace import checkpoint

# Shard bounds are collected and broadcast, so their count is capped. Past the cap, shards grow.
MAX_SHARDS = 100_000

_COMMIT_FILE = "archive.json"
_MANIFEST_SCHEMA = """
    file string, shard int, n_records long, n_bytes long, sha256 string,
    first_url string, last_url string
"""
_RECORDS_SCHEMA = """
    page_id long, url string, record_id string, record_type string, refers_to long,
    payload_bytes long, payload_digest string, payload binary, file string
"""
_SORT_KEY = ["url_key", "id_key"]
_URL_KEY_CHARACTERS = 200
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 64


@dataclass(frozen=True)
class ArchiveSettings:
    shard_bytes: int = 1_000_000_000  # target uncompressed size per write task
    min_shards: int = 16
    file_bytes: int = (
        100_000_000  # max compressed size; only single-record files can exceed it
    )
    min_revisit_bytes: int = (
        0  # smaller payloads are not deduplicated into revisit records
    )
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    compression_level: int = 6


def write_archive(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write a WARC record for each row's `page_id`, `url` and `html`, and return the manifest.

    Records are globally sorted by the first 200 characters of the URL and then by id. Among pages
    with identical payloads, the smallest id becomes the response and the rest become revisits.
    Null html is an empty payload, a null or empty URL is read back as null, and a page with a null
    id is always a response. Duplicate rows are kept, other columns are ignored, and empty input
    gives an archive with no files. Raises FileExistsError if `folder` has a committed archive.
    """
    spark = pages.sparkSession
    if _get_committed_manifest(spark, folder) is not None:
        raise FileExistsError(f"{folder} already holds an archive")
    captures_df = _prepare_captures(pages)
    meta_df = checkpoint(captures_df.drop("payload"))
    bounds = _compute_shard_bounds(meta_df, settings)
    records_df = captures_df.join(
        _find_canonical_pages(meta_df, settings.min_revisit_bytes), "content", "left"
    )

    uri = _to_arrow_uri(spark, folder)
    sorted_df = (
        _compress_records(records_df, bounds, settings)
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", *_SORT_KEY, "member")
        .select("shard", "url_key", "member")
    )
    write_files = partial(_write_files, uri=uri, file_bytes=settings.file_bytes)
    manifest = f"manifest-{uuid.uuid4().hex}"
    _map_rows(sorted_df, write_files, _MANIFEST_SCHEMA).write.json(
        f"{folder}/{manifest}"
    )
    write_json(
        spark, f"{folder}/{_COMMIT_FILE}", {"manifest": manifest}, overwrite=False
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file of a committed archive, with its size, digest and URL range."""
    manifest = _get_committed_manifest(spark, folder)
    if manifest is None:
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/{manifest}")


def read_archive(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the files listed in the manifest, validating record digests and counts.

    A revisit has a null `payload`; `refers_to` is the `page_id` of the response that stores it.
    """
    uri = _to_arrow_uri(spark, folder)

    def read_files(files: Iterable[tuple]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(uri)
        for name, n_remaining in files:
            with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for record in read_records(gzip.GzipFile(fileobj=stream, mode="rb")):
                    n_remaining -= 1
                    yield *record[:-1], record.payload if with_payloads else None, name
            if n_remaining:
                raise ValueError(
                    f"{name} does not hold the records that the manifest counts"
                )

    files = read_manifest(spark, folder).select("file", "n_records")
    return _map_rows(
        files.repartition(shuffle_partitions(spark), "file"),
        read_files,
        _RECORDS_SCHEMA,
    )


def _get_committed_manifest(spark: SparkSession, folder: str) -> str | None:
    return (read_json(spark, f"{folder}/{_COMMIT_FILE}") or {}).get("manifest")


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return qualify_path(spark, folder).replace("s3a://", "s3://", 1)


def _prepare_captures(pages: DataFrame) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page_id = F.col("page_id").cast("long")
    url = sanitize_utf8("url")
    return pages.select(
        page_id.alias("page_id"),
        url.alias("url"),
        F.substring(F.coalesce(url, F.lit("")), 1, _URL_KEY_CHARACTERS).alias(
            "url_key"
        ),
        F.coalesce(page_id, F.xxhash64(payload)).alias("id_key"),
        F.octet_length(payload).cast("long").alias("size"),
        # Deduplicate on SHA-256, because the SHA-1 used in the records has known collisions.
        F.unhex(F.sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )


def _find_canonical_pages(meta_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the canonical page (smallest id) for each duplicated payload."""
    return prepare_lookup_table(
        meta_df.where(F.col("page_id").isNotNull() & (F.col("size") >= min_bytes))
        .groupBy("content")
        .agg(
            F.min(F.struct("page_id", "url")).alias("first"),
            F.count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
        .selectExpr(
            "content", "first.page_id AS original_id", "first.url AS original_url"
        )
    )


def _compute_shard_bounds(
    meta_df: DataFrame, settings: ArchiveSettings
) -> list[tuple[str, int]]:
    """Return the start key of every shard after the first, for shards of roughly equal size.

    Spark's range partitioning resamples on every run. To stay deterministic, keys are sampled by
    hash instead, with probability proportional to record size.
    """
    size = F.col("size") + _HEADER_BYTES
    n_bytes = meta_df.agg(F.sum(size)).first()[0] or 1
    n_shards = min(
        max(math.ceil(n_bytes / settings.shard_bytes), settings.min_shards), MAX_SHARDS
    )
    stride = math.ceil(n_bytes / (n_shards * _SAMPLES_PER_SHARD))
    sample_df = meta_df.where(
        F.pmod(F.xxhash64(*_SORT_KEY), F.lit(stride)) < size
    ).select(*_SORT_KEY)
    ranked_df = with_position(sample_df.distinct(), [], _SORT_KEY, "position", "n")
    is_shard_start = f"position > 0 AND position * {n_shards} % n < {n_shards}"
    return sorted(
        map(tuple, ranked_df.where(is_shard_start).select(*_SORT_KEY).collect())
    )


def _compress_records(
    df: DataFrame, bounds: list, settings: ArchiveSettings
) -> DataFrame:
    """Serialize each page as a gzip member, so that only compressed bytes are shuffled."""
    broadcast_bounds = df.sparkSession.sparkContext.broadcast(bounds)
    date = settings.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(rows: Iterable[tuple]) -> Iterator[tuple]:
        for url_key, id_key, page_id, url, original_id, original_url, payload in rows:
            is_revisit = page_id is not None and original_id not in (None, page_id)
            original = Capture(original_id, original_url) if is_revisit else None
            level = settings.compression_level
            member = gzip_record(Capture(page_id, url), payload, original, date, level)
            yield bisect_right(
                broadcast_bounds.value, (url_key, id_key)
            ), url_key, id_key, member

    input_df = df.select(
        *_SORT_KEY, "page_id", "url", "original_id", "original_url", "payload"
    )
    return _map_rows(
        input_df, compress, "shard int, url_key string, id_key long, member binary"
    )


def _write_files(
    members: Iterable[tuple], uri: str, file_bytes: int
) -> Iterator[tuple]:
    """Stream sorted gzip members to files, yielding a manifest row for each completed file."""
    fs, root = FileSystem.from_uri(uri)
    for (shard, file_idx), rows in groupby(
        _assign_rolling_files(members, file_bytes), lambda row: row[0]
    ):
        fs.create_dir(root)
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        n_records = 0
        n_bytes = 0
        first_url = None
        with fs.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as stream:
            for _, url, member in rows:
                stream.write(member)
                digest.update(member)
                first_url = first_url if n_records else url
                n_records, n_bytes = n_records + 1, n_bytes + len(member)
        name = f"pages-{shard:05d}-{file_idx:05d}-{digest.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{root}/{name}")
        yield name, shard, n_records, n_bytes, digest.hexdigest(), first_url, url


def _assign_rolling_files(members: Iterable[tuple], file_bytes: int) -> Iterator[tuple]:
    """Key each member by (shard, file index), rolling over before a file exceeds `file_bytes`."""
    for shard, rows in groupby(members, lambda row: row[0]):
        file_idx = n_bytes = 0
        for _, url, member in rows:
            if n_bytes and n_bytes + len(member) > file_bytes:
                file_idx, n_bytes = file_idx + 1, 0
            n_bytes += len(member)
            yield (shard, file_idx), url, member


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func`, emitting size-bounded Arrow batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            n_bytes += _HEADER_BYTES + sum(
                len(value) for value in row if type(value) is bytes
            )
            if n_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)
