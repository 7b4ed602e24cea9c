"""Tests for WARC round trips, determinism, file rolling and commits, using synthetic pages."""

import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from equirank.llm import jobs, warc
from equirank.llm.jobs_sql import ARCHIVE_ROUND_TRIP_SQL
from equirank.llm.warc import ArchiveSettings, read_archive, write_archive
from equirank.llm.warc_format import Capture, gzip_record, read_records
from equirank.sources.local_rows import create_local_dataframe
from tests.llm.support import random_text, run_sql, write_corpus
from tests.support import assert_same_rows, session_settings, stop

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_SETTINGS = ArchiveSettings(min_shards=3, file_bytes=6_000)


def make_synthetic_pages() -> list[tuple]:
    rng = random.Random(0)
    pages = [
        (n, f"https://example.org/{rng.random()}", random_text(rng, 100))
        for n in range(60)
    ]
    pages += [(n, "https://hot.example.org/", "<p>same</p>") for n in range(100, 140)]
    return [
        *pages,
        (-1, None, None),
        (200, "", ""),
        (201, "https://example.org/é x\r\nWARC-Type: y", "é😀"),
        (202, "a", "\r\n\r\nWARC/1.1\r\n\0"),
        (203, "b" * 5_000, random_text(rng, 200_000)),
    ]


def archive_bytes(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> tuple[Path, list]:
    folder = tmp_path_factory.mktemp("archive") / "with space"
    pages = create_local_dataframe(spark, make_synthetic_pages(), PAGE_SCHEMA)
    return (
        folder,
        write_archive(pages, folder, SMALL_FILE_SETTINGS).orderBy("file").collect(),
    )


def test_round_trip_matches_reference_sql(spark, sample, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path,
        pages=dict(zip(["page_id", "url", "html"], zip(*make_synthetic_pages()))),
    )
    for data_dir in (sample, edge_case_dir):
        expected = run_sql(data_dir, ARCHIVE_ROUND_TRIP_SQL)
        assert_same_rows(jobs.archive_round_trip(spark, data_dir), expected)


def test_round_trip_preserves_payloads(spark, archive):
    records = {row.page_id: row for row in read_archive(spark, archive[0]).collect()}
    for page_id, _, html in make_synthetic_pages():
        record = records[page_id]
        payload_record = (
            record if record.refers_to is None else records[record.refers_to]
        )
        assert payload_record.payload == (html or "").encode()
    assert (records[101].payload, records[-1].url) == (None, None)
    assert records[201].url == "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20y"


def test_files_are_sorted_and_rolled_by_compressed_size(archive):
    folder, manifest = archive
    file_contents = archive_bytes(folder)
    assert [(row.file, row.n_bytes) for row in manifest] == [
        (n, len(b)) for n, b in file_contents.items()
    ]
    assert {row.shard for row in manifest} == {0, 1, 2} and len(manifest) > 10
    assert all(
        row.n_bytes <= SMALL_FILE_SETTINGS.file_bytes or row.n_records == 1
        for row in manifest
    )
    records = read_records(
        io.BytesIO(gzip.decompress(b"".join(file_contents.values())))
    )
    sorted_pages = sorted(
        make_synthetic_pages(), key=lambda page: (page[1] or "", page[0])
    )
    assert [record.page_id for record in records] == [page[0] for page in sorted_pages]
    assert not list(folder.glob("_draft*"))


def test_failed_write_commits_nothing_and_retry_is_byte_identical(
    spark, archive, tmp_path, monkeypatch, as_if_large
):
    pages = create_local_dataframe(
        spark, make_synthetic_pages()[::-1], PAGE_SCHEMA
    ).withColumn("payload", F.lit(1))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(warc, "write_json", stop)
        write_archive(pages, tmp_path, SMALL_FILE_SETTINGS)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, tmp_path)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        write_archive(pages.repartition(5), tmp_path, SMALL_FILE_SETTINGS)
    assert archive_bytes(tmp_path) == archive_bytes(archive[0])
    with pytest.raises(FileExistsError):
        write_archive(pages, tmp_path)


def test_revisit_records_exclude_duplicate_ids_null_ids_and_small_payloads(
    spark, tmp_path
):
    rows = [(1, "a", "long one")] * 2 + [(2, "b", "long one"), (None, "c", "long one")]
    pages = create_local_dataframe(
        spark, [*rows, (3, "d", "x"), (4, "e", "x")], PAGE_SCHEMA
    )
    write_archive(pages, tmp_path, ArchiveSettings(min_shards=2, min_revisit_bytes=2))
    records = read_archive(spark, tmp_path).orderBy("url").collect()
    expected = [(1, None), (1, None), (2, 1), (None, None), (3, None), (4, None)]
    assert [(row.page_id, row.refers_to) for row in records] == expected


@pytest.mark.parametrize(
    "damage", [lambda b: b.replace(b"hello", b"jello"), lambda b: b[:-6]]
)
def test_raises_on_corrupt_record(damage):
    # The record is deliberately corrupted for the test.
    member = gzip_record(Capture(1, "a"), b"hello", None, "2020-01-01T00:00:00Z", 6)
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(damage(gzip.decompress(member)))))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        write_archive(create_local_dataframe(spark, [], PAGE_SCHEMA), tmp_path).count()
        == 0
    )
    assert read_archive(spark, tmp_path).count() == 0
