"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from equirank.plans import backtests_sql, ingest_sql, trading_sql
from equirank.streaming import prices, prices_sql, scores, trading
from equirank.streaming import trading_sql as check_streams_sql
from tests.odd_tables import NOON, make_edge_case_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    data_file_mtimes,
    rows_scanned,
    run_sql,
    collect_tuples,
    write_tables,
)

# Maps each streaming job to its source table and the SQL query for its expected final result.
STREAMS = {
    prices.stream_refresh_prices: ("quote_downloads", ingest_sql.REFRESHED_STORE),
    prices.stream_volume_features: ("prices", prices_sql.VOLUME_FEATURES),
    scores.stream_leg_returns: ("predictions", backtests_sql.LEG_RETURNS),
    trading.stream_signal_counts: ("price_checks", check_streams_sql.SIGNAL_COUNTS),
    trading.stream_signal_changes: ("price_checks", check_streams_sql.SIGNAL_CHANGES),
    trading.stream_daily_bars: ("price_checks", check_streams_sql.DAILY_BARS),
    trading.stream_trade_ledger: ("trade_records", trading_sql.MERGED_LEDGER),
}


class IncrementalFileSource:
    """A copy of the `source` directory in which `table` starts empty and arrives file by file."""

    def __init__(self, source: str, data_dir: Path, table: str) -> None:
        self.data_dir = str(data_dir)
        self.landing = data_dir / f"{table}.parquet"
        self.landing.mkdir(parents=True)
        self.rows = pq.read_table(Path(source, self.landing.name))
        for path in Path(source).iterdir():
            if path.name != self.landing.name:
                (data_dir / path.name).write_bytes(path.read_bytes())

    def deliver(self, batch: pa.Table) -> None:
        staging_path = self.landing / "_draft"
        pq.write_table(batch, staging_path)
        staging_path.rename(
            self.landing / f"{len(list(self.landing.iterdir()))}.parquet"
        )

    def shuffled_parts(self, n_parts: int) -> list[pa.Table]:
        permutation = np.random.default_rng(2).permutation(len(self.rows))
        return [
            self.rows.take(indices) for indices in np.array_split(permutation, n_parts)
        ]


def test_polling_stream_processes_new_files_until_stopped(spark, odd, tmp_path):
    feed = IncrementalFileSource(odd, tmp_path / "data", "price_checks")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            trading.stream_daily_bars, spark, feed.data_dir, poll_seconds=1
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch in feed.shuffled_parts(2):
                feed.deliver(batch)
                query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), run_sql(odd, check_streams_sql.DAILY_BARS))


def test_stale_download_does_not_rewrite_partition(spark, odd, tmp_path):
    feed = IncrementalFileSource(odd, tmp_path / "data", "quote_downloads")
    output = tmp_path / "output"
    feed.deliver(feed.rows.slice(0, 1))
    prices.stream_refresh_prices(spark, feed.data_dir, output)
    mtimes_before = data_file_mtimes(output / "prices" / "symbol_key=007")
    feed.deliver(feed.rows.slice(1, 1))
    store_df = prices.stream_refresh_prices(spark, feed.data_dir, output)
    assert data_file_mtimes(output / "prices" / "symbol_key=007") == mtimes_before
    download_ids_df = (
        store_df.filter("download_id IS NOT NULL")
        .select("symbol", "download_id")
        .distinct()
    )
    assert dict(download_ids_df.collect()) == {"007": 1, "NEW": 1, "BRK/B": 2, "ÅR": 2}


def large_tables() -> dict[str, list[tuple]]:
    """Build 30,000 rows each of price bars, predictions and trades, all within one month."""
    keys = [
        (f"S{n}", NOON.date().replace(day=day))
        for n in range(1500)
        for day in range(1, 21)
    ]
    return {
        "prices": [(*key, *[1.0 + n % 7] * 6) for n, key in enumerate(keys)],
        "model_runs": make_edge_case_tables()["model_runs"][:1],
        "predictions": [
            (-1, day, symbol, float(n), NOON) for n, (symbol, day) in enumerate(keys)
        ],
        "trade_records": [
            (n, f"T{n}", "A", "buy", "1", "1", "2019-06-24T09:00:00")
            for n in range(len(keys))
        ],
    }


@pytest.mark.parametrize(
    ("job", "n_written"),
    [
        (prices.stream_volume_features, 1),
        (scores.stream_leg_returns, 2),
        (trading.stream_trade_ledger, 1),
    ],
    ids=["bars", "predictions", "trades"],
)
def test_micro_batch_io_scales_with_batch_size(
    spark, tmp_path, monkeypatch, job, n_written
):
    table, expected_sql = STREAMS[job]
    source = write_tables(tmp_path / "all", **large_tables())
    output = tmp_path / "output"
    feed = IncrementalFileSource(source, tmp_path / "data", table)
    scanned_row_counts = []

    def ingest_and_count_written_rows(batch: pa.Table) -> int:
        existing_files = set(output.glob("*/data/**/*.parquet"))
        feed.deliver(batch)
        job(spark, feed.data_dir, output)
        new_files = set(output.glob("*/data/**/*.parquet")) - existing_files
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        if any(feed.data_dir not in path for path in df.inputFiles()):
            scanned_row_counts.append(rows_scanned(df))
        return original_checkpoint(df)

    ingest_and_count_written_rows(feed.rows[:-1])
    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    assert ingest_and_count_written_rows(feed.rows[-1:]) == n_written
    assert 0 < max(scanned_row_counts) <= 4000
    assert ingest_and_count_written_rows(feed.rows[-1:]) == 0
    assert_same_rows(job(spark, feed.data_dir, output), run_sql(source, expected_sql))


def test_signal_changes_span_date_gaps_and_are_retracted_by_late_data(
    spark, odd, tmp_path
):
    feed = IncrementalFileSource(odd, tmp_path / "data", "price_checks")
    output = tmp_path / "output"

    def process_checks(*checks: tuple[int, str, int, float]) -> list[tuple]:
        rows = [
            (n, symbol, NOON + timedelta(day), price, NOON)
            for n, symbol, day, price in checks
        ]
        feed.deliver(arrow_table("price_checks", rows))
        changes_df = trading.stream_signal_changes(spark, feed.data_dir, output)
        return collect_tuples(
            changes_df.select("check_id", "previous_check_id"), "check_id"
        )

    assert process_checks((1, "A", 0, 40), (2, "B", 1, 40), (3, "B", 2, 60)) == [(3, 2)]
    assert process_checks((4, "A", 9, 60), (5, "B", 9, 40)) == [(3, 2), (4, 1), (5, 3)]
    assert process_checks((6, "A", 8, 70), (7, "B", 7, 10)) == [(3, 2), (6, 1), (7, 3)]


def test_score_stream_is_empty_when_model_has_no_test_rows(spark, tmp_path):
    tables = make_edge_case_tables()
    pre_2019_bars = [bar for bar in tables["prices"] if bar[1].year < 2019]
    data_dir = write_tables(tmp_path, **tables | {"prices": pre_2019_bars})
    assert scores.stream_score_features(spark, data_dir).count() == 0


def test_score_stream_is_empty_without_a_model(spark, empty):
    assert scores.stream_score_features(spark, empty).count() == 0
