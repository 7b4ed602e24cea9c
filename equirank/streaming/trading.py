"""Structured Streaming jobs for price checks and trade records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.columns import BAR_KEY
from equirank.functions.times import utc_date
from equirank.operators import trading
from equirank.operators.joins import prepare_lookup_table
from equirank.plans.trading import upsert_trade_records, open_ledger
from equirank.settings import BUY_THRESHOLD
from equirank.sources.keyed_table import KeyedTable
from equirank.sources.tables import stream_table
from equirank.sources.workspace import checkpoint, output_folder
from equirank.streaming.runner import for_each_batch, drop_local_duplicates

__all__ = [
    "stream_signal_counts",
    "stream_signal_changes",
    "stream_daily_bars",
    "stream_trade_ledger",
]

_SIGNAL_SCHEMA = """
    check_id bigint, symbol string, checked_at timestamp, stock_price double, trade_signal string
"""


def _stream_checks(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    checks = stream_table(spark, data_dir, "price_checks", files_per_batch)
    return drop_local_duplicates(checks, ["check_id"])


def stream_signal_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    threshold: float = BUY_THRESHOLD,
) -> DataFrame:
    """Upsert hourly buy and sell signal counts per symbol into `signal_counts`."""
    folder = output_folder(spark, output_dir, "stream_signal_counts")
    checks = _stream_checks(spark, data_dir, files_per_batch)
    counts = trading.hourly_signal_counts(trading.compute_signals(checks, threshold))
    keys = ["symbol", "hour_start"]
    partition_date = utc_date("hour_start")
    table = KeyedTable(
        spark, f"{folder}/signal_counts", counts.schema.toDDL(), keys, partition_date
    )
    for_each_batch(
        counts,
        lambda batch_df, _: table.upsert(checkpoint(batch_df)),
        folder,
        poll_seconds,
    )
    return table.read()


def stream_daily_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Aggregate price checks into provisional `daily_bars` ahead of the nightly download."""
    folder = output_folder(spark, output_dir, "stream_daily_bars")
    checks = _stream_checks(spark, data_dir, files_per_batch)
    bars = trading.provisional_bars(trading.compute_signals(checks))
    partition_date = F.col("trade_date")
    table = KeyedTable(
        spark, f"{folder}/daily_bars", bars.schema.toDDL(), BAR_KEY, partition_date
    )
    for_each_batch(
        bars,
        lambda batch_df, _: table.upsert(checkpoint(batch_df)),
        folder,
        poll_seconds,
    )
    return table.read()


def stream_signal_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    threshold: float = BUY_THRESHOLD,
) -> DataFrame:
    """Record each symbol's transitions between buy and sell in `signal_changes`.

    A late-arriving check can insert, update or delete a transition, so all priced checks are
    stored in `signals`. Each micro-batch recomputes a symbol's transitions starting from its
    earliest check in that batch.
    """
    folder = output_folder(spark, output_dir, "stream_signal_changes")
    keys = ["check_id"]
    partition_date = utc_date("checked_at")
    signals = KeyedTable(
        spark, f"{folder}/signals", _SIGNAL_SCHEMA, keys, partition_date
    )
    change_schema = f"{_SIGNAL_SCHEMA}, previous_check_id bigint"
    changes = KeyedTable(
        spark, f"{folder}/signal_changes", change_schema, keys, partition_date
    )

    def process_batch(checks: DataFrame, _: int) -> None:
        new_signals = checkpoint(
            trading.compute_signals(checks, threshold).filter(
                "trade_signal IS NOT NULL"
            )
        )
        signals.upsert(new_signals)
        affected_checks, previous_checks = _checks_to_reprocess(signals, new_signals)
        recomputed_changes = trading.signal_changes(
            affected_checks.unionByName(previous_checks)
        )
        stale_changes = changes.read(changes.periods_of(affected_checks)).join(
            affected_checks, keys, "left_semi"
        )
        changes.upsert(
            checkpoint(recomputed_changes), withdrawn=checkpoint(stale_changes)
        )

    source_stream = stream_table(spark, data_dir, "price_checks", files_per_batch)
    for_each_batch(source_stream, process_batch, folder, poll_seconds)
    return changes.read()


def _checks_to_reprocess(
    signals: KeyedTable, new_signals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the checks to reprocess and the preceding check for each symbol in the batch.

    Reprocessing starts at the symbol's earliest new check. The lookup for the preceding check
    starts at the last daily partition before the batch. Older partitions are read only for
    symbols with no match in that range.
    """

    def get_latest_checks(checks: DataFrame) -> DataFrame:
        latest_check = F.max_by(F.struct("*"), F.struct(*trading.CHECK_ORDER))
        return checks.groupBy("symbol").agg(latest_check.alias("last")).select("last.*")

    first_partition = min(signals.periods_of(new_signals), default="")
    older_partitions = [day for day in signals.periods() if day < first_partition][:-1]
    start_times = prepare_lookup_table(
        new_signals.groupBy("symbol").agg(F.min("checked_at").alias("since"))
    )
    recent_checks = signals.read(signals.periods()[len(older_partitions) :]).join(
        start_times, "symbol"
    )
    previous_checks = get_latest_checks(recent_checks.filter("checked_at < since"))
    if older_partitions:
        previous_checks = checkpoint(previous_checks)
        unmatched_symbols = prepare_lookup_table(
            start_times.join(previous_checks, "symbol", "left_anti")
        )
        if not unmatched_symbols.isEmpty():
            fallback_checks = get_latest_checks(
                signals.read(older_partitions).join(unmatched_symbols, "symbol")
            )
            previous_checks = previous_checks.unionByName(fallback_checks)
    return recent_checks.filter("checked_at >= since"), previous_checks


def stream_trade_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert incoming trades into `ledger`, keeping one row per trade across retries.

    Invalid records are written to a per-batch folder in `quarantine`, overwritten on replay.
    """
    folder = output_folder(spark, output_dir, "stream_trade_ledger")
    ledger = open_ledger(spark, data_dir, folder)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        upsert_trade_records(ledger, records, f"{folder}/quarantine/batch={batch_id}")

    source_stream = stream_table(spark, data_dir, "trade_records", files_per_batch)
    for_each_batch(source_stream, process_batch, folder, poll_seconds)
    return ledger.read()
