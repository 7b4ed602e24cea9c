"""Jobs for buy/sell signals and the trade ledger.

Reports read the ledger under `ledger_dir` if given. Otherwise they use the one in `data_dir`,
falling back to the `trade_ledger` table. Pending trade records are merged on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.columns import TRADE_COLUMNS
from equirank.operators import trading
from equirank.operators.lots import match_lots
from equirank.plans import inputs
from equirank.settings import BUY_THRESHOLD
from equirank.sources.keyed_table import KeyedTable
from equirank.sources.parquet_files import write_parquet
from equirank.sources.pruning import build_pruning_filter
from equirank.sources.tables import TRADE_SCHEMA, read_table
from equirank.sources.workspace import checkpoint, output_folder

__all__ = [
    "threshold_signals",
    "upsert_trade_ledger",
    "ledger_positions",
    "realised_trade_profit",
    "trade_signal_audit",
]

# A record may correct a trade of any age, so bucket by trade ID instead of partitioning by time.
_LEDGER_BUCKETS = 8


def threshold_signals(
    spark: SparkSession, data_dir: str, threshold: float = BUY_THRESHOLD
) -> DataFrame:
    """Generate a signal for each price check: buy at or below the threshold, otherwise sell."""
    price_checks = read_table(spark, data_dir, "price_checks").drop("received_at")
    return trading.compute_signals(price_checks, threshold)


def _ledger_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = f"{TRADE_SCHEMA}, record_id bigint"
    bucket = F.pmod(F.xxhash64("trade_id"), F.lit(_LEDGER_BUCKETS))
    return KeyedTable(spark, f"{folder}/ledger", schema, ["trade_id"], bucket)


def _read_initial_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_ledger").selectExpr(
        "*", "bigint(NULL) AS record_id"
    )


def open_ledger(spark: SparkSession, data_dir: str, folder: str) -> KeyedTable:
    """Open the ledger under `folder`, seeding it from the `trade_ledger` table on first use."""
    ledger = _ledger_table(spark, folder)
    if not ledger.exists():
        ledger.upsert(_read_initial_trades(spark, data_dir))
    return ledger


def upsert_trade_records(
    ledger: KeyedTable, records: DataFrame, quarantine_path: str
) -> None:
    """Quarantine invalid records and upsert the rest, unless a newer record is already stored.

    Existing trades are looked up by ID, and only new or changed trades are written.
    """
    parsed = checkpoint(trading.parse_trade_records(records))
    write_parquet(trading.rejected_records(parsed), quarantine_path)
    valid = parsed.filter("reason IS NULL")
    existing = ledger.read(ledger.periods_of(valid)).filter(
        build_pruning_filter(valid, "trade_id")
    )
    ledger.upsert(
        checkpoint(trading.unapplied_trades(trading.latest_trades(valid), existing))
    )


def upsert_trade_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate pending trade records and upsert them into the ledger by trade ID.

    Updates `ledger` atomically and writes invalid records to `quarantine` with a rejection reason.
    """
    folder = output_folder(spark, output_dir, "upsert_trade_ledger")
    ledger = open_ledger(spark, data_dir, folder)
    upsert_trade_records(
        ledger, read_table(spark, data_dir, "trade_records"), f"{folder}/quarantine"
    )
    return ledger.read().select(*TRADE_COLUMNS)


def _current_ledger(
    spark: SparkSession, data_dir: str, ledger_dir: str | None
) -> DataFrame:
    """Return the rows that `upsert_trade_ledger` would produce, without updating the ledger."""
    ledger = _ledger_table(spark, ledger_dir or data_dir)
    if ledger_dir is not None and not ledger.exists():
        raise FileNotFoundError(f"{ledger_dir} holds no ledger")
    existing = (
        ledger.read() if ledger.exists() else _read_initial_trades(spark, data_dir)
    )
    pending = trading.parse_trade_records(read_table(spark, data_dir, "trade_records"))
    changes = checkpoint(
        trading.unapplied_trades(trading.latest_trades(pending), existing)
    )
    return (
        existing.join(changes, "trade_id", "left_anti")
        .unionByName(changes)
        .drop("record_id")
    )


def ledger_positions(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Compute each symbol's running position and cash, marked to market at the latest close."""
    prices = inputs.current_prices(spark, data_dir)
    return trading.daily_positions(_current_ledger(spark, data_dir, ledger_dir), prices)


def realised_trade_profit(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Match buys and sells in FIFO order to compute realised profit per trade and open lots."""
    return match_lots(_current_ledger(spark, data_dir, ledger_dir))


def trade_signal_audit(
    spark: SparkSession,
    data_dir: str,
    threshold: float = BUY_THRESHOLD,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Check each trade against its symbol's buy/sell signal as of the trade time."""
    signals = threshold_signals(spark, data_dir, threshold)
    return trading.audit_trades(_current_ledger(spark, data_dir, ledger_dir), signals)
