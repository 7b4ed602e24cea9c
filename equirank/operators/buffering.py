"""Reduce long-leg turnover by retaining a holding until it drops out of a wider rank buffer."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.operators.portfolios import CrowdedDays, select_legs
from equirank.operators.scores import MODEL_DAY_KEY

_HOLDINGS_SCHEMA = """
    model_id bigint, trade_date date, held_symbols string, n_added bigint, longs double
"""


def compute_buffered_holdings(
    panel: DataFrame, band: int, crowded_days: CrowdedDays | None = None
) -> DataFrame:
    """Compute each model's `k` daily holdings, retaining those still in the top `band` * `k`.

    Each date is first filtered to that band. Holdings depend on the previous date's holdings,
    which a window function cannot express, so the candidates are then processed in date order.
    """
    buffered_panel = panel.withColumns(
        {"capacity": F.col("k"), "k": F.col("k").cast("bigint") * band}
    )
    candidates = F.sort_array(F.collect_list(F.struct("place", "symbol", "log_return")))
    return (
        select_legs(buffered_panel, ["model_id"], crowded_days)
        .filter("is_long")
        .groupBy(*MODEL_DAY_KEY, "capacity")
        .agg(candidates.alias("candidates"))
        .select(
            *MODEL_DAY_KEY, "capacity", "candidates.symbol", "candidates.log_return"
        )
        .repartition("model_id")
        .sortWithinPartitions(*MODEL_DAY_KEY)
        .mapInArrow(_rebalance_by_date, _HOLDINGS_SCHEMA)
    )


def _rebalance_by_date(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model_id, holdings = None, set()
    for batch in batches:
        held_symbols, n_added, long_returns = [], [], []
        for row in batch.drop_columns("trade_date").to_pylist():
            retained = (
                holdings.intersection(row["symbol"])
                if row["model_id"] == model_id
                else set()
            )
            candidates = [symbol for symbol in row["symbol"] if symbol not in retained]
            model_id, holdings = row["model_id"], retained.union(
                candidates[: row["capacity"] - len(retained)]
            )
            returns = [
                value
                for symbol, value in zip(row["symbol"], row["log_return"])
                if symbol in holdings and value is not None
            ]
            held_symbols.append(",".join(sorted(holdings)))
            n_added.append(len(holdings) - len(retained))
            long_returns.append(sum(returns) / len(returns) if returns else None)
        yield (
            batch.select(MODEL_DAY_KEY)
            .append_column("held_symbols", pa.array(held_symbols, pa.string()))
            .append_column("n_added", pa.array(n_added, pa.int64()))
            .append_column("longs", pa.array(long_returns, pa.float64()))
        )
