"""Tests for FIFO lot matching against a queue-based reference implementation."""

import random
from collections import defaultdict, deque
from datetime import timedelta

import pytest

from equirank.operators.lots import match_lots
from equirank.sources.local_rows import create_local_dataframe
from equirank.sources.tables import TRADE_SCHEMA
from tests.odd_tables import NOON


def reference_fifo_results(trades: list[tuple]) -> dict[str, list[float]]:
    """Return the closed quantity, realised profit and open quantity for each trade."""
    results, queues = {}, defaultdict(deque)
    for trade_id, symbol, side, price, qty, _ in sorted(
        trades, key=lambda row: (row[5], row[0])
    ):
        open_lots = queues[symbol]
        trade_result = results.setdefault(trade_id, [0.0, 0.0, qty])
        while trade_result[2] > 1e-12 and open_lots and open_lots[0][0] != side:
            _, opening_price, lot = open_lots[0]
            matched_qty = min(trade_result[2], lot[2])
            trade_result[0] += matched_qty
            trade_result[1] += (
                matched_qty * (price - opening_price) * (1 if side == "sell" else -1)
            )
            trade_result[2] -= matched_qty
            lot[2] -= matched_qty
            if lot[2] <= 1e-12:
                open_lots.popleft()
        if trade_result[2] > 1e-12:
            open_lots.append((side, price, trade_result))
    return results


def test_fifo_handles_hot_symbol_with_tied_timestamps_and_fractional_shares(
    spark, as_if_large
):
    rng = random.Random(0)
    trades = [
        (
            f"T{n}",
            rng.choice(["HOT", "HOT", "hot", f"S{n % 30}"]),
            rng.choice(["buy", "sell"]),
            rng.uniform(-1, 60),
            rng.choice([0.1, 0.2, 0.3, 1.0, 2.0, 50.0]),
            NOON + timedelta(minutes=rng.randrange(100)),
        )
        for n in range(600)
    ]
    invalid_trades = [
        ("a", None, "buy", 1.0, 1.0, NOON),
        ("b", "HOT", "BUY", 1.0, 1.0, NOON),
        ("c", "HOT", "buy", float("nan"), 1.0, NOON),
        ("d", "HOT", "sell", 1.0, 0.0, NOON),
        ("e", "HOT", "sell", 1.0, float("inf"), NOON),
    ]
    rows = match_lots(
        create_local_dataframe(spark, trades + invalid_trades, TRADE_SCHEMA)
    ).collect()
    expected = {
        trade_id: pytest.approx(values, abs=1e-8)
        for trade_id, values in reference_fifo_results(trades).items()
    }
    assert {row.trade_id: list(row[3:]) for row in rows} == expected
    open_sides = {(row.symbol, row.trade_type) for row in rows if row.open_qty != 0}
    assert len(open_sides) == len({symbol for symbol, _ in open_sides})
