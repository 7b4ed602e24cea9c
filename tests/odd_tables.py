"""Small synthetic input tables covering edge cases and data quality issues."""

import math
import random
from datetime import UTC, date, datetime, timedelta

from equirank.columns import QUOTE_FIELDS

NAN, INF = math.nan, math.inf

# The last two symbols sort in opposite orders by code point and by UTF-16 code unit.
LISTED_SYMBOLS = [
    "LONG",
    "NA",
    "007",
    "7",
    "BRK/B",
    "brk.b",
    "BRK.B",
    "ÅR",
    "^IDX",
    "#1",
    "Ｚ",
    "𝐙",
]
UNLISTED_SYMBOLS = [
    "",
    " pad ",
    'quo"te',
    "com,ma",
    "line\nbreak",
    "cr\r\nlf",
    "back\\slash",
    "null",
]

WEEKDAYS = [
    day
    for day in (date(2015, 6, 1) + timedelta(days=offset) for offset in range(1360))
    if day.weekday() < 5
]
TEST_DAYS = [day for day in WEEKDAYS if day.year == 2019]
NOON = datetime(2019, 2, 14, 12, tzinfo=UTC)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "universe_lines": _universe_lines(),
        **_quotes(rng),
        "prices": _prices(rng),
        "price_file_lines": _price_file_lines(),
        "model_runs": _model_runs(),
        "predictions": _predictions(rng),
        "score_lines": _score_lines(rng),
        "price_checks": _price_checks(rng),
        **_trades(rng),
    }


def _maybe_missing(rng: random.Random, value: float) -> float | None:
    return rng.choice([None, NAN, INF, -INF]) if rng.random() < 0.04 else value


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate a sample of rows once and the last row many times, then shuffle the result."""
    duplicated_rows = (
        rows + rng.sample(rows, len(rows) // 20) + [rows[-1]] * (len(rows) // 2)
    )
    rng.shuffle(duplicated_rows)
    return duplicated_rows


def _universe_lines() -> list[tuple]:
    filler_symbols = ",".join(f"F{i}" for i in range(749))
    return [
        ("all_listed", 30, ",".join(LISTED_SYMBOLS[6:]) + "\r"),
        ("all_listed", 4, " LONG ,,\tNA,007,7,BRK/B,brk.b,LONG"),
        ("all_listed", 9, ""),
        ("all_listed", 31, "ONE,IDLE,DARK,FLAT,TWIN,NOPRICES,NEW"),
        ("Tech/Å=1", 1, "LONG,NA,007,ÅR,^IDX"),
        ("", 1, "LONG,7,BRK.B"),
        ("single", -5, "LONG"),
        ("young", 1, "ONE,FLAT"),
        ("blank", 1, " , ,\r"),
        ("crowded", 1, filler_symbols),
        ("crowded", 2, "NA,007"),
    ]


def _prices(rng: random.Random) -> list[tuple]:
    sector_returns = [{day: rng.gauss(0, 0.02) for day in WEEKDAYS} for _ in range(3)]
    rows = [("ONE", TEST_DAYS[3], 5.0, 5.0, 5.0, 5.0, 5.0, 10.0)]
    # Put the outlier bar first to avoid catastrophic cancellation when differencing large sums.
    rows += [("LONG", date(2015, 5, 29), 20.0, 22.0, 22.0, 22.0, 22.0, 1e17)]
    rows += [("FLAT", day, 9.0, 9.0, 9.0, 9.0, 9.0, 0.1) for day in TEST_DAYS]
    for symbol_index, symbol in enumerate(
        [*LISTED_SYMBOLS, *UNLISTED_SYMBOLS, "IDLE", "DARK"]
    ):
        price = 20.0 + symbol_index
        for day_index, day in enumerate(WEEKDAYS):
            is_gap = symbol != "LONG" and 2015 < day.year < 2019 and day_index % 25
            if (
                is_gap
                or rng.random() < 0.05
                or (symbol in UNLISTED_SYMBOLS and day.year < 2018)
            ):
                continue
            shock = rng.gauss(0, 0.5)
            price *= math.exp(
                sector_returns[symbol_index % 3][day]
                + rng.gauss(0, 0.012)
                + shock / 100
            )
            volume = float(round(1000 * math.exp(shock)))
            if symbol == "LONG" and 300 < day_index < 340:
                volume = 0.0
            volume = {"IDLE": 0.0, "DARK": None}.get(symbol, volume)
            adj_close = rng.choice([0.0, -price]) if rng.random() < 0.02 else price
            high, low = (
                (price, price + 1) if rng.random() < 0.02 else (price + 1, price)
            )
            bar_values = [adj_close, round(price * 1.1, 2), high, low, price, volume]
            rows.append(
                (symbol, day, *[_maybe_missing(rng, value) for value in bar_values])
            )
    rows += [("TWIN", *row[1:]) for row in rows if row[0] == "NA"]
    return _with_duplicates(rng, rows)


def _quotes(rng: random.Random) -> dict[str, list[tuple]]:
    def make_headers(*tickers: str) -> list:
        return [(field, ticker) for field in QUOTE_FIELDS for ticker in tickers]

    invalid_headers = [
        None,
        ("Close", None),
        (None, "7"),
        ("Dividends", "7"),
        ("close", "7"),
    ]
    downloads = [
        (1, "all_listed", NOON, make_headers("007", "NEW", "OUTSIDE")),
        (2, "all_listed", NOON - timedelta(days=1), make_headers("007", "BRK/B", "ÅR")),
        (
            3,
            "all_listed",
            NOON,
            [*invalid_headers, ("Close", "7"), ("Close", "7"), ("Volume", "NEW")],
        ),
        (4, "all_listed", NOON + timedelta(days=1), make_headers("BRK/B", "LONG")),
        (5, "crowded", NOON + timedelta(days=2), make_headers("NA", "007")),
        (6, "unknown", NOON, make_headers("LONG")),
        (7, "all_listed", NOON + timedelta(days=3), make_headers("ÅR")),
        (8, "all_listed", NOON, []),
    ]
    rows = [(4, day, [NAN] * 6 + [None] * 6) for day in TEST_DAYS[:3]]
    rows += [
        (7, date(1989, 12, 29), [1.0]),
        (99, TEST_DAYS[0], [1.0]),
        (8, TEST_DAYS[0], [1.0]),
    ]
    for download_id in (1, 2, 3, 5, 6):
        for day in [date(1989, 12, 29), date(1990, 1, 1), *TEST_DAYS[:12]]:
            n_cells = rng.choice([0, 4, 18, 18, 18, 25])
            cells = [
                _maybe_missing(rng, float(rng.randint(1, 90))) for _ in range(n_cells)
            ]
            rows.append((download_id, day, cells))
    return {"quote_downloads": downloads, "quote_rows": _with_duplicates(rng, rows)}


def _price_file_lines() -> list[tuple]:
    lines = [
        "Date,Symbol,Adj_Close,Close,High,Low,Open,Volume",
        "2019-01-02,007,1,2,3,4,5,6",
        " 2019-01-03\t, NA ,+1.5e1,.5,5.,-2E-1,,6\r",
        "",
        " \r",
        " Date ,Symbol",
        "2019-01-02,007,7,7,7,7,7,7",
        "2019-01-04,007,,,,,,",
        "2019-02-30,007,1,2,3,4,5,6",
        "2019-1-2,007,1,2,3,4,5,6",
        "0000-01-02,007,1,2,3,4,5,6",
        "2019-01-07,,1,2,3,4,5,6",
        "2019-01-02,007,1,2,3,4,5",
        "2019-01-02,007" + ",1" * 3000,
        ",,,,,,,",
        *[
            f"2019-01-02,007,1,{cell},3,4,5,6"
            for cell in ("NaN", "1e999", "1d", "0x1", "٣", "1\n")
        ],
    ]
    rows = [("b.csv", 10 * i, line) for i, line in enumerate(lines)]
    return [
        *rows,
        ("B.csv", 999, "2019-01-02,007,8,8,8,8,8,8"),
        ("c.csv", 0, lines[7] + "9"),
    ]


def _model_runs() -> list[tuple]:
    defaults = {
        "universe": "all_listed",
        "image": "host/linear:1",
        "hyperparameters": '{"predictor_type": "regressor"}',
        "train": date(2016, 1, 1),
        "validation": date(2019, 1, 1),
        "backtest": (date(2019, 1, 1), 2, False, True, 3),
    }
    overrides = [
        {},
        {"backtest": None, "hyperparameters": '{"l2": 0.5}'},
        {
            "backtest": (None, None, None, True, None),
            "hyperparameters": '{"l2": "1e-2"}',
        },
        {
            "backtest": (TEST_DAYS[10], 7, True, True, 2),
            "hyperparameters": '{"l2": "1"} x',
        },
        {
            "backtest": (date(2018, 1, 1), 1, True, False, 0),
            "hyperparameters": "{'l2': '1'}",
        },
        {
            "backtest": (None, 2**31 - 1, True, True, 1),
            "hyperparameters": '{"l2": "1", ',
        },
        {"backtest": (None, 0, True, True, 0), "universe": "blank", "train": None},
        {"backtest": (None, 3, True, True, -1), "universe": None},
        {"universe": None, "image": None, "train": date(2019, 6, 1)},
        {
            "universe": "Tech/Å=1",
            "image": "linear",
            "hyperparameters": '{"a": {"l2": 9}}',
        },
        {
            "universe": "Tech/Å=1",
            "train": date(2018, 1, 1),
            "hyperparameters": '{"l2": "-1"}',
        },
        {"universe": "", "train": date(2016, 1, 2), "hyperparameters": None},
        {"universe": "", "train": date(2016, 1, 3), "hyperparameters": '[{"l2": 1}]'},
        {"universe": "single", "hyperparameters": '{"l2": true, "max_depth": [1]}'},
        {"universe": "young"},
        {"image": "a:80/b/trees:2:x", "hyperparameters": '{"max_depth": "3"}'},
        {
            "image": "host/trees:1",
            "hyperparameters": '{"max_depth": 2, "num_trees": "3"}',
        },
        {"image": "host/trees:1", "hyperparameters": '{"max_depth": "1e30"}'},
        {"image": "host/trees:1", "universe": "single"},
        {"image": "host/", "universe": "ALL_LISTED"},
        {"image": "host/Linear:1"},
        {"hyperparameters": '{"predictor_type": "binary_classifier", "l2": "0.01"}'},
        {
            "hyperparameters": '{"predictor_type": "binary_classifier"}',
            "image": "trees",
        },
        {"hyperparameters": '{"predictor_type": "multiclass_classifier"}'},
    ]
    return [
        (
            model_id,
            f"user-{model_id % 2}",
            *(defaults | override).values(),
            NOON - timedelta(model_id // 3),
        )
        for model_id, override in enumerate(overrides, start=-1)
    ]


def _predictions(rng: random.Random) -> list[tuple]:
    rows = []
    for model_id in [*range(-1, 10), 404]:
        for day in WEEKDAYS[-len(TEST_DAYS) - 2 :][: 3 if model_id == 9 else 26]:
            symbols = [
                *LISTED_SYMBOLS,
                *UNLISTED_SYMBOLS[:3],
                "ONE",
                "FLAT",
                "NOPRICES",
            ]
            for symbol in rng.sample(symbols, rng.choice([0, 1, 4, 9, 18, 18, 18])):
                score = {2: 0.25, 3: rng.choice([-0.0, 0.0, 1.0])}.get(
                    model_id, rng.gauss(0, 1)
                )
                rows.append((model_id, day, symbol, _maybe_missing(rng, score), NOON))
                if rng.random() < 0.1:
                    rescored_at = NOON + timedelta(hours=rng.choice([-1, 0, 1]))
                    rows.append(
                        (
                            model_id,
                            day,
                            symbol,
                            rng.choice([None, NAN, 0.25]),
                            rescored_at,
                        )
                    )
    rows += [
        (10, TEST_DAYS[2], "LONG", 1.0, NOON),
        (10, TEST_DAYS[3], "ONE", 1.0, NOON),
    ]
    rows += [
        (11, TEST_DAYS[3], "ONE", 1.0, NOON),
        (11, TEST_DAYS[4], "FLAT", 1.0, NOON),
    ]
    return _with_duplicates(rng, rows)


def _score_lines(rng: random.Random) -> list[tuple]:
    edge_cases = [
        "",
        " \r",
        "nan",
        "Infinity",
        "1e999",
        " 2.5E-1\r",
        "0.25",
        "-0",
        "1,2",
    ]
    return [
        (
            file_name,
            3 * i,
            rng.choice(edge_cases) if rng.random() < 0.2 else f"{rng.random():.2f}",
        )
        for file_name, n_lines in [("b", 500), ("a10", 3), ("a9", 200), ("B", 250)]
        for i in range(n_lines)
    ]


def _price_checks(rng: random.Random) -> list[tuple]:
    rows = []
    for check_id in range(400):
        checked_at = NOON + timedelta(minutes=20 * rng.randint(0, 150))
        delay = timedelta(
            minutes=rng.choice([0, 10, 3000]), microseconds=rng.randint(0, 1)
        )
        price = _maybe_missing(
            rng, rng.choice([-1.0, 0.0, 49.9, 50.0, 50.01, 80.0, 90.0])
        )
        symbol = rng.choice(["LONG", "LONG", "LONG", "NA", "007", "", "NOPRICES"])
        rows.append((check_id, symbol, checked_at, price, checked_at + delay))
    return _with_duplicates(rng, rows)


def _trades(rng: random.Random) -> dict[str, list[tuple]]:
    symbols = ["LONG", "LONG", "NA", "ONE", "", "NOPRICES", None]
    trade_types = ["buy", "buy", "sell", "sell", "BUY", "sell ", ""]

    def sample_timestamp() -> datetime:
        return NOON + timedelta(minutes=20 * rng.randint(-100, 700))

    ledger = [
        (
            f"t{n}",
            rng.choice(symbols),
            rng.choice(trade_types),
            price,
            float(n),
            sample_timestamp(),
        )
        for n, price in enumerate([NAN, INF, *[rng.uniform(1, 99) for _ in range(60)]])
    ]
    trades = [
        (
            f"t{rng.randint(40, 90)}",
            rng.choice(symbols),
            rng.choice(trade_types),
            "4.5e1",
            f"+{n}",
        )
        + (
            sample_timestamp().strftime("%Y-%m-%dT%H:%M:%S")
            + rng.choice(["", ".5", ".000001"]),
        )
        for n in range(90)
    ]
    valid_trade = ("t5", "LONG", "buy", "1", "1", "2019-02-14T10:00:00")
    invalid_values = {
        0: [None, ""],
        2: [None],
        3: [None, "", " 1", "1,5", "NaN", "1e999", "1f", "9" * 5000],
        4: ["ten"],
        5: [None, "2019-02-30T10:00:00", "2019-02-14 10:00:00", "2019-02-14T24:00:00"]
        + [
            "2019-02-14T23:59:60",
            "2019-02-14T10:00:00Z",
            "2019-02-14T10:00:00.1234567",
        ],
    }
    trades += [
        (*valid_trade[:i], value, *valid_trade[i + 1 :])
        for i in invalid_values
        for value in invalid_values[i]
    ]
    records = [(record_id, *trade) for record_id, trade in enumerate(trades)]
    rng.shuffle(records)
    return {"trade_ledger": ledger, "trade_records": records}
