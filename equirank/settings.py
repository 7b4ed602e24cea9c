"""Shared job settings, validated on creation before any Spark work starts."""

from dataclasses import dataclass
from datetime import date

DateLike = date | str

UNIVERSE = "all_listed"
TICKER_LIMIT = 750
HISTORY_START = date(1990, 1, 1)
TRAIN_END = date(2016, 1, 1)
VALIDATION_END = date(2019, 1, 1)
BACKTEST_START = date(2019, 1, 1)
LEG_SIZE = 5
REQUEST_LEG_SIZE = 20
RANDOM_RUNS = 5
SEED = 1
BUY_THRESHOLD = 50.0


def as_date(value: DateLike | None, name: str) -> date:
    """Return `value` as a date, parsing ISO strings. Raise ValueError if it is None."""
    if value is None:
        raise ValueError(f"{name} is required")
    return date.fromisoformat(value) if isinstance(value, str) else value


def require_at_least(value: int | None, minimum: int, name: str) -> int:
    """Return `value`, raising ValueError if it is None or less than `minimum`."""
    if value is None or value < minimum:
        raise ValueError(f"{name} must be at least {minimum}, not {value}")
    return value


@dataclass(frozen=True)
class Cutoffs:
    """Exclusive end dates of the training and validation periods; the test period follows them."""

    train_end: date = TRAIN_END
    validation_end: date = VALIDATION_END

    def __post_init__(self) -> None:
        if self.train_end > self.validation_end:
            raise ValueError("train_end must not be after validation_end")

    @classmethod
    def of(
        cls, train_end: DateLike | None, validation_end: DateLike | None
    ) -> "Cutoffs":
        return cls(
            as_date(train_end, "train_end"), as_date(validation_end, "validation_end")
        )
