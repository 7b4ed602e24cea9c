"""Strict parsing of string columns. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from equirank.functions.numbers import finite_or_null

# Possessive quantifiers prevent backtracking, keeping matching linear on very long strings.
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def strip(text: Column) -> Column:
    """Remove spaces, tabs and carriage returns from both ends."""
    return F.btrim(text, F.lit(" \t\r"))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def to_utc_timestamp(text: Column) -> Column:
    """Parse a valid UTC timestamp in yyyy-MM-ddTHH:mm:ss format, with up to 6 fractional digits."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names of all true conditions, comma-separated and in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def first_matching_name(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
