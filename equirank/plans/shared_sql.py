"""SQL fragments shared by the DuckDB reference queries.

The queries define each job's expected output as simply as possible, using full-partition windows
and all-pairs joins. They serve as test oracles and are not meant to run at scale.
"""

from collections.abc import Iterable

from equirank.columns import MEASURES


def format_each(template: str, names: Iterable) -> str:
    """Format the template with each name and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def trim_whitespace(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(13))"


def parse_number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = finite_or_null(f"try_cast({expr} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {cast_expr} END"


def split_expr(date_expr: str) -> str:
    return f"""
        CASE WHEN {date_expr} < DATE '2016-01-01' THEN 'train'
             WHEN {date_expr} < DATE '2019-01-01' THEN 'validation' ELSE 'test' END
    """


def stddev_expr(expr: str) -> str:
    """Build a sample standard deviation expression that is exactly 0 when all values are equal."""
    return f"stddev_samp({expr}) * (max({expr}) > min({expr}))::INT"


DISTINCT_BARS = f"""
SELECT DISTINCT symbol, trade_date, {format_each(finite_or_null("{0}") + " AS {0}", MEASURES)} FROM prices
"""
