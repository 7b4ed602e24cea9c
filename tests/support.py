"""Helpers for building small input tables and comparing results."""

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equirank.operators.joins import BROADCAST_BYTES, MATCHES_PER_TASK
from equirank.sources.tables import SCHEMAS

# Force large-data query plans (multiple partitions and shuffle joins) on small inputs.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Disable broadcasts and treat a join key with a few hundred matches as a hot key.
HOT_KEY_CONF = {**LARGE_DATA_CONF, BROADCAST_BYTES: 0, MATCHES_PER_TASK: 100}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with an input table's schema from tuples in column order."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, **tables: Iterable[Sequence] | pa.Table) -> str:
    """Write all input tables as Parquet, leaving unspecified tables empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, [])
        table = rows if isinstance(rows, pa.Table) else arrow_table(name, rows)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


@cache
def sql_frame(data_dir: str, sql: str) -> pd.DataFrame:
    """Return the `run_sql` result in pandas. It is cached across tests, so do not mutate it."""
    return run_sql(data_dir, sql).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Compare column names, types and unordered rows. Non-float columns must form a unique key."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance / 100, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _sorted(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def collect_tuples(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted by the given columns."""
    return [tuple(row) for row in df.orderBy(*order_by).collect()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().simpleString()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the query plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def rows_scanned(df: DataFrame) -> int:
    """Run a query and count the rows its Parquet scans output after pruning and data skipping."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    parquet_scans = [
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def csv_lines(directory: Path) -> list[str]:
    """Read the lines of all CSV files in a directory, in file name order."""
    return [
        line
        for path in sorted(directory.glob("*.csv"))
        for line in path.read_text().splitlines()
    ]


def data_file_mtimes(directory: Path) -> dict[str, int]:
    """Map each data file under a directory to its modification time, to detect rewrites."""
    paths = directory.rglob("part-*")
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def stop(*_arguments, **_options) -> None:
    """Raise an error to simulate a failure in a patched job step."""
    raise RuntimeError("stopped by the test")


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
