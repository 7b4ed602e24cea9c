"""The input tables. Each is a Parquet file or folder named `<table>.parquet` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

BAR_SCHEMA = """
    symbol string, trade_date date, adj_close double, close_price double,
    high_price double, low_price double, open_price double, volume double
"""
TRADE_SCHEMA = """
    trade_id string, symbol string, trade_type string, price double, qty double,
    traded_at timestamp
"""
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "universe_lines": "universe string, line_no bigint, line_text string",
    "quote_downloads": """
        download_id bigint, universe string, fetched_at timestamp,
        headings array<struct<field_name: string, ticker: string>>
    """,
    "quote_rows": "download_id bigint, trade_date date, cells array<double>",
    "prices": BAR_SCHEMA,
    "price_file_lines": LINE_SCHEMA,
    "model_runs": """
        model_id bigint, user_id string, universe string, image string, hyperparameters string,
        train_period date, validation_period date,
        backtest_config struct<
            backtest_period: date, number_of_stocks: int, long_only: boolean,
            random_backtest: boolean, n_simulations: int
        >,
        requested_at timestamp
    """,
    "predictions": """
        model_id bigint, trade_date date, symbol string, score double, scored_at timestamp
    """,
    "score_lines": LINE_SCHEMA,
    "price_checks": """
        check_id bigint, symbol string, checked_at timestamp, stock_price double,
        received_at timestamp
    """,
    "trade_ledger": TRADE_SCHEMA,
    "trade_records": """
        record_id bigint, trade_id string, symbol string, trade_type string,
        price_text string, qty_text string, time_text string
    """,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw input table without deduplicating or cleaning it."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files."""
    # The file source requires a folder or glob; braces make a glob that also matches a single file.
    pattern = table_path(data_dir, f"{{{table}}}")
    return stream_parquet(spark, pattern, SCHEMAS[table], files_per_batch)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path`, at most `files_per_batch` in each micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))
