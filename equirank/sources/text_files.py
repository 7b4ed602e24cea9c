"""Line-based I/O for raw text files, such as ticker lists, price files and score files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equirank.sources.csv_files import sort_for_ordered_write

# Line number offset between consecutive part files of a ticker list.
_PART_STRIDE = 2**44


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines without a shuffle. `block_start` and `read_order` give their order in a file."""
    return spark.read.text(
        str(path), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line_text",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder, file or glob as rows of `file_name`, `line_no` and `line_text`.

    `file_name` is the full path. Large files are read in parallel blocks. `line_no` is the position
    within the block plus twice the block's byte offset, so it is increasing but not consecutive.
    """
    lines = scan_lines(spark, path)
    block_window = Window.partitionBy("file_name", "block_start").orderBy("read_order")
    line_no = 2 * F.col("block_start") + F.row_number().over(block_window)
    return lines.select("file_name", line_no.alias("line_no"), "line_text")


def read_universe_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ticker lists into the `universe_lines` schema.

    Each list is a `<universe>.csv` file or a partition written by `write_universe_files`.
    """
    part_pattern = r"/universe=([^/]+)/part-(\d+)[^/]*\z"
    file_stem = F.regexp_extract("file_name", r"([^/]+?)(\.csv)?\z", 1)
    part_no = F.regexp_extract("file_name", part_pattern, 2).try_cast("bigint")
    partition_value = F.regexp_extract("file_name", part_pattern, 1)
    return read_lines(spark, path).select(
        F.when(part_no.isNull(), file_stem)
        .otherwise(partition_value)
        .alias("universe"),
        (F.zeroifnull(part_no) * _PART_STRIDE + F.col("line_no")).alias("line_no"),
        "line_text",
    )


def write_universe_files(tickers: DataFrame, folder: str) -> None:
    """Write each `universe` as a headerless CSV with one `symbol` per line, ordered by `place`.

    Uses the text writer because the CSV writer would add quotes, which ticker lists do not support.
    """
    sorted_df = sort_for_ordered_write(tickers, ["universe", "place"]).select(
        "universe", "symbol"
    )
    writer = sorted_df.write.options(
        partitionOverwriteMode="static", maxRecordsPerFile=0
    )
    writer.mode("overwrite").partitionBy("universe").text(folder)
