"""CSV I/O for data interchange. Strings and numbers round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructType

from equirank.session import compute_bound_partitions

_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Part file numbers are padded to five digits, so names sort incorrectly beyond this limit.
_MAX_ORDERED_FILES = 100_000

# Session config key. The default is about 150 MB of features.
PLAIN_CSV_ROWS = "spark.equirank.plainCsvRows"
_DEFAULT_PLAIN_ROWS = "250000"

# FILTERED skips short matches, which are coincidental in numeric text, giving smaller files.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "zlib.compress.strategy": "FILTERED",
}


def should_compress(bars: DataFrame) -> bool:
    """Return whether the bar count exceeds the row limit for uncompressed feature CSVs."""
    return bars.count() > int(
        bars.sparkSession.conf.get(PLAIN_CSV_ROWS, _DEFAULT_PLAIN_ROWS)
    )


def csv_writer(
    df: DataFrame, header: bool = True, compress: bool = False
) -> DataFrameWriter:
    """Return an overwrite-mode CSV writer that writes one file per task in each folder."""
    writer = (
        df.write.format("csv").mode("overwrite").options(**(_GZIP if compress else {}))
    )
    return writer.options(
        header=header, maxRecordsPerFile=0, partitionOverwriteMode="static", **_DIALECT
    )


def write_csv(
    df: DataFrame, folder: str, header: bool = True, compress: bool = False
) -> None:
    """Overwrite `folder` with `df` as CSV, using `.csv.gz` files if `compress` is set."""
    csv_writer(df, header, compress).save(folder)


def sort_for_ordered_write(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort `df` so the output is globally sorted in file name order."""
    n_files = min(compute_bound_partitions(df), _MAX_ORDERED_FILES)
    return df.repartitionByRange(n_files, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def read_csv(
    spark: SparkSession, folders: str | list[str], schema: str, header: bool = True
) -> DataFrame:
    """Read CSV files under `folders` recursively, failing on a header mismatch or malformed row."""
    spark_schema = StructType.fromDDL(schema)
    string_cols = [
        field.name for field in spark_schema if isinstance(field.dataType, StringType)
    ]
    reader = spark.read.options(
        mode="FAILFAST", enforceSchema=False, **_DIALECT
    ).schema(spark_schema)
    df = reader.csv(
        folders, header=header, multiLine=bool(string_cols), recursiveFileLookup=True
    )
    # CSV cannot distinguish an empty string from null, and symbols are never null.
    return df.fillna("", [name for name in string_cols if name.lower() == "symbol"])
