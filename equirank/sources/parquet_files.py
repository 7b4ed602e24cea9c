"""Parquet I/O for intermediate tables passed between jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Writer options for sorted tables read by key, so that a lookup decodes only one small page.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


def write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: int | str
) -> None:
    """Overwrite all of `folder` with `df`, regardless of the session's partition overwrite mode."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    # Computed doubles rarely repeat, and attempting dictionary encoding doubles the write time.
    for name, dtype in df.dtypes:
        if dtype == "double":
            writer = writer.option(f"parquet.enable.dictionary#{name}", False)
    writer.partitionBy(*partition_by).parquet(folder)


def materialize_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: int
) -> DataFrame:
    """Write `df` to Parquet and read it back with the same schema."""
    write_parquet(df, folder, partition_by, **options)
    return (
        df.sparkSession.read.schema(df.schema).parquet(folder).selectExpr(*df.columns)
    )
