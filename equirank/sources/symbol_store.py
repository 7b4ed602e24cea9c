"""Price and feature storage, partitioned so each symbol's history can be overwritten separately."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equirank.functions.folder_names import symbol_partition_key
from equirank.session import compute_bound_partitions, shuffle_partitions, with_setting
from equirank.sources import files
from equirank.sources.csv_files import csv_writer, read_csv
from equirank.sources.local_rows import create_local_dataframe
from equirank.sources.pruning import collect_distinct_if_small

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class SymbolStore:
    """A table partitioned by symbol, stored as Parquet, or as CSV if `csv_header` is set."""

    spark: SparkSession
    folder: str
    schema: str
    csv_header: list[str] | None = None

    def is_seeded(self) -> bool:
        """Return whether a call to `seed` has completed."""
        return files.exists(self.spark, f"{self.folder}/_SEEDED")

    def seed(self, df: DataFrame) -> None:
        """Write the initial data and mark the store as seeded."""
        self.replace(df)
        files.write_text(self.spark, f"{self.folder}/_SEEDED", "")

    def replace(
        self, df: DataFrame, pre_partitioned: bool = False, compress: bool = False
    ) -> None:
        """Overwrite the partition of each symbol in `df`, leaving other partitions untouched.

        Each partition is staged as one file and moved into place on commit, so an interruption
        leaves no symbol partially written and the call is safe to retry. Set `pre_partitioned`
        to skip the shuffle if `df` is already partitioned by symbol. `compress` gzips CSV files,
        which can coexist with uncompressed ones.
        """
        if not pre_partitioned:
            df = df.repartition(compute_bound_partitions(df), "symbol")
        sorted_df = (
            df.selectExpr(*StructType.fromDDL(self.schema).names)
            .withColumn("symbol_key", symbol_partition_key(F.col("symbol")))
            .sortWithinPartitions("symbol_key", "trade_date")
        )
        if self.csv_header:
            writer = csv_writer(
                sorted_df.toDF(*self.csv_header, "symbol_key"), compress=compress
            )
        else:
            writer = sorted_df.write.format("parquet")
        writer = writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        writer.mode("overwrite").partitionBy("symbol_key").save(self.folder)

    def read(self, symbols_df: DataFrame | None = None) -> DataFrame:
        """Read all rows or, given `symbols_df`, a superset of the rows for its symbols.

        For a small set of symbols, other partitions are neither read nor listed.
        """
        paths = [self.folder] if symbols_df is None else self._folders_of(symbols_df)
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        # Cap listing parallelism: by default, Spark launches one task per symbol partition.
        n_tasks = min(
            int(self.spark.conf.get(_LISTING_PARALLELISM_SETTING)),
            shuffle_partitions(self.spark),
        )
        with with_setting(self.spark, _LISTING_PARALLELISM_SETTING, n_tasks):
            return self._read_folders(paths)

    def _read_folders(self, paths: list[str]) -> DataFrame:
        spark_schema = StructType.fromDDL(self.schema)
        if not self.csv_header:
            return self.spark.read.schema(spark_schema).parquet(
                *paths, recursiveFileLookup=True
            )
        fields = zip(self.csv_header, spark_schema)
        csv_schema = ", ".join(
            f"{name} {field.dataType.simpleString()}" for name, field in fields
        )
        return read_csv(self.spark, paths, csv_schema).toDF(*spark_schema.names)

    def _folders_of(self, symbols_df: DataFrame) -> list[str]:
        keys = collect_distinct_if_small(
            symbols_df.select(symbol_partition_key(F.col("symbol")).alias("key")), "key"
        )
        if keys is None:
            return [self.folder]
        paths = [f"{self.folder}/symbol_key={key}" for key in keys]
        return [path for path in paths if files.exists(self.spark, path)]
