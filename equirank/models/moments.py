"""Product sums: the sufficient statistics for a least-squares fit.

A single pass aggregates any number of rows into a 41 x 41 Gram matrix per group, covering a
constant, the 39 features and the label. The matrices are additive, so every penalty, feature
subset and expanding training window can be fitted and evaluated without rescanning the data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equirank.columns import FEATURES, LABEL

_WIDTH = len(FEATURES) + 2
_UPPER_TRIANGLE = np.triu_indices(_WIDTH)

# A task flushes its partial sums once it has buffered this many groups (about 14 MB).
_MAX_BUFFERED_GROUPS = 2000


@dataclass(frozen=True)
class Moments:
    """The product sums (Gram matrix) of one group of rows."""

    products: np.ndarray

    @classmethod
    def from_sums(cls, sums: Sequence[float]) -> "Moments":
        """Build the moments from the `sums` column returned by `compute_product_sums`."""
        products = np.zeros((_WIDTH, _WIDTH))
        products[_UPPER_TRIANGLE] = products.T[_UPPER_TRIANGLE] = sums
        return cls(products)

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products)

    @property
    def n_rows(self) -> int:
        """The row count. Only valid for unweighted sums."""
        return int(self.products[0, 0])

    @property
    def means(self) -> np.ndarray:
        """The feature means, followed by the label mean."""
        return self.products[0, 1:] / self.products[0, 0]

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix of the features and the label, with the label last."""
        return self.products[1:, 1:] / self.products[0, 0] - np.outer(
            self.means, self.means
        )

    @property
    def varying(self) -> np.ndarray:
        """A boolean mask of the features whose variance exceeds floating-point error."""
        return self.covariance.diagonal()[:-1] > 1e-14

    def intercept(self, weights: np.ndarray) -> float:
        """Return the intercept that gives a zero mean residual for these weights."""
        return float(self.means[-1] - self.means[:-1] @ weights)

    def rmse(self, weights: Sequence[float], intercept: float) -> float:
        """Return the root mean squared error of a linear model on this group."""
        residual_coefs = np.array([intercept, *weights, -1.0])
        return float(
            np.sqrt(
                max(residual_coefs @ self.products @ residual_coefs, 0.0)
                / self.products[0, 0]
            )
        )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label, for training or evaluation."""
    return df.filter(F.col(LABEL).isNotNull())


def compute_product_sums(
    df: DataFrame, keys: list[str], cumulative: bool = False, weight: str = "1D"
) -> DataFrame:
    """Return one row of product `sums` per group of `keys`. Null features and labels count as 0.

    With `cumulative`, the sums are running totals ordered by the last key. `weight` is a SQL
    expression for the sample weight of each row.
    """
    values_sql = ", ".join(f"coalesce({name}, 0D)" for name in [*FEATURES, LABEL])
    schema = f"{df.select(*keys).schema.toDDL()}, sums array<double>"
    cell_totals = (
        df.selectExpr(
            *keys, f"array(1D, {values_sql}) AS vector", f"sqrt({weight}) AS scale"
        )
        .mapInArrow(partial(_sum_products, keys=keys), schema)
        .select(*keys, F.posexplode("sums").alias("cell", "total"))
        .groupBy(*keys, "cell")
        .agg(F.sum("total").alias("total"))
    )
    if cumulative:
        cumulative_window = Window.partitionBy(*keys[:-1], "cell").orderBy(keys[-1])
        cell_totals = cell_totals.withColumn(
            "total", F.sum("total").over(cumulative_window)
        )
    sorted_cells = F.sort_array(F.collect_list(F.struct("cell", "total")))
    return cell_totals.groupBy(*keys).agg(sorted_cells["total"].alias("sums"))


def _sum_products(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    partial_sums: dict[tuple, np.ndarray] = {}

    def flush(key_schema: pa.Schema) -> pa.RecordBatch:
        groups = pa.RecordBatch.from_pylist(
            [dict(zip(keys, key)) for key in partial_sums], key_schema
        )
        return groups.append_column(
            "sums", pa.array([partial_sums.pop(key) for key in list(partial_sums)])
        )

    for batch in batches:
        vectors = batch["vector"].flatten().to_numpy().reshape(-1, _WIDTH)
        matrix = vectors * batch["scale"].to_numpy()[:, None]
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "row", [np.arange(len(batch))]
        )
        groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("row", "list")]
        )
        for key, row_indices in zip(
            groups.select(keys).to_pylist(), groups["row_list"]
        ):
            group = tuple(key.values())
            block = matrix[row_indices.values.to_numpy()]
            partial_sums[group] = (
                partial_sums.get(group, 0.0) + (block.T @ block)[_UPPER_TRIANGLE]
            )
            if len(partial_sums) >= _MAX_BUFFERED_GROUPS:
                yield flush(batch.select(keys).schema)
    if partial_sums:
        yield flush(batch.select(keys).schema)


def compute_moments_by_group(df: DataFrame, group_col: Column) -> dict:
    """Collect the moments per value of `group_col`, which must be low-cardinality (e.g. year)."""
    sums = compute_product_sums(df.withColumn("part", group_col), ["part"])
    return {row.part: Moments.from_sums(row.sums) for row in sums.collect()}


def compute_moments(df: DataFrame) -> Moments | None:
    """Return the moments of the whole DataFrame, or None if it is empty."""
    return compute_moments_by_group(df, F.lit(0)).get(0)
