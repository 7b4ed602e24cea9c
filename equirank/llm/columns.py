"""Helpers for adding computed columns to text DataFrames, processed in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 500_000

# Fixed per-row overhead, which bounds the row count of a slice even when its rows are empty.
_ROW_BYTES = 128

Kernel = Callable[..., Sequence]


def sanitize_utf8(column: Column | str) -> Column:
    """Cast a column to string, substituting replacement characters for invalid UTF-8."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(column.cast("string"))


def bounded_slices(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. Oversized rows get their own slice."""
    offsets = np.cumsum(
        np.append(0, sizes.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES)
    )
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts), limit)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 512).columns)
            )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is expanded with a generator so that a downstream filter does not recompute it.
    """
    expanded = df.select("*", F.inline(F.array(struct_col)))
    new_names = {name.lower() for name in expanded.columns[len(df.columns) :]}
    return expanded.drop(
        *[df[name] for name in df.columns if name.lower() in new_names]
    )


def unpack_with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Like `with_struct_fields`, for input columns nested in a `row` struct to avoid collisions."""
    nested = df.select("row", struct_col.alias("added"))
    new_names = {name.lower() for name in nested.schema["added"].dataType.names}
    passthrough = [
        name
        for name in nested.schema["row"].dataType.names
        if name.lower() not in new_names
    ]
    return nested.select(
        *[F.col("row")[name].alias(name) for name in passthrough], "added.*"
    )


def map_texts(
    inputs: Sequence[Column],
    make_kernel: Callable[[], Kernel],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a struct column by applying a kernel, created once per task, to slices of rows.

    The first input must be the text. The kernel takes one Arrow array per input and returns one
    sequence of values per field of `schema`. Only `inputs` are serialized to the Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    @F.arrow_udf(struct_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            columns = batch.flatten()
            for rows in text_slices(columns[0], slice_bytes):
                results = kernel(*(column[rows] for column in columns))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return apply_kernel(
        F.struct(*[column.alias(f"_{n}") for n, column in enumerate(inputs)])
    )
