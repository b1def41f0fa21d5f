"""Run NumPy code over a DataFrame's Arrow batches with bounded memory use."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingpulse.llm.arrays import slice_by_budget
from filingpulse.shipping import ship_package

Columns = Sequence[pa.Array | np.ndarray | list]

# Processing a chunk uses tens of times its size in memory.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 512
# Several copies of each batch are held at once, in JVM off-heap memory and in Python.
BATCH_BYTES = 6 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and set the Arrow batch size limit if it is unset."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no lowercased column name in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def to_valid_utf8(name: str) -> Column:
    """Cast the column to a valid UTF-8 string, as Arrow requires."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def _iter_chunks(
    columns: Sequence[pa.Array], chunk_bytes: int
) -> Iterator[list[pa.Array]]:
    row_sizes = np.full(len(columns[0]), _ROW_BYTES)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy()
    for row_slice in slice_by_budget(row_sizes, chunk_bytes):
        yield [column[row_slice] for column in columns]
    # Workers are reused across tasks, and memory retained by Arrow's pool is unavailable to NumPy.
    pa.default_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    input_cols: Sequence[Column | str],
    output_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``output_schema`` columns by applying ``func`` to non-empty chunks of ``input_cols``.

    Only the input columns are serialized to Python, and there is no shuffle.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(output_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(list(func(*chunk)), schema=arrow_schema).to_struct_array()
            for chunk in _iter_chunks(columns, chunk_bytes)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    struct_col = F.arrow_udf(compute_batch, output_schema).asNondeterministic()(
        *input_cols
    )
    struct_name = unique_column_name(df, "computed")
    output_cols = {name: F.col(struct_name)[name] for name in arrow_schema.names}
    return (
        df.withColumn(struct_name, struct_col)
        .withColumns(output_cols)
        .drop(struct_name)
    )


def map_chunks(
    df: DataFrame,
    func: Callable[..., Iterable[Columns]],
    output_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over non-empty chunks; it takes all columns and yields columnar batches."""
    prepare_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch.columns, chunk_bytes):
                results = [
                    pa.record_batch(list(cols), schema=arrow_schema)
                    for cols in func(*chunk)
                ]
                if results:
                    yield pa.concat_batches(results)

    return df.mapInArrow(map_partition, output_schema)


def sum_over_rows(
    df: DataFrame,
    func: Callable[..., np.ndarray],
    shape: tuple[int, ...],
    chunk_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Apply ``func`` to all columns of each chunk and sum the resulting arrays of fixed ``shape``.

    Each partition computes a partial sum and Spark aggregates these element-wise, so only the
    total is collected to the driver.
    """
    prepare_workers(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for chunk in _iter_chunks(batch.columns, chunk_bytes):
                total += func(*chunk)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
