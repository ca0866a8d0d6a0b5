"""Run NumPy code over a DataFrame in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.functions.sql import Sql, quoted
from landfall.llm.arrays import lengths_to_offsets
from landfall.operators.evaluation import bind_to_session
from landfall.session import clone_session

# Intermediate arrays use about 50 times as much memory as the text chunk itself.
CHUNK_SIZE = 1024**2
_MIN_ROW_SIZE = 512
_NUMBERS_PER_SLICE = 2**13
# Spark's default batches hold thousands of rows, too many when each row is a full document.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def text_or_empty(column: str) -> Sql:
    return f"coalesce(string({quoted(column)}), '')"


def utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.expr(f"binary({text_or_empty(column)})")


def with_small_batches(df: DataFrame) -> DataFrame:
    """Bind the DataFrame to a cloned session with small Parquet and Arrow batch sizes."""
    return bind_to_session(df, clone_session(df.sparkSession, _SMALL_BATCH_CONF))


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_size`` bytes or list items. No value is split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = np.maximum(length_fn(values).fill_null(0).to_numpy(), _MIN_ROW_SIZE)
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // chunk_size, prepend=-1)
    )
    for start, length in zip(starts, np.diff(starts, append=len(values)), strict=True):
        yield values.slice(start, length)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Yield each chunk of the binary ``text`` column with the matching record batch slice."""
    for batch in batches:
        offset = 0
        for chunk in iter_chunks(batch["text"]):
            yield chunk.to_pylist(), batch.slice(offset, len(chunk))
            offset += len(chunk)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if several downstream filters or columns use it.
    """
    tmp_col = "_" * (max(map(len, df.columns)) + 1)
    df = df.select("*", F.explode(F.array(struct_col)).alias(tmp_col))
    return (
        df.drop(*df.schema[tmp_col].dataType.names)
        .select("*", f"{tmp_col}.*")
        .drop(tmp_col)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def apply_chunked_udf(
    input_col: Column,
    schema: str,
    func: Callable[[pa.Array], Columns],
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``func`` to each chunk of ``input_col`` and return its output as a struct column.

    Only ``input_col`` is sent to Python, and no shuffle is required.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def chunked_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_size):
                yield _to_record_batch(func(chunk), arrow_schema).to_struct_array()

    return chunked_udf(input_col)


def with_udf_columns(
    df: DataFrame, input_col: Column, schema: str, func: Callable[[pa.Array], Columns]
) -> DataFrame:
    """Add the output columns of :func:`apply_chunked_udf`, replacing any with the same names."""
    return with_struct_fields(df, apply_chunked_udf(input_col, schema, func))


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's batches and return the yielded columns as a DataFrame."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(map_partition, spark_schema)


def sum_partition_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
    dtype: type = np.float64,
) -> np.ndarray:
    """Call ``accumulate`` on a zeroed array for each partition and collect the element-wise sum.

    Executors sum the arrays slice by slice, so the driver receives only one array regardless of
    the number of partitions.
    """
    num_slices = prod(shape) // _NUMBERS_PER_SLICE + 1

    def compress_slices(slices: dict[int, np.ndarray]) -> Iterator[Columns]:
        for index, values in slices.items():
            yield [index], [values.nbytes], [
                pa.compress(values.tobytes(), "zstd", asbytes=True)
            ]

    def decompress_and_sum(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
        slices: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            values = np.frombuffer(
                pa.decompress(row["data"], row["size"], "zstd"), dtype
            )
            slices[row["place"]] = slices.get(row["place"], 0) + values
        return slices

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_sum = np.zeros(shape, dtype)
        accumulate(partial_sum, batches)
        return compress_slices(
            dict(enumerate(np.array_split(partial_sum.ravel(), num_slices)))
        )

    schema = "place int, size bigint, data binary"
    partials_df = map_batches(df, schema, aggregate_partition).repartition("place")
    sums_df = map_batches(
        partials_df,
        schema,
        lambda batches: compress_slices(decompress_and_sum(batches)),
    )
    total = np.zeros(shape, dtype)
    slices = np.array_split(total.ravel(), num_slices)
    for index, values in decompress_and_sum(
        with_small_batches(sums_df).toArrow().to_batches()
    ).items():
        slices[index] += values
    return total
