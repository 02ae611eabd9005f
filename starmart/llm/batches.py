"""Run NumPy code on texts inside Spark tasks, in size-limited chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starmart.llm.expressions import text_bytes
from starmart.runtime.shipping import ship_package

# Intermediate arrays use tens of times as much memory as the chunk itself.
CHUNK_BYTES = 1 << 20


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices whose total size is at most `limit`. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right"))
        yield slice(start, max(stop, start + 1))
        start = max(stop, start + 1)


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return byte lengths plus a fixed overhead, so empty texts count towards the chunk limit."""
    return pc.binary_length(texts).to_numpy() + np.int64(8)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - offsets, counts) + np.arange(counts.sum())


def segmented_sum(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of rows with lengths `counts`. Empty segments sum to 0."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    sums[counts > 0] = np.add.reduceat(values, (np.cumsum(counts) - counts)[counts > 0])
    return sums


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists with lengths `counts`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to the UTF-8 bytes of `text`, treating null as empty.

    `func` is called on chunks of texts of similar length.
    """
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_chunks(texts: pa.Array) -> pa.Array:
        sizes = text_sizes(texts)
        order = np.argsort(sizes, kind="stable")
        results = [
            func(texts.take(order[chunk]).to_pylist())
            for chunk in chunk_slices(sizes[order])
        ]
        typed = pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        )
        return typed.combine_chunks().take(np.argsort(order))

    return F.arrow_udf(process_chunks, result_type)(text_bytes())


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[list]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch. It must yield lists of columns matching `schema`."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_text_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[list]], schema: str
) -> DataFrame:
    """Run `map_batches` in chunks of about `CHUNK_BYTES` of `text`, which must be non-null."""

    def process_chunks(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in chunk_slices(text_sizes(batch["text"])):
            yield from func(batch[chunk])

    return map_batches(df, process_chunks, schema)
