"""Build document keys, join results back to documents and preserve their extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.names import quoted
from starmart.operators.columns import unique_column_name
from starmart.operators.joins import shuffle_hash_lookup
from starmart.runtime.sizes import input_sizes

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Below this many bytes per core, a table may have fewer Parquet row groups than there are cores.
_SMALL_PARTITION_BYTES = 16 << 20


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition `docs` across all cores if it is read from only a few small files."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if (
        sum(input_sizes(docs)) < cores * _SMALL_PARTITION_BYTES
        and 2 * len(docs.inputFiles()) < cores
    ):
        return docs.repartition(cores)
    return docs


def filter_preserving_columns(
    docs: DataFrame, filter_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_func` and return its rows with exactly the columns of `docs`.

    Columns outside `DOCUMENT_COLUMNS` are temporarily renamed so results cannot overwrite them.
    """
    temp_names = [
        name if name in DOCUMENT_COLUMNS else f"_extra_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return filter_func(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def document_key() -> Column:
    """Build a non-null join key from `doc_id` and a hash of `text`. Duplicate rows share a key."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results` to `docs`. `results` must be unique on `key`, which holds the `document_key`.

    Heavily duplicated documents are spread across tasks to mitigate skew.
    """
    join_key = unique_column_name("_key", docs, results)
    result_cols = [name for name in results.columns if name != "key"]
    base_docs = docs.drop(*result_cols)
    keyed_docs = base_docs.withColumn(join_key, document_key())
    joined = shuffle_hash_lookup(
        keyed_docs, results.withColumnRenamed("key", join_key), join_key, how
    )
    return joined.select(*map(quoted, base_docs.columns), *result_cols)
