"""Count the units of a corpus, such as words or n-grams, and sum per-unit values over each text.

The unit lookup table grows with the corpus, so only its most frequent entries are broadcast, up to
a fixed byte limit. These resolve most occurrences during the scan. The remaining rare units, which
by construction have no hot keys, are resolved with a shuffle join.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import to_list_array, map_text_chunks, segmented_sum
from starmart.llm.documents import document_key
from starmart.llm.expressions import text_bytes
from starmart.operators.joins import shuffle_hash_lookup
from starmart.runtime.scratch import materialize

BROADCAST_BYTES = 24 << 20
# Memory overhead per broadcast table entry, excluding the unit itself.
_ENTRY_BYTES = 64


class UnitTokenizer(NamedTuple):
    """A tokenizer whose `split` returns each text's units; `data_type` is `long` or `binary`."""

    split: Callable[[list[bytes]], pa.ListArray]
    data_type: str

    def encoded(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct units, each occurrence's index into them, and the count per text."""
        unit_lists = self.split(texts.to_pylist())
        encoded = unit_lists.flatten().dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            unit_lists.value_lengths().to_numpy(),
        )


def count_units(
    docs: DataFrame, tokenizer: UnitTokenizer, is_training: Column
) -> DataFrame:
    """Count each `unit` in the training documents (`count`) and in all documents (`frequency`)."""

    def count_chunk(chunk: pa.RecordBatch) -> Iterator[list]:
        vocab, indices, lengths = tokenizer.encoded(chunk["text"])
        training_mask = np.repeat(
            chunk["trains"].to_numpy(zero_copy_only=False), lengths
        )
        training_counts = np.bincount(indices[training_mask], minlength=len(vocab))
        yield [vocab, training_counts, np.bincount(indices)]

    texts = docs.select(
        text_bytes().alias("text"), is_training.eqNullSafe(True).alias("trains")
    )
    partial_counts = map_text_chunks(
        texts, count_chunk, f"unit {tokenizer.data_type}, count long, frequency long"
    )
    return partial_counts.groupBy("unit").agg(
        *(F.sum(name).alias(name) for name in ("count", "frequency"))
    )


def sum_unit_values(
    docs: DataFrame,
    tokenizer: UnitTokenizer,
    lookup_df: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `key`, `n_units` and each lookup value summed over the units of each row.

    `lookup_df` must be materialized and have a row for every `unit` in the texts, with its
    `frequency` and value columns.
    """
    value_cols = [
        name for name in lookup_df.columns if name not in ("unit", "frequency")
    ]
    frequent = _most_frequent_entries(lookup_df, broadcast_bytes).toArrow()
    value_arrays = [np.append(frequent[name].to_numpy(), 0.0) for name in value_cols]
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent["unit"].to_numpy()), value_arrays)
    )

    def sum_chunk(chunk: pa.RecordBatch) -> Iterator[list]:
        unit_index, value_arrays = broadcast_lookup.value
        vocab, indices, lengths = tokenizer.encoded(chunk["text"])
        positions = unit_index.get_indexer(vocab.to_numpy(zero_copy_only=False))
        sums = [
            segmented_sum(values[positions][indices], lengths)
            for values in value_arrays
        ]
        missing = np.flatnonzero((positions < 0)[indices])
        missing_per_text = np.diff(
            np.searchsorted(missing, np.cumsum(lengths)), prepend=0
        )
        rare_units = to_list_array(vocab.take(indices[missing]), missing_per_text)
        yield [chunk["doc_id"], chunk["key"], lengths, rare_units, *sums]

    texts = docs.select(
        "doc_id", document_key().alias("key"), text_bytes().alias("text")
    )
    schema = (
        f"doc_id {texts.dtypes[0][1]}, key string, n_units long, rare array<{tokenizer.data_type}>, "
        + ", ".join(f"{name} double" for name in value_cols)
    )
    partial_sums = materialize(
        map_text_chunks(texts, sum_chunk, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_units = partial_sums.select("row", F.explode("rare").alias("unit"))
    rare_sums = shuffle_hash_lookup(
        rare_units, lookup_df.select("unit", *value_cols), "unit", "inner"
    ).groupBy("row")
    rare_sums = rare_sums.agg(
        F.struct(*(F.sum(name).alias(name) for name in value_cols)).alias("rest")
    )
    totals = [
        (F.col(name) + F.zeroifnull(f"rest.{name}")).alias(name) for name in value_cols
    ]
    joined_df = partial_sums.join(rare_sums.hint("merge"), "row", "left")
    return joined_df.select("doc_id", "key", "n_units", *totals)


def _most_frequent_entries(lookup_df: DataFrame, limit_bytes: int) -> DataFrame:
    """Return the entries in the highest frequency buckets that fit entirely in `limit_bytes`."""
    frequency_bucket = F.floor(4 * F.log2("frequency"))
    size_bytes = F.sum(F.octet_length(F.col("unit").cast("string")) + _ENTRY_BYTES)
    min_bucket, total_bytes = None, 0
    for bucket, bucket_bytes in sorted(
        lookup_df.groupBy(frequency_bucket).agg(size_bytes).collect(), reverse=True
    ):
        total_bytes += bucket_bytes
        min_bucket = bucket if total_bytes <= limit_bytes else min_bucket
    return lookup_df.where(frequency_bucket >= min_bucket)
