"""Draw a bounded sample of labelled rows, and fit a small model to it on an executor."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.expressions import uniform
from starmart.runtime.shipping import ship_package

Model = TypeVar("Model")


def balanced_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` distinct rows, split equally across the non-null values of `label`.

    Takes the rows with the smallest hashes per label, so the sample depends only on row content.
    Rows that are very unlikely to be selected are filtered out before the sort.
    """
    labelled_df = df.filter(F.isnotnull("label"))
    row_hash = uniform(*df.columns)
    counts = dict(
        labelled_df.groupBy("label")
        .agg(F.approx_count_distinct(row_hash))
        .take(size + 1)
    )
    if len(counts) > size:
        raise ValueError(f"A sample of {size} rows cannot hold every label")
    if not counts:
        return df.limit(0)
    rows_per_label = size // len(counts)
    fractions = [(3 * rows_per_label + 30) / count for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("label")]
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(row_hash))
    ranked_df = (
        labelled_df.filter(row_hash < fraction)
        .distinct()
        .withColumn("_place", row_number)
    )
    return ranked_df.filter(F.col("_place") <= rows_per_label).drop("_place")


def fit_in_one_task(
    sample_df: DataFrame, fit: Callable[[list[bytes], list], Model]
) -> Model:
    """Call `fit` in a single task on a bounded sample's sorted `text` bytes and their labels.

    Only the model is collected, so the driver never holds the training arrays.
    """
    ship_package(sample_df.sparkSession)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (row["text"], row["label"])
            for batch in batches
            for row in batch.to_pylist()
        )
        model = fit([text for text, _ in rows], [label for _, label in rows])
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    training_df = sample_df.select(F.col("text").cast("binary"), "label").repartition(1)
    result = training_df.mapInArrow(fit_partition, "model binary").collect()
    return pickle.loads(result[0].model) if result else fit([], [])
