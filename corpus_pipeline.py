"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input
columns, regardless of their names. Empty input produces empty output, null text is treated as an
empty string, and null ids, languages and sources are treated as regular values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import queries, toxicity
from starmart.llm.decontamination import mark_contamination
from starmart.llm.documents import repartition_if_small, filter_preserving_columns
from starmart.llm.mixing import mix_sources, repetition_rates
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.sharding import assign_hilbert_shards, write_shards
from starmart.runtime.scratch import materialize, release
from starmart.runtime.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on all labels and per-language thresholds.

    Nothing is dropped if there are no toxic examples. Duplicate rows are kept or dropped together.
    """
    labels = queries.read_labels(spark, sf_dir)
    model = toxicity.fit_toxicity_model(docs, labels)

    def filter_non_toxic(df: DataFrame) -> DataFrame:
        classified_df = toxicity.apply_toxicity_thresholds(
            toxicity.score_toxicity(df, model), labels
        )
        return classified_df.filter(~F.col("rejected"))

    return filter_preserving_columns(docs, filter_non_toxic)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each cluster.

    Documents match if the SimHash fingerprints of their four-word shingles are within a Hamming
    distance of four. Texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or the entire item if shorter."""
    benchmark_df = queries.read_benchmark(spark, sf_dir)
    return filter_preserving_columns(
        docs, lambda df: mark_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    A row may be sampled zero, one or multiple times.
    """
    return filter_preserving_columns(
        docs, lambda df: mix_sources(df, repetition_rates(df))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a new `curve_index`, `shard` and `slot` to every row, including duplicates."""
    return assign_hilbert_shards(docs, queries.SHARD_DIMENSIONS, queries.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = queries.read_documents(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release(*materialized_dfs)
        docs = repartition_if_small(result)
        materialized_dfs = [result]
    return result


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into training shards."
    )
    parser.add_argument("tables_dir", help="folder with the Parquet tables")
    parser.add_argument("out_dir", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables_dir), args.out_dir)


if __name__ == "__main__":
    main()
