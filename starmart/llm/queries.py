"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables.

The tables are `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels` (`doc_id`,
`toxic`) and `benchmark` (`item_id`, `text`). Each job applies one operator to all documents. When
the operator returns text, spans or lists, the job reports their counts and digests so that runs
are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import toxicity
from starmart.llm.context_trees import compute_code_lengths
from starmart.llm.decontamination import mark_contamination
from starmart.llm.documents import repartition_if_small
from starmart.llm.expressions import covered_length, text_or_empty
from starmart.llm.language import fit_language_tagger, identify_languages
from starmart.llm.mixing import mix_sources, repetition_rates
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.positional_index import word_count
from starmart.llm.repeats import remove_repeats
from starmart.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, scan_secrets
from starmart.llm.sharding import assign_hilbert_shards
from starmart.llm.unigram import unigram_scores
from starmart.operators.joins import shuffle_hash_lookup
from starmart.runtime.scratch import materialize

SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
# Storage size of a record, excluding its text.
RECORD_OVERHEAD_BYTES = 8


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/benchmark.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`. False for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language and count language switches, training on an 80% split."""
    docs = read_documents(spark, tables_dir)
    is_held_out = in_fold(0, 5)
    return identify_languages(
        docs, fit_language_tagger(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.greatest(F.size("lang_spans") - 1, F.lit(0)).alias("n_switches"),
    )


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents by SimHash of four-word shingles, linking at Hamming distance <= 4."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.select("doc_id", fingerprint, "component_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on 75% of the labels.

    `predicted` uses the default threshold, and `rejected` uses the per-language threshold.
    """
    docs = read_documents(spark, tables_dir)
    is_held_out = in_fold(2, 4)
    train_labels = read_labels(spark, tables_dir).filter(~is_held_out)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, train_labels)
    )
    return toxicity.apply_toxicity_thresholds(
        scored.select("doc_id", "lang", "score"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def lm_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each text's log10 probability under context-tree weighting and a unigram baseline.

    Both models are trained on 80% of the documents.
    """
    docs = read_documents(spark, tables_dir)
    is_held_out = in_fold(1, 5)
    baseline_scores = materialize(unigram_scores(docs, ~is_held_out))
    ctw_scores = (
        compute_code_lengths(docs, ~is_held_out).drop("doc_id").dropDuplicates(["key"])
    )
    return shuffle_hash_lookup(baseline_scores, ctw_scores, "key").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes and report per-document counts and a digest of what remains."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        covered_length(F.col("repeats")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def hilbert_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a shard and slot on a Hilbert curve over language, source and length.

    Shards are balanced by row count (`rows`). Assignments depend on the whole corpus, so
    `grown_shard`, the document's shard if one more shard were added, is always null.
    """
    records = read_documents(spark, tables_dir).select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_hilbert_shards(records, SHARD_DIMENSIONS, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, a digest of pattern matches and all `spans`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def serialize_spans(secrets: Column) -> Column:
        entries = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return scan_secrets(read_documents(spark, tables_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(serialize_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
    )


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    annotated = mark_contamination(
        read_documents(spark, tables_dir), read_benchmark(spark, tables_dir)
    )
    item_list = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return annotated.select(
        "doc_id",
        word_count(text_or_empty()).alias("n_words"),
        covered_length(F.col("hit_spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_documents(spark, tables_dir)
    return mix_sources(docs, repetition_rates(docs))
