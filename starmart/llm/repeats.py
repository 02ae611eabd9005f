"""Remove every substring of a given length that occurs more than once in a corpus.

Ranking suffixes takes several shuffles, so the text is prefiltered first: a repeated window must
lie in a *candidate region*, where the segment at every anchor occurs more than once. Regions are
deduplicated and then ranked by `prefix_doubling`, which finds exactly which bytes are repeated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm.anchors import (
    GRAM_BYTES,
    find_run_boundaries,
    find_anchors,
    anchor_segment_length,
)
from starmart.llm.batches import CHUNK_BYTES, map_batches, map_text_chunks
from starmart.llm.documents import join_document_results, document_key
from starmart.llm.expressions import bind_once, merge_spans, span, text_bytes
from starmart.llm.margins import GROUP_LIMIT
from starmart.llm.prefix_doubling import find_repeated_windows
from starmart.operators.joins import lookup_join, shuffle_hash_lookup
from starmart.runtime.scratch import materialize, release
from starmart.runtime.session import job_settings

MIN_LENGTH = 2 * GRAM_BYTES
# Every step is materialized, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark sizes these buffers for short rows. With full texts, each uses tens of megabytes per task.
_SMALL_BUFFER_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES // 2),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "parquet.block.size": str(8 << 20),
}


def remove_repeats(
    docs: DataFrame, length: int = 400, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Add `repeats`, the maximal repeated spans of UTF-8 bytes, and `kept`, the remaining bytes.

    A byte is repeated if it is covered by a substring of `length` bytes that also occurs elsewhere,
    in the same document or another. Matches may overlap but never cross documents. All occurrences
    are removed, so a duplicate row loses all its text. `kept` is binary because a span may split a
    multibyte character. Null, empty and short texts have no repeats. Existing output columns are
    replaced. `group_limit` bounds per-task memory and does not affect the result.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"A repeat has at least {MIN_LENGTH} bytes")
    with job_settings(
        docs.sparkSession, _SHUFFLE_CLEANUP_SETTINGS | _SMALL_BUFFER_SETTINGS
    ):
        repeats = _find_document_repeats(docs, length, group_limit)
    annotated = join_document_results(docs, repeats.toDF("key", "repeats"))
    annotated = annotated.withColumn("repeats", F.coalesce("repeats", F.array()))
    return annotated.withColumn(
        "kept",
        bind_once(text_bytes(), lambda data: _remove_spans(data, F.col("repeats"))),
    )


def _find_document_repeats(docs: DataFrame, length: int, group_limit: int) -> DataFrame:
    """Materialize the repeated `spans` per document `key`, omitting documents with no repeats."""
    regions = _find_candidate_regions(docs, length)
    region_counts = regions.groupBy("digest", "text").count()
    unique_regions = materialize(
        region_counts.withColumn("text_id", F.monotonically_increasing_id())
    )
    windows = find_repeated_windows(
        unique_regions.select("text_id", "text"), length, group_limit
    )
    duplicate_spans = unique_regions.filter("count > 1").select(
        "text_id", F.lit(0), F.length("text")
    )
    spans_by_region = _merged(windows.union(duplicate_spans), "text_id", length)
    spans_by_digest = materialize(
        unique_regions.join(spans_by_region, "text_id").select("digest", "spans")
    )
    matched_regions = lookup_join(
        regions.drop("text"), {"digest": spans_by_digest}, "inner"
    )
    document_spans = matched_regions.select(
        "key", "offset", F.inline("spans")
    ).selectExpr("key", "start + offset AS start", "end + offset AS end")
    repeats = materialize(_merged(document_spans, "key", length))
    release(regions, unique_regions, windows, spans_by_digest)
    return repeats


def _find_candidate_regions(docs: DataFrame, length: int) -> DataFrame:
    """Materialize each row's candidate regions as document `key`, `offset`, `text` and `digest`.

    Segments are compared by hash, but a collision can only add a false-positive candidate.
    """
    spacing = (length - GRAM_BYTES) // 3
    texts = docs.filter(F.octet_length("text") >= length).select(
        document_key().alias("key"),
        F.xxhash64("text").alias("doc"),
        text_bytes().alias("text"),
    )
    hash_segments = partial(_hash_anchor_segments, spacing=spacing)
    segments = map_text_chunks(
        texts.drop("key"), hash_segments, "piece long, doc long, start int, end int"
    )
    # Salt with the partition ID so that range partitioning can split a very frequent segment hash.
    partitioned = segments.withColumn(
        "task", F.spark_partition_id()
    ).repartitionByRange("piece", "task")
    candidate_segments = map_batches(
        partitioned.sortWithinPartitions("piece"),
        _filter_duplicate_candidates,
        "doc long, start int, end int",
    )
    long_spans = F.filter("spans", lambda s: s["end"] - s["start"] >= length)
    merged = _merged(
        candidate_segments, "doc", anchor_segment_length(spacing)
    ).withColumn("spans", long_spans)
    candidates = materialize(merged)

    matched = shuffle_hash_lookup(
        texts, candidates.filter(F.size("spans") > 0), "doc", "inner"
    )
    substrings = matched.select("key", "text", F.inline("spans")).selectExpr(
        "key", "start AS offset", "substring(text, start + 1, end - start) AS text"
    )
    regions = materialize(
        substrings.filter(F.length("text") >= length).withColumn(
            "digest", F.sha2("text", 256)
        )
    )
    release(candidates)
    return regions


def _hash_anchor_segments(chunk: pa.RecordBatch, spacing: int) -> Iterator[list]:
    """Yield each anchor's segment hash and the span that contains no other complete segment."""
    segment_length = anchor_segment_length(spacing)
    data, anchors, text_indices, text_starts, text_ends, span_starts = find_anchors(
        chunk["text"].to_pylist(), spacing
    )
    hashes = np.array(
        [xxh3_64_intdigest(data[i : i + segment_length]) for i in anchors.tolist()],
        np.uint64,
    )
    boundaries = find_run_boundaries(np.diff(hashes) == 0, text_indices)
    span_ends = np.minimum(
        np.append(anchors[boundaries], len(data))[1:] + segment_length - 1,
        text_ends[boundaries],
    )
    spans = np.stack([span_starts[boundaries], span_ends]) - text_starts[boundaries]
    yield [
        hashes[boundaries].view(np.int64),
        chunk["doc"].take(text_indices[boundaries]),
        *spans,
    ]


def _filter_duplicate_candidates(batch: pa.RecordBatch) -> Iterator[list]:
    """Keep rows with a duplicate `piece` hash. The batch must be sorted by `piece`.

    The first and last rows are always kept, since they may match a row in an adjacent batch.
    """
    ties = np.concatenate([[True], np.diff(batch["piece"].to_numpy()) == 0, [True]])
    yield batch.filter(ties[:-1] | ties[1:]).select(["doc", "start", "end"]).columns


def _merged(spans: DataFrame, key: str, min_span_length: int) -> DataFrame:
    """Merge the rows of each `key` into maximal `spans`, pre-aggregating by start offset bucket.

    Regardless of its row count, a key collects at most one span per `min_span_length` bytes.
    """
    bucket = F.floor(F.col("start") / min_span_length)
    bucket_spans = spans.groupBy(key, bucket).agg(
        span(F.min("start"), F.max("end")).alias("span")
    )
    return bucket_spans.groupBy(key).agg(
        merge_spans(F.collect_list("span")).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of `data` outside `spans`, which must be sorted."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")
