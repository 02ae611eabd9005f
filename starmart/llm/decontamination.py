"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.documents import join_document_results
from starmart.llm.expressions import bind_once, merge_spans, span, text_or_empty
from starmart.llm.positional_index import find_phrases, build_postings, words
from starmart.operators.joins import lookup_join
from starmart.runtime.scratch import materialize, release


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 1
) -> DataFrame:
    """Find all occurrences in `docs` of sliding windows over benchmark items (`item_id`, `text`).

    A window is `window` consecutive words. Shorter items yield one window, and items without words
    yield none. The output is that of `find_phrases`, with `item_id` replacing `phrase_id`. Exact
    matches have `distance` 0; near matches, with words shifted by up to `slop` positions, have a
    positive distance. Windows are deduplicated across items before searching.
    """
    if window < 1 or slop < 0:
        raise ValueError("A window has at least one word, and the slop is not negative")
    windows = _benchmark_windows(benchmark, window)
    phrases = materialize(
        windows.select("phrase")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    phrase_items = materialize(
        lookup_join(windows, {"phrase": phrases}).drop("phrase").distinct()
    )
    phrase_words = phrases.select("phrase_id", F.split("phrase", " ").alias("words"))
    index = materialize(
        build_postings(docs, phrase_words.select(F.explode("words").alias("word")))
    )
    matches = materialize(find_phrases(docs, index, phrase_words, slop))
    release(index, phrases)
    return lookup_join(matches, {"phrase_id": phrase_items}, "inner").drop("phrase_id")


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 1
) -> DataFrame:
    """Annotate each document with the results of `find_benchmark_matches`.

    - `hit_spans`: merged spans of the word positions covered by exact matches;
    - `items`: sorted ids of the items with an exact match;
    - `near_items`: sorted ids of the items with only near matches;
    - `contaminated`: whether there is any exact match.

    Null text is treated as empty in both inputs, and an empty benchmark flags nothing. Items with a
    null id count as contamination but are not listed; duplicate ids are listed once. Duplicate
    documents get the same annotations. Existing columns with these four names are overwritten.
    """
    is_exact = F.col("distance") == 0
    hit_span = F.when(is_exact, span(F.col("start"), F.col("end")))
    exact_items = F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id"))))
    per_document = find_benchmark_matches(docs, benchmark, window, slop).groupBy("key")
    match_summary = per_document.agg(
        merge_spans(F.collect_set(hit_span)).alias("hit_spans"),
        exact_items.alias("items"),
        F.sort_array(F.array_except(F.collect_set("item_id"), exact_items)).alias(
            "near_items"
        ),
    )
    array_cols = {
        name: F.coalesce(name, F.array())
        for name in ("hit_spans", "items", "near_items")
    }
    annotated = join_document_results(docs, match_summary).withColumns(array_cols)
    return annotated.withColumn("contaminated", F.size("hit_spans") > 0)


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per window, with its `item_id` and its space-joined words as `phrase`."""

    def build_windows(item_words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(item_words) - window + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda pos: F.array_join(F.slice(item_words, pos, window), " ")
        )

    phrase = F.explode(bind_once(words(text_or_empty()), build_windows)).alias("phrase")
    return benchmark.select("item_id", phrase).filter(F.col("phrase") != "")
