"""A distributed positional inverted index with phrase and proximity search.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
The implementation uses only DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.documents import document_key
from starmart.llm.expressions import ascii_lower, text_or_empty
from starmart.operators.joins import lookup_join, shuffle_hash_lookup
from starmart.runtime.scratch import materialize, release

# Java matches these two named character classes several times faster than a negated list of ranges.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# Number of posting lists to intersect per phrase, rarest words first. Few candidates remain after
# three, and verifying them against the text is cheaper than joining the long lists of common words.
INTERSECTED_LISTS = 3
# Number of hash buckets in the candidate document prefilter. Documents in buckets with no
# candidates are filtered out before the shuffle.
_FILTER_SLOTS = 1 << 22


def words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long")


def build_postings(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Return one posting per word occurrence, with its `term` hash, `doc` hash and `position`.

    Materialize the result to reuse it across searches. If `vocabulary` (a table with a `word`
    column) is given, only those words are indexed and only phrases made of them can be found.
    """
    tokenized = docs.select(
        _doc_hash().alias("doc"), words(text_or_empty()).alias("words")
    )
    exploded = tokenized.select(
        "doc", F.posexplode_outer("words").alias("position", "word")
    )
    postings = exploded.dropna().select(
        F.xxhash64("word").alias("term"), "doc", "position"
    )
    if vocabulary is None:
        return postings
    return _postings_for_terms(
        postings, vocabulary.select(F.xxhash64("word").alias("term"))
    )


def find_phrases(
    docs: DataFrame, index: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find every occurrence of `phrases` in `docs`.

    `index` is the materialized output of `build_postings` for `docs`. `phrases` is a materialized
    table with a unique `phrase_id` and a non-empty `words` array. Each match has the document's
    `doc_id` and `key`, the `phrase_id`, the word positions `start` and `end`, and a `distance`.
    With the phrase aligned on its rarest word, `distance` is the maximum displacement of any other
    word from its expected position: 0 for an exact match and at most `slop` for a proximity match.
    Matches from duplicate rows are deduplicated.

    Hashes are only used to generate candidates. Each is verified against the actual words.
    """
    rarest_terms = materialize(_rarest_terms(index, phrases))
    candidates = _find_candidate_positions(index, rarest_terms, slop)
    candidates_by_doc = materialize(
        candidates.groupBy("doc").agg(
            F.collect_set(F.struct("phrase_id", "start")).alias("places")
        )
    )
    release(rarest_terms)
    max_phrase_length = phrases.agg(F.max(F.size("words"))).first()[0] or 0
    hashed_docs = docs.select("doc_id", "text", _doc_hash().alias("doc"))
    buckets = candidates_by_doc.select(
        F.pmod("doc", _FILTER_SLOTS).alias("slot")
    ).distinct()
    candidate_docs = hashed_docs.join(
        F.broadcast(buckets), F.pmod("doc", _FILTER_SLOTS) == buckets.slot, "left_semi"
    )
    tokenized = shuffle_hash_lookup(
        candidate_docs, candidates_by_doc, "doc", "inner"
    ).select(
        "doc_id",
        document_key().alias("key"),
        "places",
        words(F.col("text")).alias("all_words"),
    )
    context_start = F.greatest(F.col("start") - slop, F.lit(0))
    contexts = tokenized.select(
        "doc_id", "key", "all_words", F.inline("places")
    ).select(
        "doc_id",
        "key",
        "phrase_id",
        "start",
        (F.col("start") - context_start).alias("lead"),
        F.slice(
            "all_words", context_start + 1, F.lit(max_phrase_length + 2 * slop)
        ).alias("context"),
    )
    with_phrases = lookup_join(
        contexts, {"phrase_id": phrases.select("phrase_id", "words")}, "inner"
    )
    matches = with_phrases.select(
        "doc_id",
        "key",
        "phrase_id",
        "start",
        (F.col("start") + F.size("words")).alias("end"),
        _max_word_displacement(slop).alias("distance"),
    )
    return matches.filter(F.col("distance") <= slop).distinct()


def _postings_for_terms(index: DataFrame, terms: DataFrame) -> DataFrame:
    return lookup_join(
        index, {"term": materialize(terms.select("term").distinct())}, "left_semi"
    )


def _doc_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _rarest_terms(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the `term`, `offset` and zero-based `rank` of each phrase's rarest words.

    Short phrases are padded by repeating their words. Phrases with an unindexed word are dropped.
    """
    frequencies = materialize(
        index.groupBy("term").agg(F.count("*").alias("frequency"))
    )
    phrase_words = phrases.select(
        "phrase_id", F.posexplode("words").alias("offset", "word")
    )
    with_frequencies = lookup_join(
        phrase_words.withColumn("term", F.xxhash64("word")), {"term": frequencies}
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("frequency", "offset", "term")))
    ranked = with_frequencies.groupBy("phrase_id").agg(sorted_terms.alias("terms"))
    terms = F.col("terms")
    rarest = F.array(
        *(terms[rank % F.size(terms)] for rank in range(INTERSECTED_LISTS))
    )
    selected_terms = ranked.filter(terms[0]["frequency"].isNotNull()).select(
        "phrase_id", F.posexplode(rarest).alias("rank", "chosen")
    )
    return selected_terms.select("phrase_id", "rank", "chosen.term", "chosen.offset")


def _find_candidate_positions(
    index: DataFrame, rarest_terms: DataFrame, slop: int
) -> DataFrame:
    """Intersect the rarest terms' postings to find candidates (`doc`, `phrase_id`, `start`)."""
    anchor_terms, *other_terms = (
        materialize(rarest_terms.filter(F.col("rank") == rank).drop("rank"))
        for rank in range(INTERSECTED_LISTS)
    )
    anchor_postings = lookup_join(
        _postings_for_terms(index, anchor_terms).distinct(),
        {"term": anchor_terms},
        "inner",
    )
    start = (F.col("position") - F.col("offset")).alias("start")
    candidates = anchor_postings.select("doc", "phrase_id", start)
    for terms in other_terms:
        expected_pos = F.col("start") + F.col("offset")
        probes = lookup_join(candidates, {"phrase_id": terms}, "inner")
        probes = probes.withColumn(
            "position", F.explode(F.sequence(expected_pos - slop, expected_pos + slop))
        )
        postings = _postings_for_terms(index, terms).distinct()
        matched = probes.join(postings.hint("merge"), ["term", "doc", "position"])
        candidates = matched.select("doc", "phrase_id", "start").distinct()
    return candidates


def _max_word_displacement(slop: int) -> Column:
    """Return the maximum displacement of any phrase word, or `slop + 1` if one is not found."""

    def compute_displacement(word: Column, offset: Column) -> Column:
        def matches_at(shift: int) -> Column:
            return F.get("context", F.col("lead") + offset + shift) == word

        distances = [
            F.when(matches_at(shift) | matches_at(-shift), shift)
            for shift in range(slop + 1)
        ]
        return F.coalesce(*distances, F.lit(slop + 1))

    return F.array_max(F.transform("words", compute_displacement))
