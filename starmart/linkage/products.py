"""Fuzzy-match products between two catalogues by name."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import plain_words
from starmart.operators.columns import drop_nulls
from starmart.operators.joins import lookup_join, shuffle_hash_lookup
from starmart.runtime.scratch import materialize
from starmart.runtime.threads import run_concurrently

# (allowed name difference, attribute that must also match), in descending order of confidence.
MATCH_RULES = (
    ("same_name", "price"),
    ("typo", "price"),
    ("extra_word", "price"),
    ("missing_word", "price"),
    ("same_name", "category"),
    ("same_name", "nothing"),
    ("missing_letter", "category"),
    ("extra_letter", "category"),
    ("extra_word", "category"),
    ("missing_word", "category"),
)
MIN_SIMILARITY = 0.75

_PROFILE_COLUMNS = ("name", "price", "category")


def match_products(
    products: DataFrame, catalog: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the best match in `catalog` for each product, omitting unmatched products.

    Both inputs need `product_id`, `product_name`, `list_price` and `category_name`. Names are
    compared ignoring case, accents and punctuation. `similarity` is the fraction of characters in
    both names that remain after removing the differing letter or word. Candidates with at least
    `min_similarity` are ranked by `MATCH_RULES` order, then highest similarity, then lowest id.

    Blocking avoids pairwise comparisons. Each rule generates a few variants of a name, such as
    single-character deletions, and two products share a blocking key exactly when they satisfy the
    rule. Only the best candidate per key is kept, so frequent names cost no more than rare ones.
    """
    query_profiles, catalog_profiles = run_concurrently(
        products.sparkSession,
        [
            partial(_build_match_profiles, products),
            partial(_build_match_profiles, catalog),
        ],
    )
    candidates = catalog_profiles.groupBy(*_PROFILE_COLUMNS).agg(
        F.min("product_id").alias("matched_id")
    )
    shortest = F.min(F.struct(F.length("name").alias("length"), "matched_id")).alias(
        "offer"
    )
    blocking_index = (
        _build_blocking_keys(candidates, seeking=False)
        .groupBy("signature", "spelling")
        .agg(shortest)
    )
    candidate_pairs = shuffle_hash_lookup(
        _build_blocking_keys(
            query_profiles.select(*_PROFILE_COLUMNS, "profile").distinct(), seeking=True
        ),
        blocking_index.withColumnRenamed("spelling", "offered"),
        "signature",
        "inner",
    ).filter(F.col("spelling") == F.col("offered"))
    similarity = 2 * F.col("kept") / (F.length("name") + F.col("offer.length"))
    sort_key = F.struct("rule", (-similarity).alias("gap"), "offer.matched_id")
    best_matches = materialize(
        candidate_pairs.filter(similarity >= min_similarity)
        .groupBy("profile")
        .agg(F.min(sort_key).alias("best"))
        .select("profile", "best.*")
    )
    names = catalog.select("product_id", "product_name").toDF(
        "matched_id", "matched_name"
    )
    matches = lookup_join(
        query_profiles,
        {"profile": lookup_join(best_matches, {"matched_id": names})},
        "inner",
    )
    return matches.select(
        "product_id",
        "product_name",
        "matched_id",
        "matched_name",
        F.lit([match_type for match_type, _ in MATCH_RULES])[F.col("rule")].alias(
            "name_match"
        ),
        F.lit([attribute for _, attribute in MATCH_RULES])[F.col("rule")].alias(
            "confirmed_by"
        ),
        (-F.col("gap")).alias("similarity"),
    )


def _build_match_profiles(products: DataFrame) -> DataFrame:
    """Normalise the match attributes. Products with the same profile are matched only once."""
    profiles = products.select(
        "product_id",
        "product_name",
        plain_words(F.col("product_name")).alias("name"),
        F.col("list_price").cast("double").cast("string").alias("price"),
        plain_words(F.col("category_name")).alias("category"),
    )
    valid_profiles = drop_nulls(materialize(profiles), ["name"])
    return valid_profiles.withColumn(
        "profile", F.array_join(F.array(*_PROFILE_COLUMNS), "|", "")
    )


def _build_blocking_keys(profiles: DataFrame, seeking: bool) -> DataFrame:
    """Explode each profile into one row per rule and name variant.

    `spelling` is the variant's hash and `kept` is its length. The blocking key, `signature`, also
    hashes the rule and the attribute that must match. `seeking` is true for the query side and
    false for the catalogue side.
    """
    name = F.col("name")
    with_variants = profiles.withColumn("words", F.split(name, " ")).withColumns(
        {
            "whole": F.array(_hash_spelling(name)),
            "less_a_letter": _char_deletion_variants(name),
            "less_a_word": _word_deletion_variants(F.col("words")),
            "nothing": F.lit(""),
        }
    )
    exact, char_deletions, word_deletions = map(
        F.col, ("whole", "less_a_letter", "less_a_word")
    )
    variants = {
        "same_name": exact,
        "typo": F.concat(exact, char_deletions),
        "extra_letter": char_deletions if seeking else exact,
        "missing_letter": exact if seeking else char_deletions,
        "extra_word": word_deletions if seeking else exact,
        "missing_word": exact if seeking else word_deletions,
    }
    rules = [
        F.struct(
            F.lit(priority).alias("rule"),
            F.col(attribute).alias("evidence"),
            variants[match_type].alias("spellings"),
        )
        for priority, (match_type, attribute) in enumerate(MATCH_RULES)
    ]
    by_rule = with_variants.select(*profiles.columns, F.inline(F.array(*rules)))
    exploded = drop_nulls(by_rule, ["evidence"]).select("*", F.inline("spellings"))
    return exploded.withColumn(
        "signature", F.xxhash64("rule", "evidence", "kept", "spelling")
    )


def _hash_spelling(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("spelling"), F.length(text).alias("kept"))


def _char_deletion_variants(name: Column) -> Column:
    """Hash each single-character deletion of a name. Digits are kept as they distinguish sizes."""
    positions = F.filter(
        F.sequence(F.lit(1), F.length(name)),
        lambda pos: ~F.substring(name, pos, 1).between("0", "9"),
    )
    variants = F.transform(positions, lambda pos: F.overlay(name, F.lit(""), pos, 1))
    return F.transform(variants, _hash_spelling)


def _word_deletion_variants(words: Column) -> Column:
    """Hash each single-word deletion of a name. Words containing a digit are kept."""

    def drop_word(pos: Column) -> Column:
        return F.array_join(F.filter(words, lambda _, index: index != pos), " ")

    positions = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1), lambda pos: ~words[pos].rlike("[0-9]")
    )
    return F.transform(F.transform(positions, drop_word), _hash_spelling)


def with_matched_names(sales: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace product names in `sales` with their matched names so rankings group them together."""
    joined = lookup_join(
        sales, {"product_id": matches.select("product_id", "matched_name")}
    )
    canonical_name = F.coalesce("matched_name", "product_name")
    return joined.withColumn("product_name", canonical_name).drop("matched_name")
