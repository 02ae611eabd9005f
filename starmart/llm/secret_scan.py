"""Detect credentials in text by matching known patterns and testing long tokens for randomness.

The scan is a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import bind_once, prefix_scan, text_or_empty
from starmart.llm.randomness import (
    infer_encoding,
    randomness_p_value,
    benjamini_hochberg_threshold,
)


class SecretPattern(NamedTuple):
    """A regex whose match is a secret if capture `group` has at least `min_length` characters."""

    pattern: str
    min_length: int
    group: int = 0


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]+", min_length=18),
    "hex": SecretPattern("[0-9a-f]{16,}", min_length=16),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)


def scan_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Add `secrets`: structs of `start` and `end` in code points, `kind`, `encoding`, `p_value`.

    Each of `SECRET_PATTERNS` contributes its leftmost non-overlapping matches. In addition, every
    token of at least `min_length` symbols, other than single-case or capitalized words, is tested
    for randomness in its inferred encoding. Tokens found to be non-random are discarded, and the
    rest are reported with kind `random`. Multiple-testing correction is applied per document,
    weighted by token length, so that on average at most `false_discovery_rate` of the discarded
    tokens are actually random.

    Spans of different kinds may overlap. They are sorted by start, with ties broken by the order of
    `SECRET_KINDS`. Null or empty text yields an empty array. Each row is scanned independently,
    regardless of its other columns. An existing `secrets` column is replaced.
    """
    if min_length < 3:
        raise ValueError("The tests need tokens of at least three symbols")
    text = text_or_empty()
    findings = [
        _find_pattern_secrets(text, kind, rule)
        for kind, rule in SECRET_PATTERNS.items()
    ]
    findings.append(_find_random_tokens(text, min_length, false_discovery_rate))

    def sort_key(secret: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(SECRET_KINDS)), secret["kind"])
        return secret["start"].cast("long") * len(SECRET_KINDS) + kind_rank

    def compare(left: Column, right: Column) -> Column:
        return F.signum(sort_key(left) - sort_key(right)).cast("int")

    return docs.withColumn("secrets", F.array_sort(F.concat(*findings), compare))


def _find_pattern_secrets(text: Column, kind: str, rule: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        value = F.regexp_extract(match["token"], rule.pattern, rule.group)
        return F.length(value) >= rule.min_length

    matches = F.filter(_find_regex_matches(text, rule.pattern), meets_min_length)
    return F.transform(
        matches, lambda match: _secret_struct(match, kind, F.lit(None), F.lit(None))
    )


def _find_random_tokens(text: Column, min_length: int, fdr: float) -> Column:
    def score_candidate(match: Column) -> Column:
        def score_with_encoding(encoding: Column) -> Column:
            p_value = randomness_p_value(match["token"], encoding)
            return F.when(
                encoding.isNotNull(),
                _secret_struct(match, RANDOM_KIND, encoding, p_value),
            )

        is_word = match["token"].rlike("^([A-Z]?[a-z_-]*+|[A-Z_-]*+)$")
        return F.when(
            ~is_word, bind_once(infer_encoding(match["token"]), score_with_encoding)
        )

    def drop_non_random(tokens: Column) -> Column:
        def token_length(token: Column) -> Column:
            return token["end"] - token["start"]

        def filter_above(threshold: Column) -> Column:
            return F.filter(
                tokens, lambda token: token["p_value"] / token_length(token) > threshold
            )

        return bind_once(
            benjamini_hochberg_threshold(
                tokens["p_value"], F.transform(tokens, token_length), fdr
            ),
            filter_above,
        )

    char_class = "[A-Za-z0-9+/_-]"
    candidates = _find_regex_matches(
        text, f"(?<!{char_class}){char_class}{{{min_length},}}"
    )
    return bind_once(
        F.array_compact(F.transform(candidates, score_candidate)), drop_non_random
    )


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the matches as structs of `token` and its exclusive `end` offset in the text."""

    def add_end_offsets(tokens: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(tokens))
        offset_deltas = F.zip_with(
            gaps, tokens, lambda gap, token: F.length(gap) + F.length(token)
        )
        ends = bind_once(
            offset_deltas, lambda deltas: prefix_scan(deltas, lambda acc, x: acc + x)
        )
        matches = F.zip_with(
            tokens,
            ends,
            lambda token, end: F.struct(token.alias("token"), end.alias("end")),
        )
        return F.when(F.size(tokens) > 0, matches).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _secret_struct(
    match: Column, kind: str, encoding: Column, p_value: Column
) -> Column:
    return F.struct(
        (match["end"] - F.length(match["token"])).alias("start"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        encoding.cast("string").alias("encoding"),
        p_value.cast("double").alias("p_value"),
    )
