"""Document fingerprints by consistent weighted sampling, with built-in functions only.

A text is a bag of lower-cased words, each weighted by how often it occurs. Two texts agree in a
sample of their signatures with a chance equal to their generalised Jaccard similarity: the sum of
the smaller weights over the sum of the larger ones. See Ioffe, "Improved Consistent Sampling,
Weighted Minhash and L1 Sketching" (ICDM 2010).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.names import quoted
from starmart.llm.expressions import value_counts, text_or_empty


def weighted_signatures(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64, seed: int = 0
) -> DataFrame:
    """The `keys` and the `signature`, an array of `samples` integers, of each row.

    The standard error of a likeness is at most `0.5 / sqrt(samples)`. Texts without words, null
    among them, share one signature that agrees with no other. Keys may be null or repeated, and
    repeated rows stay repeated. No other column is read. Words are counted within their row and
    reduced to a signature within their task, so only signatures are shuffled.
    """
    carried = [f"key_{no}" for no in range(len(keys))]
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"\S+"), 0)
    terms = docs.select(
        *(
            F.col(quoted(key)).alias(name)
            for key, name in zip(keys, carried, strict=True)
        ),
        F.xxhash64("text").alias("content"),
        value_counts(
            F.transform(words, lambda word: F.xxhash64(F.lit(seed), word))
        ).alias("terms"),
    ).select(*carried, "content", F.posexplode_outer("terms").alias("term_no", "term"))
    weighted = terms.select(
        *carried,
        "content",
        (F.coalesce("term_no", F.lit(0)) == 0).alias("is_first"),
        F.coalesce("term.value", F.lit(0)).alias("term"),
        F.coalesce("term.count", F.lit(1)).cast("double").alias("weight"),
    )
    # The least value belongs to one term at one level of weight, so it can stand for that pair.
    least = [
        F.hash(F.min(_weighted_minhash_value(no).cast("float")))
        for no in range(samples)
    ]
    signatures = weighted.groupBy(*carried, "content").agg(
        F.array(*least).alias("signature"),
        F.count_if("is_first").cast("int").alias("copies"),
    )
    repeated = signatures.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(True), "copies"))
    )
    return repeated.select(*carried, "signature").toDF(*keys, "signature")


def estimate_jaccard_similarity(signature: Column, other: Column) -> Column:
    """The share of samples that agree, which estimates the generalised Jaccard similarity."""
    return F.size(F.filter(signature, lambda sample, i: sample == other[i])) / F.size(
        signature
    )


def signature_to_hex(signature: Column) -> Column:
    """Eight lower-case hexadecimal digits for each sample."""

    def digits(sample: Column) -> Column:
        return F.lpad(F.hex(sample.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")

    return F.lower(F.array_join(F.transform(signature, digits), ""))


def _weighted_minhash_value(sample: int) -> Column:
    """What a term bids for one sample; the smallest bid of the text wins.

    With `r` and `c` from Gamma(2, 1) and a uniform `b`, all fixed by the term and the sample, the
    level is `t = floor(ln(weight) / r + b)` and the bid `c / exp(r * (t - b + 1))`. Taking
    `r = -ln(u * v)` and `b = -ln(u) / r` for uniform `u` and `v` gives that distribution, and
    turns the bid into `c * v * (u * v) ** t`. At level 0, where most words are, it needs only the
    logarithm in `c`.
    """
    u, v, x, y = (
        f"((shiftrightunsigned(xxhash64({4 * sample + no}, term), 12) + 0.5D) * {2.0**-52}D)"
        for no in range(4)
    )
    level = f"floor(ln({u} / weight) / ln({u} * {v}))"
    return F.expr(
        f"-ln({x} * {y}) * {v} * IF(weight * {v} < 1, 1D, pow({u} * {v}, {level}))"
    )
