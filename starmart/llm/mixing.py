"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

Sources are upsampled (repetition rate above 1) or downsampled (rate below 1) to reach their target
share of the mix. Each document's copy count is drawn from a Poisson distribution with that rate as
its mean. The draw is seeded by a hash of the document, so it needs no coordination between tasks
and is deterministic across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.names import quoted
from starmart.llm.expressions import (
    count_leading_matches,
    bind_once,
    prefix_scan,
    uniform,
    text_or_empty,
)
from starmart.operators.columns import literal_dataframe, unique_column_name
from starmart.operators.joins import lookup_join, repeat_rows
from starmart.runtime.scratch import materialize

# Beyond this many standard deviations from the mean, probabilities are below the hash's resolution.
_TAIL_STDDEVS = 10


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the `size`, `target_share` of the mix and required sampling `rate` per `source`.

    A document's size is its UTF-8 byte length plus one for the end-of-document marker. The mix is
    `epochs` times the size of the corpus. Target shares are `weights` normalised over the sources
    present in `docs`; a source without a weight gets rate 0. If `weights` is None, shares are
    proportional to `size ** (1 / temperature)`, which upsamples small sources at temperatures
    above 1. Null is treated as a regular source.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights not negative"
        )
    sources = docs.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("size")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [
            {"name": name, "weight": float(weight)} for name, weight in weights.items()
        ]
        weights_df = literal_dataframe(
            docs.sparkSession, weight_rows, "name string, weight double"
        )
        sources = sources.join(
            F.broadcast(weights_df), F.equal_null("source", "name"), "left"
        )
    sources = materialize(sources)
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.coalesce(F.col("weight") / (total_weight or 1.0), F.lit(0.0))
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the `repetition_rates` of their sources and shuffle the result.

    Adds `copy`, the zero-based index of each copy of a row, and `shuffle_key`, the hash used to
    sort the result. Existing columns with these names are overwritten. Rows with the same id and
    text get the same copy count and shuffle keys. Null ids and texts are hashed like any other
    value. Documents whose source has no rate are dropped, and empty input gives empty output.
    """
    source_col, min_count_col, cdf_col, count_col = (
        unique_column_name(name, docs)
        for name in ("_source", "_first", "_bounds", "_times")
    )
    max_rate = rates.agg(F.max("rate")).first()[0] or 0.0
    max_copies = math.ceil(max_rate + _TAIL_STDDEVS * (math.sqrt(max_rate) + 1)) + 1
    cdf_lookup = rates.filter(F.col("rate") > 0).select(
        _source_key().alias(source_col),
        _poisson_min_count(F.col("rate")).alias(min_count_col),
        _poisson_cdf(F.col("rate")).alias(cdf_col),
    )
    with_cdf = lookup_join(
        docs.withColumn(source_col, _source_key()),
        {source_col: materialize(cdf_lookup)},
        "inner",
    )
    draw = uniform(F.lit(seed), "doc_id", "text")
    count = F.col(min_count_col) + count_leading_matches(
        F.col(cdf_col), max_copies, lambda bound: bound < draw
    )
    with_counts = with_cdf.select(*map(quoted, docs.columns), count.alias(count_col))
    copies = repeat_rows(with_counts, count_col, max_copies, "copy").drop(count_col)
    shuffle_key = F.xxhash64(F.lit(seed), "copy", "doc_id", "text")
    # Break ties by partition ID so the sort can split heavily duplicated rows and avoid skew.
    with_shuffle_key = copies.withColumn("shuffle_key", shuffle_key)
    return with_shuffle_key.orderBy("shuffle_key", F.spark_partition_id())


def _source_key() -> Column:
    """Build a non-null join key from `source`."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _poisson_half_width(rate: Column) -> Column:
    return _TAIL_STDDEVS * (F.sqrt(rate) + 1)


def _poisson_min_count(rate: Column) -> Column:
    return F.greatest(F.floor(rate - _poisson_half_width(rate)), F.lit(0))


def _poisson_cdf(rate: Column) -> Column:
    """Compute the Poisson CDF for each count starting at `_poisson_min_count`.

    Each probability is `rate / count` times the previous one. Accumulating in log space and
    normalising at the end avoids `exp(-rate)`, which underflows to zero for rates above 745.
    """

    def cumsum(values: Column) -> Column:
        return bind_once(
            values, lambda terms: prefix_scan(terms, lambda acc, x: acc + x)
        )

    def normalise(masses: Column) -> Column:
        return F.transform(masses, lambda mass: mass / F.element_at(masses, -1))

    counts = F.sequence(
        _poisson_min_count(rate), F.ceil(rate + _poisson_half_width(rate))
    )
    log_ratios = F.transform(
        counts, lambda count, i: F.when(i > 0, F.log(rate / count)).otherwise(0.0)
    )
    return bind_once(
        cumsum(F.transform(cumsum(log_ratios), lambda log_mass: F.exp(log_mass))),
        normalise,
    )
