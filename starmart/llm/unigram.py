"""A smoothed word unigram model, used as the baseline for evaluating a language model."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.unit_tables import (
    BROADCAST_BYTES,
    UnitTokenizer,
    count_units,
    sum_unit_values,
)
from starmart.runtime.scratch import materialize

_END_TOKEN = b""


def unigram_scores(
    docs: DataFrame, is_training: Column, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return `doc_id`, `key`, `n_tokens`, `n_known`, `train_tokens` and `base_score` per row.

    Each text is split on ASCII whitespace, with A to Z lowercased and an end-of-text token added.
    Token counts come from the rows where `is_training` is true. `base_score` is the log10
    probability of the text under additive smoothing (alpha = 0.5) with one unknown-word token.
    """
    tokenizer = UnitTokenizer(_tokenize, "binary")
    counts = materialize(count_units(docs, tokenizer, is_training))
    total, vocab_size = counts.agg(
        F.zeroifnull(F.sum("count")), F.count_if(F.col("count") > 0)
    ).first()
    token_scores = counts.select(
        "unit",
        "frequency",
        (F.col("count") > 0).cast("double").alias("n_known"),
        F.log10((F.col("count") + 0.5) / (total + 0.5 * (vocab_size + 1))).alias(
            "base_score"
        ),
    )
    return sum_unit_values(docs, tokenizer, token_scores, broadcast_bytes).select(
        "doc_id",
        "key",
        F.col("n_units").alias("n_tokens"),
        F.col("n_known").cast("long"),
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
    )


def _tokenize(texts: list[bytes]) -> pa.ListArray:
    return pa.array(
        [[*text.lower().split(), _END_TOKEN] for text in texts], pa.list_(pa.binary())
    )
