"""Score documents for toxicity with a text CNN and apply per-language rejection thresholds."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.names import quoted
from starmart.llm.batches import apply_text_udf
from starmart.llm.expressions import text_bytes
from starmart.llm.text_cnn import TextCnn, fit_text_cnn
from starmart.llm.training import balanced_sample, fit_in_one_task
from starmart.operators.joins import lookup_join
from starmart.runtime.scratch import materialize

DEFAULT_THRESHOLD = 0.3
# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100
# Regularization strength: the error cost added per unit of distance from the default threshold, so
# that a language with few labels stays near the default.
_CAUTION = 10


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4000,
    sample_bytes: int = 16 << 20,
) -> TextCnn:
    """Train a classifier on the full text of the documents in `labels` (`doc_id`, `toxic`).

    Samples up to `sample_size` documents, half from each class where available. If their total size
    exceeds `sample_bytes`, the longest texts are dropped. Null labels are ignored, and a document
    with multiple labels is toxic if any of them is. If either class has no examples, the model
    predicts the toxic label rate for every text, or a score near 0 if there are no labels.
    """
    doc_labels = materialize(
        _aggregate_labels(labels).join(docs.select("doc_id").distinct(), "doc_id")
    )
    num_toxic, num_labelled = doc_labels.agg(F.count_if("label"), F.count("*")).first()
    sampled_labels = F.broadcast(balanced_sample(doc_labels, sample_size))
    grouped_docs = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    texts = materialize(grouped_docs.agg(F.max(text_bytes()).alias("text")))

    max_length = total_bytes = 0
    for length, count in sorted(texts.groupBy(F.length("text")).count().collect()):
        total_bytes += length * count
        max_length = length if total_bytes <= sample_bytes else max_length
    fit = partial(fit_text_cnn, prevalence=(num_toxic + 0.1) / (num_labelled + 1))
    return fit_in_one_task(texts.filter(F.length("text") <= max_length), fit)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, without a shuffle.

    Null texts and texts without words get the model's baseline score. Duplicate rows are
    preserved, and an existing `score` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_probabilities(texts: list[bytes]) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(texts))

    return docs.withColumn(
        "score", apply_text_udf(docs.sparkSession, predict_probabilities, "double")
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find the minimum-cost `threshold` for each `lang` over all its labelled documents.

    A false positive costs `default` and a false negative `1 - default`, which makes `default` the
    optimal threshold for calibrated probabilities. Ties resolve to the lowest threshold.
    """
    scores = scored.select("doc_id", "lang", "score").filter(F.isnotnull("lang"))
    labelled = lookup_join(scores, {"doc_id": _aggregate_labels(labels)}, "inner")
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("level")
    histogram = labelled.groupBy("lang", score_bin, "label").count()
    candidates = histogram.withColumn(
        "step", F.explode(F.lit(list(range(1, _THRESHOLD_STEPS))))
    )
    is_misclassified = (F.col("level") >= F.col("step")) != F.col("label")
    error_cost = (
        F.when(~is_misclassified, 0)
        .when(F.col("label"), 1 - default)
        .otherwise(default)
    )
    costs = candidates.groupBy("lang", "step").agg(
        F.sum(error_cost * F.col("count")).alias("cost")
    )
    threshold = F.col("step") / _THRESHOLD_STEPS
    sort_key = F.struct(
        F.round(F.col("cost") + _CAUTION * F.abs(threshold - default), 6), "step"
    )
    return costs.groupBy("lang").agg(F.min_by(threshold, sort_key).alias("threshold"))


def apply_toxicity_thresholds(
    scored: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the `threshold` for each row's `lang` and a `rejected` flag for `score >= threshold`.

    Null or unlabelled languages fall back to `default`. The input is materialized first so that
    scoring runs only once; drop unneeded columns before calling. Existing `threshold` and
    `rejected` columns are replaced.
    """
    materialized = materialize(scored.drop("threshold"))
    thresholds = materialize(calibrate_thresholds(materialized, labels, default))
    threshold = F.coalesce("threshold", F.lit(default)).alias("threshold")
    with_thresholds = lookup_join(materialized, {"lang": thresholds}).select(
        *map(quoted, materialized.columns), threshold
    )
    return with_thresholds.withColumn("rejected", F.col("score") >= F.col("threshold"))


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
    return valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("label")
    )
