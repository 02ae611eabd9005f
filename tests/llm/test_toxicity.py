import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import queries, text_cnn, toxicity
from starmart.llm.words import Words, table_rows


def test_recall_and_false_positive_rate_on_held_out_documents(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir).filter("held_out")
    rows = scores_df.join(queries.read_labels(spark, medium_dir), "doc_id").collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        confusion_matrix[1, 1]
        >= 0.75 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]


def test_gradients_match_finite_differences():
    texts = [b"ka grumph ki ku", b"ku ka ki", b"", b"ki grumph"]
    labels = np.array([1, 0, 0, 1])
    model = text_cnn.fit_text_cnn(texts, [False] * 4, 0.5)
    rng = np.random.default_rng(0)
    model.embeddings[:-1] = rng.normal(size=model.embeddings[:-1].shape)
    model.weights[:], model.filter_biases[:] = (
        rng.normal(0, 0.2, model.weights.shape),
        0.1,
    )
    batch = []
    for words in (Words([text]) for text in texts):
        batch.append(
            table_rows(
                model.hashes,
                text_cnn.hash_word_features(words, words.starts, words.ends),
            )
        )
    dense_grads, embedding_indices, word_grads = text_cnn.compute_gradients(
        model, batch, labels
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, embedding_indices, word_grads)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    params = [
        model.filters,
        model.filter_biases,
        model.weights,
        model.bias,
        model.embeddings,
    ]
    for param, gradient in zip(params, [*dense_grads, embedding_grads], strict=True):
        base_loss = compute_loss()
        param.flat[0] += 1e-4
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(
            gradient.flat[0], abs=2e-3
        )
        param.flat[0] -= 1e-4


def test_thresholds_are_calibrated_per_language(spark, as_if_large):
    cases = [
        ("high", 0.55, 0),
        ("high", 0.9, 1),
        ("low", 0.02, 0),
        ("low", 0.105, 1),
    ] * 50
    cases += [("few", 0.6, 0), (None, 0.6, 0), ("unlabelled", 0.3, None)]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    scores_df = spark.createDataFrame(
        rows, "doc_id long, lang string, score double, toxic int"
    )
    result_df = toxicity.apply_toxicity_thresholds(scores_df, scores_df)
    expected_thresholds = {
        "high": 0.56,
        "low": 0.1,
        "few": 0.3,
        None: 0.3,
        "unlabelled": 0.3,
    }
    assert dict(result_df.select("lang", "threshold").collect()) == expected_thresholds
    assert all(
        row.rejected == (row.toxic == 1 or row.doc_id >= 200)
        for row in result_df.collect()
    )
