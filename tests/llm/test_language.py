import random
from itertools import pairwise, product

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.crf import forward_backward


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        weights = {
            path: np.exp(
                scores[positions, path].sum()
                + sum(transitions[p] for p in pairwise(path))
            )
            for path in product(range(3), repeat=len(positions))
        }
        for path, weight in weights.items():
            marginals[positions, path] += weight / sum(weights.values())
            for pair in pairwise(path):
                transition_counts[pair] += weight / sum(weights.values())
    actual = forward_backward(scores, lengths, transitions)
    assert np.allclose(actual.marginals, marginals) and np.allclose(
        actual.transitions, transition_counts
    )


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    labels_df = queries.read_documents(spark, medium_dir).select("doc_id", "lang")
    rows = (
        queries.language_id(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) > 100 and sum(
        row.lang == row.lang_pred for row in rows
    ) >= 0.97 * len(rows)
