"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's emission score for each language is the sum of its feature weights. Features include its
prefixes, suffixes, character n-grams and lexicon language. Learned transition scores between
adjacent words let context resolve ambiguous words while still detecting code-switching.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import to_list_array, apply_text_udf, ranges, segmented_sum
from starmart.llm.crf import forward_backward
from starmart.llm.training import balanced_sample, fit_in_one_task
from starmart.llm.words import Words, table_rows
from starmart.operators.columns import unique_column_name

UNDETERMINED = "und"
FEATURE_BUCKETS = 1 << 18
AFFIX_LENGTHS = (1, 2, 3, 4)
NGRAM_LENGTHS = (1, 2, 3)

# Each training step samples `_STEP_WORDS` words in monolingual runs of about `_RUN_WORDS` words,
# then splits them into sequences of length `_CHAIN_WORDS`.
_STEPS = 120
_STEP_WORDS = 4096
_RUN_WORDS = 16
_CHAIN_WORDS = 64
_LEARNING_RATE, _TRANSITION_RATE = 0.2, 0.5
_TAGS_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start:int,end:int,lang:string>>"


@dataclass
class LanguageTagger:
    """A CRF model that tags each word with a language.

    `lexicon` holds sorted word hashes. `listed_in` holds the language index of each entry, followed
    by a sentinel for out-of-vocabulary words.
    """

    languages: list[str]
    lexicon: np.ndarray
    listed_in: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, words: Words, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash bucket of every feature of the given words."""
        word_hashes = words.hashes(starts, ends)
        hashes = [
            word_hashes,
            self.listed_in[table_rows(self.lexicon, word_hashes)].astype(np.uint64),
        ]
        for length in AFFIX_LENGTHS:
            hashes.append(
                words.hashes(starts, np.minimum(starts + length, ends), kind=1)
            )
            hashes.append(words.hashes(np.maximum(ends - length, starts), ends, kind=2))
        word_indices = [np.arange(len(starts))] * len(hashes)
        for length in NGRAM_LENGTHS:
            counts = np.maximum(ends - starts - length + 1, 0)
            ngram_starts = ranges(starts, counts)
            hashes.append(words.hashes(ngram_starts, ngram_starts + length, kind=3))
            word_indices.append(np.repeat(word_indices[0], counts))
        return np.concatenate(word_indices), (
            np.concatenate(hashes) % FEATURE_BUCKETS
        ).astype(np.int64)

    def scores(self, word_indices: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Compute emission scores per word and language from the output of `features`."""
        return np.column_stack(
            [np.bincount(word_indices, weights[buckets]) for weights in self.weights]
        )

    def tag(self, texts: list[bytes]) -> pa.StructArray:
        """Return each text's dominant language, the fraction of words in it, and language spans."""
        words = Words(texts if self.languages else [b""] * len(texts))
        starts, ends, word_ids = words.distinct()
        scores = self.scores(*self.features(words, starts, ends))[word_ids]
        marginals = forward_backward(scores, words.counts, self.transitions).marginals
        proportions = (
            segmented_sum(marginals, words.counts)
            / np.maximum(words.counts, 1)[:, None]
        )
        language_names = pa.array([*self.languages, UNDETERMINED])
        predictions = np.where(
            words.counts > 0, proportions.argmax(axis=1), len(self.languages)
        )
        columns = [
            language_names.take(predictions),
            pa.array(proportions.max(axis=1).round(9)),
            _language_spans(words, marginals.argmax(axis=1), language_names),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "lang_spans"])


def fit_language_tagger(
    docs: DataFrame, sample_size: int = 2000, excerpt_chars: int = 1000
) -> LanguageTagger:
    """Train a language tagger on the documents that have both `text` and `lang`.

    The training sample is limited to `sample_size` excerpts of `excerpt_chars` characters, balanced
    across languages. Since labels are per document, code-switched training text is synthesised by
    concatenating runs of words from different excerpts. If the training data contains no words, the
    tagger has no languages and labels every text as undetermined.
    """
    num_offsets = F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(F.hash("text"), num_offsets) + 1, excerpt_chars
    )
    examples = docs.filter(F.col("text").rlike(r"\p{L}")).select(
        F.col("lang").cast("string").alias("label"), excerpt.alias("text")
    )
    return fit_in_one_task(balanced_sample(examples, sample_size), _fit_tagger)


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans`, based only on the full `text`, without a shuffle.

    `lang_pred` is the language with the highest expected word count, with ties broken by name, and
    `score` is its expected fraction of the words. `lang_spans` holds the `start`, `end` (in code
    points) and `lang` of each monolingual run of words. Null texts and texts without letters get
    `und`, score 0 and no spans. Duplicate rows are preserved, and existing columns with these three
    names are overwritten.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    tags_col = unique_column_name("_tags", docs)
    tagged = docs.withColumn(
        tags_col,
        apply_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_tagger.value.tag(texts),
            _TAGS_SCHEMA,
        ),
    )
    fields = tagged.schema[tags_col].dataType.names
    return tagged.withColumns({name: F.col(tags_col)[name] for name in fields}).drop(
        tags_col
    )


def _fit_tagger(texts: list[bytes], text_languages: list[str]) -> LanguageTagger:
    words = Words(texts)
    languages = sorted(
        {name for name, count in zip(text_languages, words.counts) if count}
    )
    label_ids = {name: i for i, name in enumerate(languages)}
    labels = np.array([label_ids.get(name, 0) for name in text_languages], int).repeat(
        words.counts
    )
    num_labels = max(len(languages), 1)
    tagger = LanguageTagger(
        languages,
        *_build_lexicon(words, labels, num_labels),
        weights=np.zeros((num_labels, FEATURE_BUCKETS), np.float32),
        transitions=np.zeros((num_labels, num_labels)),
    )
    if len(languages) > 1:
        _train_crf(tagger, words, labels)
    return tagger


def _build_lexicon(
    words: Words, labels: np.ndarray, num_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each word that occurs more than once to its most frequent language.

    Words seen only once are excluded so that training also covers out-of-vocabulary words.
    """
    starts, ends, word_ids = words.distinct()
    counts = np.bincount(
        word_ids * num_labels + labels, minlength=len(starts) * num_labels
    ).reshape(-1, num_labels)
    is_repeated = counts.sum(axis=1) > 1
    return words.hashes(starts, ends)[is_repeated], np.append(
        counts[is_repeated].argmax(axis=1), num_labels
    )


def _train_crf(tagger: LanguageTagger, words: Words, labels: np.ndarray) -> None:
    """Maximise the conditional likelihood of synthetic code-switched sequences with AdaGrad."""
    rng = np.random.default_rng(0)
    lengths = np.full(_STEP_WORDS // _CHAIN_WORDS, _CHAIN_WORDS)
    weight_grad_sq = np.ones_like(tagger.weights)
    transition_grad_sq = np.ones_like(tagger.transitions)
    for _ in range(_STEPS):
        run_lengths = rng.geometric(1 / _RUN_WORDS, _STEP_WORDS)
        batch = ranges(rng.integers(len(labels), size=len(run_lengths)), run_lengths)[
            :_STEP_WORDS
        ] % len(labels)
        word_indices, buckets = tagger.features(
            words, words.starts[batch], words.ends[batch]
        )
        expected = forward_backward(
            tagger.scores(word_indices, buckets), lengths, tagger.transitions
        )

        errors = np.eye(len(tagger.languages))[labels[batch]] - expected.marginals
        active_buckets, inverse = np.unique(buckets, return_inverse=True)
        gradient = np.stack(
            [np.bincount(inverse, error[word_indices]) for error in errors.T]
        )
        weight_grad_sq[:, active_buckets] += gradient**2
        tagger.weights[:, active_buckets] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, active_buckets])
        )

        sequences = labels[batch].reshape(-1, _CHAIN_WORDS)
        gradient = -expected.transitions
        np.add.at(gradient, (sequences[:, :-1], sequences[:, 1:]), 1)
        transition_grad_sq += gradient**2
        tagger.transitions += _TRANSITION_RATE * gradient / np.sqrt(transition_grad_sq)


def _language_spans(
    words: Words, labels: np.ndarray, language_names: pa.Array
) -> pa.ListArray:
    """Return the spans of consecutive words with the same label in each text."""
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    run_keys = text_indices * len(language_names) + labels
    first_words = np.flatnonzero(np.diff(run_keys, prepend=-1))
    last_words = np.flatnonzero(np.diff(run_keys, append=-1))
    text_offsets = words.text_starts[text_indices[first_words]]
    starts = words.starts[first_words] - text_offsets
    ends = words.ends[last_words] - text_offsets
    columns = [starts, ends, language_names.take(labels[first_words])]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "lang"])
    return to_list_array(
        spans, np.bincount(text_indices[first_words], minlength=len(words.counts))
    )
