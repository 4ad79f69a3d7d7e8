"""Score document toxicity with a sentence-level string-kernel SVM.

Labels are per text, but most sentences in a toxic document are harmless, so sentence labels are
derived first. All sentences in clean texts are clean. In a toxic text, a sentence is toxic if it
contains a word strongly associated with toxic texts or, when there is no such word, the text's
highest-scoring word. A single-sentence text keeps its label.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm import ragged
from platewatch.llm.sentence_svm import Sentences, SentenceSvm, fit_svm
from platewatch.llm.string_kernel import Landmarks, SubsequenceKernel
from platewatch.llm.training import (
    TrainingSample,
    sample_labelled_texts,
    logit,
    sigmoid,
)
from platewatch.llm.words import WordCache, text_function

THRESHOLD = 0.5
PASSAGE_SENTENCES = 40

# Minimum z-score and toxic-to-clean document frequency ratio for a word to indicate toxicity.
_TYPICAL_Z, _TYPICAL_RATIO = 3.5, 10
# Maximum number of SVM training sentences per label.
_SENTENCES_PER_LABEL = 10_000
# Piecewise-linear map from sentence margin to severity, in thousandths. Clean sentences lie at -1,
# obfuscated insults often just below 0, single insults up to 2, and multiple insults above that.
_MARGINS = (-0.75, 0.25, 2.0, 3.5)
_ALARMS = (0, 1000, 1000, 2000)


class ToxicityModel(NamedTuple):
    """A sentence SVM and the logistic calibration that maps a text's margins to its score."""

    svm: SentenceSvm
    calibration: np.ndarray

    def probabilities(self, texts: list[bytes], word_values=None) -> np.ndarray:
        sentences = Sentences(texts)
        features = _aggregate_margin_features(
            sentences, self.svm.margins(sentences, word_values), len(texts)
        )
        return sigmoid((features * self.calibration).sum(axis=1))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 8 * 1024**2,
) -> ToxicityModel:
    """Train on a labelled sample of at most ``max_rows`` texts and ``max_bytes`` in total.

    The texts, drawn by ``sample_labelled_texts``, may be documents or single sentences. ``labels``
    has ``doc_id`` and ``label`` (1 for toxic). If either class has no words, the model predicts
    the smoothed base rate for every text.
    """
    return train(sample_labelled_texts(docs, labels, max_rows, max_bytes))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text and uses all of its sentences. A null or empty text scores
    the same as one with only harmless sentences. Every row is scored regardless of its id, other
    columns are not read, and empty input gives an empty result. No shuffle is required.
    """
    # Python workers reuse broadcast values across tasks, so the word cache stays warm.
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model, WordCache(model.svm.word_values))
    )

    def score_batch(batch: list[bytes]) -> pa.Array:
        local_model, cache = model_broadcast.value
        return pa.array(local_model.probabilities(batch, cache))

    score_col = text_function(docs.sparkSession, score_batch, "double")("text")
    scored_df = docs.select("doc_id", score_col.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train(
    sample: TrainingSample,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 512,
    cost: float = 3.0,
    seed: int = 1,
) -> ToxicityModel:
    """Fit the SVM in two passes, then fit the calibration.

    The first pass uses the words with the highest toxicity scores as landmarks. The second adds
    hard negatives: the clean words and sentences that the first pass scored highest.
    """
    sentences = Sentences(sample.texts)
    rng = np.random.default_rng(seed)
    in_toxic_text = sample.labels[sentences.texts] == 1
    if in_toxic_text.all() or not in_toxic_text.any():
        constant_svm = SentenceSvm(Landmarks(kernel, []), np.zeros(0, np.float32), -1.0)
        return ToxicityModel(constant_svm, np.array([0, 0, logit(sample.base_rate)]))

    word_scores, is_neutral = _score_words(sentences, sample.labels)
    toxic_sentences = _select_toxic_sentences(sentences, word_scores, in_toxic_text)
    positives = rng.permutation(toxic_sentences)[:_SENTENCES_PER_LABEL]
    all_negatives = rng.permutation(np.flatnonzero(~in_toxic_text))
    random_negatives = all_negatives[: _SENTENCES_PER_LABEL // 2]

    def fit(words: list[str], negatives: np.ndarray) -> tuple[SentenceSvm, np.ndarray]:
        indices = np.concatenate([positives, negatives])
        svm = fit_svm(
            sentences, indices, in_toxic_text[indices], Landmarks(kernel, words), cost
        )
        return svm, svm.landmarks.weighted(sentences.plain_vocabulary, svm.weights)

    toxic_words = _top_words(sentences, word_scores, landmarks * 5 // 8)
    _, word_values = fit(toxic_words, random_negatives)
    hard_negative_words = _top_words(
        sentences, word_values * is_neutral, landmarks - len(toxic_words)
    )
    hard_negatives = all_negatives[
        np.argsort(-sentences.combine(word_values)[all_negatives])[
            : _SENTENCES_PER_LABEL // 2
        ]
    ]
    svm, word_values = fit(
        list(dict.fromkeys(toxic_words + hard_negative_words)),
        np.union1d(random_negatives, hard_negatives),
    )

    features = _aggregate_margin_features(
        sentences, sentences.combine(word_values) + svm.bias, len(sample.texts)
    )
    return ToxicityModel(svm, _fit_logistic(features, sample))


def _score_words(
    sentences: Sentences, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vocabulary word's toxicity score and whether the word is neutral.

    The score is the z-score of the difference in document frequency between toxic and clean
    texts. Neutral words are comparably frequent in clean texts, and their scores are scaled down
    to stay below ``_TYPICAL_Z``.
    """
    form_ids = (
        pa.array(sentences.plain_vocabulary).dictionary_encode().indices.to_numpy()
    )
    word_ids = form_ids[sentences.codes]
    text_ids = np.repeat(sentences.texts, sentences.lengths)

    def count_distinct_per_word(values: np.ndarray, label: int) -> np.ndarray:
        pairs = (values.astype(np.int64) * len(form_ids) + word_ids)[
            labels[text_ids] == label
        ]
        return np.bincount(
            np.unique_counts(pairs).values % len(form_ids), minlength=len(form_ids)
        )

    clean_counts = count_distinct_per_word(text_ids, 0)
    # Cap at the number of distinct preceding words so near-duplicates cannot inflate the count.
    toxic_counts = np.minimum(
        count_distinct_per_word(text_ids, 1),
        count_distinct_per_word(np.roll(word_ids, 1), 1),
    )
    num_clean, num_toxic = np.bincount(labels)
    pooled_rate = (clean_counts + toxic_counts + 0.5) / (len(labels) + 1)
    std_error = np.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / num_clean + 1 / num_toxic)
    )
    z = (toxic_counts / num_toxic - clean_counts / num_clean) / std_error
    is_neutral = toxic_counts / num_toxic < _TYPICAL_RATIO * clean_counts / num_clean
    return (
        np.where(is_neutral, np.tanh(z / _TYPICAL_Z), z)[form_ids],
        is_neutral[form_ids],
    )


def _select_toxic_sentences(
    sentences: Sentences, word_scores: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Return the indices of the sentences to label as toxic."""
    sentence_max = sentences.combine(word_scores, np.maximum)
    text_max = np.full(sentences.texts[-1] + 1, -np.inf)
    np.maximum.at(text_max, sentences.texts, sentence_max)
    thresholds = np.minimum(text_max[sentences.texts], _TYPICAL_Z)
    return np.flatnonzero(in_toxic_text & (sentence_max >= thresholds))


def _top_words(sentences: Sentences, scores: np.ndarray, count: int) -> list[str]:
    ranked = (
        sentences.plain_vocabulary[code] for code in np.argsort(-scores, kind="stable")
    )
    return [word for word in dict.fromkeys(ranked) if word][:count]


def _aggregate_margin_features(
    sentences: Sentences, margins: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's peak passage severity (total and per word, log-scaled) and an intercept.

    Using the worst passage keeps long texts from diluting insults or accumulating false positives.
    """
    # Integer values keep the prefix sums exact, regardless of the other texts in the batch.
    severity_sums = ragged.lengths_to_offsets(
        np.rint(np.interp(margins, _MARGINS, _ALARMS))
    )
    starts = np.arange(len(margins))
    offsets = ragged.parent_indices_to_offsets(sentences.texts, num_texts)
    ends = np.minimum(starts + PASSAGE_SENTENCES, offsets[sentences.texts + 1])
    max_severity = np.zeros(num_texts)
    np.maximum.at(
        max_severity,
        sentences.texts,
        (severity_sums[ends] - severity_sums[starts]) / 1000,
    )
    passage_fraction = PASSAGE_SENTENCES / np.maximum(
        np.diff(offsets), PASSAGE_SENTENCES
    )
    passage_words = np.maximum(np.diff(sentences.bounds[offsets]) * passage_fraction, 1)
    return np.column_stack(
        [
            np.log1p(max_severity),
            np.log1p(100 * max_severity / passage_words),
            np.ones(num_texts),
        ]
    )


def _fit_logistic(features: np.ndarray, sample: TrainingSample) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, weighting classes to the base rate."""
    rate, labels = sample.base_rate, sample.labels
    sample_weights = np.where(
        labels == 1, rate / labels.mean(), (1 - rate) / (1 - labels.mean())
    )
    weights = np.zeros(features.shape[1])
    ridge = 0.3 * np.eye(features.shape[1])
    for _ in range(25):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + ridge @ weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights
