"""A sentence-level support vector machine using a string kernel with Nystroem approximation.

The kernel of two sentences is the sum of the ``SubsequenceKernel`` over the pairs of their distinct
words. A sentence's margin is therefore a sum over its words, and each word is evaluated just once.
"""

import re
from functools import cached_property
from typing import NamedTuple

import numpy as np

from platewatch.llm import ragged
from platewatch.llm.string_kernel import Landmarks
from platewatch.llm.words import Words

# Longer sentences are split into chunks of at most this many words.
MAX_SENTENCE_WORDS = 24

_NON_ALPHANUMERIC_PATTERN = re.compile(r"[\W_]+")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
# Match three or more space-separated letters, each optionally followed by punctuation. The
# two-byte sequences cover accented Latin, Greek and Cyrillic letters in UTF-8.
_LETTER_PATTERN = rb"(?:[A-Za-z]|[\xc3-\xd4][\x80-\xbf])"
_SPACED_LETTERS_PATTERN = re.compile(
    rb"(?<![\w\x80-\xff])%b(?:[.*_-]? %b){2,}(?![\w\x80-\xff])"
    % (_LETTER_PATTERN, _LETTER_PATTERN)
)
_SENTENCES_PER_BATCH = 500


def plain_word(word: bytes) -> str:
    """Lowercase a word, strip non-alphanumerics and collapse runs of 3+ identical characters."""
    return _REPEATED_CHAR_PATTERN.sub(
        r"\1", _NON_ALPHANUMERIC_PATTERN.sub("", word.decode(errors="ignore").lower())
    )


def close_gaps(text: bytes) -> bytes:
    """Join spaced-out letters into words, so that "w o r d" becomes "word"."""
    return _SPACED_LETTERS_PATTERN.sub(lambda match: match[0].replace(b" ", b""), text)


class Sentences:
    """A batch of texts split into sentences at line breaks and after words ending in . ! or ?

    ``codes`` holds each word's index in ``vocabulary``, ``bounds`` the sentence offsets into
    ``codes``, and ``texts`` each sentence's text index. Words are deduplicated within a sentence.
    """

    def __init__(self, texts: list[bytes]):
        words = Words(list(map(close_gaps, texts)))
        self.vocabulary, codes = words.encoded()
        is_sentence_end = np.isin(
            np.frombuffer(words.data, np.uint8)[words.ends - 1], list(b".!?")
        )
        boundaries = np.union1d(
            words.line_bounds(), np.flatnonzero(is_sentence_end) + 1
        )
        is_sentence_start = (
            ragged.concat_ranges(0, np.diff(boundaries)) % MAX_SENTENCE_WORDS == 0
        )
        sentence_ids = np.cumsum(is_sentence_start) - 1
        first_indices = np.sort(
            np.unique(sentence_ids * len(self.vocabulary) + codes, return_index=True)[1]
        )
        self.codes = codes[first_indices]
        self.texts = words.text_of(np.flatnonzero(is_sentence_start))
        self.bounds = ragged.parent_indices_to_offsets(
            sentence_ids[first_indices], len(self.texts)
        )
        self.lengths = np.diff(self.bounds)

    @cached_property
    def plain_vocabulary(self) -> list[str]:
        return list(map(plain_word, self.vocabulary))

    def combine(
        self, word_values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate ``word_values``, one per vocabulary word, by sentence. Defaults to a sum."""
        return reducer.reduceat(word_values[self.codes], self.bounds[:-1])

    def similarities(
        self, sentence_indices: np.ndarray, landmarks: Landmarks
    ) -> np.ndarray:
        """Return the kernel matrix between the selected sentences and the landmarks."""
        kernel_matrix = np.zeros(
            (len(sentence_indices), len(landmarks.words)), np.float32
        )
        for start in range(0, len(sentence_indices), _SENTENCES_PER_BATCH):
            batch = sentence_indices[start : start + _SENTENCES_PER_BATCH]
            lengths = self.lengths[batch]
            unique_codes, inverse = np.unique_inverse(
                self.codes[ragged.concat_ranges(self.bounds[batch], lengths)]
            )
            word_similarities = landmarks.similarities(
                [self.plain_vocabulary[code] for code in unique_codes]
            )
            for position in range(lengths.max()):
                rows = np.flatnonzero(lengths > position)
                kernel_matrix[start + rows] += word_similarities[
                    inverse[ragged.lengths_to_offsets(lengths)[rows] + position]
                ]
        return kernel_matrix


class SentenceSvm(NamedTuple):
    """A fitted SVM. A sentence's margin is its landmark ``similarities @ weights + bias``."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def word_values(self, words: list[bytes]) -> list[float]:
        """Return each word's contribution to a sentence's margin."""
        return self.landmarks.weighted(
            list(map(plain_word, words)), self.weights
        ).tolist()

    def margins(self, sentences: Sentences, word_scorer=None) -> np.ndarray:
        """Return margins, positive if toxic. ``word_scorer`` may be a cached ``word_values``."""
        word_scores = (word_scorer or self.word_values)(sentences.vocabulary)
        return sentences.combine(np.array(word_scores)) + self.bias


def fit_svm(
    sentences: Sentences,
    train_indices: np.ndarray,
    is_toxic: np.ndarray,
    landmarks: Landmarks,
    cost: float,
) -> SentenceSvm:
    """Fit an SVM with squared hinge loss to the labeled sentences at ``train_indices``.

    The SVM is linear in the Nystroem feature space, and Newton's method solves it in the primal
    (Chapelle, 2007): each step is a ridge regression on the sentences inside the margin.
    """
    whitening = landmarks.whitening().astype(np.float32)
    features = np.ones((len(train_indices), whitening.shape[1] + 1), np.float32)
    np.matmul(
        sentences.similarities(train_indices, landmarks),
        whitening,
        out=features[:, :-1],
    )
    labels = np.where(is_toxic, 1, -1).astype(np.float32)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.sum(
            np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights, ridge = (
        np.zeros(features.shape[1], np.float32),
        np.eye(features.shape[1]) / cost,
    )
    for _ in range(30):
        is_support = labels * (features @ weights) < 1
        support = features[is_support]
        target = np.linalg.solve(
            support.T @ support + ridge, support.T @ labels[is_support]
        )
        candidates = (
            weights + (target.astype(np.float32) - weights) / 2**i for i in range(8)
        )
        previous_loss, weights = loss(weights), min(weights, *candidates, key=loss)
        if loss(weights) > 0.999 * previous_loss:
            break
    return SentenceSvm(landmarks, whitening @ weights[:-1], float(weights[-1]))
