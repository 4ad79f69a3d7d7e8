"""A small byte-level CNN text classifier and its training loop, implemented in NumPy.

Each text is split into overlapping chunks, which are convolved with learned filters and max-pooled.
A hidden layer maps the pooled features to one logit per chunk. The text's probability is the
sigmoid of the mean logit over its chunks.
"""

from typing import NamedTuple

import numpy as np

from platewatch.llm import ragged
from platewatch.llm.training import TrainingSample, logit, sigmoid

CHUNK_BYTES, CHUNK_STEP = 256, 240
FILTERS, FILTER_BYTES, HIDDEN_UNITS = 32, 4, 32

# The first token id after the 256 byte values. Pads texts shorter than one chunk.
_PADDING_ID = 256
# Convolution batch size, kept small enough to fit in the CPU cache.
_CHUNKS_PER_BATCH = 8
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 3


class ByteCnn(NamedTuple):
    """Model weights. With one-hot byte inputs, convolution reduces to summing ``filters`` rows."""

    filters: np.ndarray  # Indexed by (kernel offset, token id, filter).
    hidden: (
        np.ndarray
    )  # Inputs: pooled features, the chunk's padding fraction and a bias term.
    output: np.ndarray  # Inputs: hidden activations and a bias term.

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks, counts = chunk_texts(texts)
        pooled = np.empty((len(chunks), FILTERS), self.filters.dtype)
        for batch_slice in _batch_slices(chunks):
            pooled[batch_slice] = self._convolve(chunks[batch_slice]).max(axis=0)
        logits = self._layers(pooled, chunks)[-1]
        return sigmoid(
            np.bincount(ragged.parent_indices(counts), logits, len(texts)) / counts
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Return mean cross-entropy gradients. All texts must have the same number of chunks."""
        feature_maps = np.concatenate(
            [
                self._convolve(chunks[batch_slice])
                for batch_slice in _batch_slices(chunks)
            ],
            1,
        )
        max_positions = feature_maps.argmax(axis=0)
        inputs, activations, logits = self._layers(feature_maps.max(axis=0), chunks)

        errors = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        grad_logits = np.repeat(errors, len(chunks) // len(labels)) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output[:-1]) * (
            activations[:, :-1] > 0
        )
        grad_pooled = grad_hidden @ self.hidden[:FILTERS].T
        grad_filters = np.zeros(self.filters.shape)
        for offset, grad_at_offset in enumerate(grad_filters):
            token_ids = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(grad_at_offset, (token_ids, np.arange(FILTERS)), grad_pooled)
        return ByteCnn(
            grad_filters, inputs.T @ grad_hidden, activations.T @ grad_logits
        )

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the feature maps, indexed by (position, chunk, filter)."""
        n_positions = CHUNK_BYTES - FILTER_BYTES + 1
        token_ids = chunks.T.astype(np.intp, order="C")
        feature_maps = self.filters[0].take(token_ids[:n_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            feature_maps += self.filters[offset].take(
                token_ids[offset : offset + n_positions], axis=0
            )
        return feature_maps

    def _layers(self, pooled: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the hidden layer inputs, output layer inputs and logit for each chunk."""
        ones = np.ones(len(chunks))
        inputs = np.column_stack([pooled, (chunks == _PADDING_ID).mean(axis=1), ones])
        activations = np.column_stack([np.maximum(inputs @ self.hidden, 0), ones])
        return inputs, activations, activations @ self.output


def chunk_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping token id chunks and the chunk count per text (one for an empty text)."""
    lengths = np.array([len(text) for text in texts], np.int64)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STEP) + 1
    text_indices = ragged.parent_indices(counts)
    starts = np.minimum(
        ragged.concat_ranges(0, counts) * CHUNK_STEP, last_starts[text_indices]
    )
    data = np.frombuffer(b"".join([*texts, bytes(CHUNK_BYTES)]), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, CHUNK_BYTES)
    chunks = windows[ragged.lengths_to_offsets(lengths)[text_indices] + starts].astype(
        np.uint16
    )
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = _PADDING_ID
    return chunks, counts


def _batch_slices(chunks: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _CHUNKS_PER_BATCH)
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
    ]


def train(
    sample: TrainingSample, steps: int = 700, rate: float = 0.02, seed: int = 1
) -> ByteCnn:
    """Train with Adam on class-balanced mini-batches, sampling a few random chunks per text.

    If the sample is missing either class, the returned model always predicts the base rate.
    """
    rng = np.random.default_rng(seed)
    model = ByteCnn(
        rng.normal(0, 0.1, (FILTER_BYTES, _PADDING_ID + 1, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS + 2, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS + 1),
    )
    if not sample.has_both_labels:
        model.output[-1] = logit(sample.base_rate)
        return model

    chunks, counts = chunk_texts(sample.texts)
    chunk_offsets = ragged.lengths_to_offsets(counts)
    indices_by_label = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_STEP // 2) for indices in indices_by_label]
        )
        text_indices = np.repeat(batch_indices, _CHUNKS_PER_TEXT)
        sampled_chunks = chunks[
            chunk_offsets[text_indices] + rng.integers(counts[text_indices])
        ]
        gradients = model.gradients(sampled_chunks, sample.labels[batch_indices])
        step_size = (
            rate * (1 - step / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            model, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    return model
