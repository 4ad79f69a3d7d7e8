"""The gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) between words and landmarks."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from platewatch.llm import ragged

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEY_BITS, _GAP_BITS = 20, 4
_CHARACTERS_PER_BATCH = 4000


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``length`` characters.

    Each occurrence has weight ``decay ** gaps``, where ``gaps`` counts the skipped characters.
    Those with more than ``max_gaps`` are dropped as negligible. Word boundaries count as
    characters. The kernel is normalized and raised to ``degree`` to suppress chance similarity.
    """

    length: int = 3
    max_gaps: int = 2
    decay: float = 0.6
    degree: int = 3

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors in COO format: word indices, subsequence hashes and values."""
        padded = "".join(f" {word} " for word in words).encode("utf-32-le")
        code_points = np.frombuffer(padded, "<u4").astype(np.uint64)
        word_indices = ragged.parent_indices([len(word) + 2 for word in words])
        entries = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            span = offsets[-1]
            starts = np.flatnonzero(word_indices[span:] == word_indices[:-span])
            hashes = code_points[starts] * _HASH_MULTIPLIER
            for offset in offsets:
                hashes = (hashes + code_points[starts + offset]) * _HASH_MULTIPLIER
            keys = (hashes >> np.uint64(64 - _KEY_BITS)).view(np.int64)
            flat_indices = (word_indices[starts] << _KEY_BITS) | keys
            gaps = span + 1 - self.length
            entries.append((flat_indices << _GAP_BITS) | gaps)

        # Sort to group occurrences by word and subsequence.
        entries = np.sort(np.concatenate(entries))
        weights = (self.decay ** np.arange(self.max_gaps + 1))[
            entries & (2**_GAP_BITS - 1)
        ]
        group_starts = np.flatnonzero(np.diff(entries >> _GAP_BITS, prepend=-1))
        values = np.add.reduceat(weights, group_starts)
        flat_indices = entries[group_starts] >> _GAP_BITS
        word_indices = flat_indices >> _KEY_BITS
        keys = flat_indices & (2**_KEY_BITS - 1)
        return (
            word_indices,
            keys,
            values / np.sqrt(np.bincount(word_indices, values**2))[word_indices],
        )


class Landmarks:
    """An inverted index of landmark words by subsequence, for batched kernel evaluation."""

    def __init__(self, kernel: SubsequenceKernel, words: list[str]):
        self.kernel, self.words = kernel, words
        word_indices, keys, values = kernel.features(words)
        order = np.argsort(keys, kind="stable")
        self._owners = word_indices[order]
        self._values = values[order]
        self._bounds = ragged.lengths_to_offsets(
            np.bincount(keys, minlength=2**_KEY_BITS)
        ).astype(np.int32)

    def __reduce__(self):
        return Landmarks, (self.kernel, self.words)

    def similarities(self, words: list[str]) -> np.ndarray:
        """Return the kernel matrix with one row per word and one column per landmark."""
        word_indices, keys, values = self.kernel.features(words)
        posting_starts = self._bounds[keys]
        counts = self._bounds[keys + 1] - posting_starts
        postings = ragged.concat_ranges(posting_starts, counts)
        flat_indices = (
            np.repeat(word_indices * len(self.words), counts) + self._owners[postings]
        )
        products = np.repeat(values, counts) * self._values[postings]
        cosines = np.bincount(
            flat_indices, products, len(words) * len(self.words)
        ).astype(np.float32)
        kernel_values = cosines.copy()
        for _ in range(1, self.kernel.degree):
            kernel_values *= cosines
        return kernel_values.reshape(len(words), len(self.words))

    def weighted(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ weights`` in batches to bound memory usage."""
        batches = ragged.batch_slices_by_length(
            [len(word) + 2 for word in words], _CHARACTERS_PER_BATCH
        )
        scores = np.empty(len(words))
        for batch in batches:
            scores[batch] = np.einsum(
                "wl,l->w", self.similarities(words[batch]), weights
            )
        return scores

    def whitening(self) -> np.ndarray:
        """Return the Nystroem projection matrix.

        It maps landmark similarities to feature vectors whose dot products approximate the kernel.
        """
        eigvals, eigvecs = np.linalg.eigh(
            self.similarities(self.words).astype(np.float64)
        )
        return eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
