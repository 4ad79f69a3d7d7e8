"""Shingle sets, MinHash signatures and LSH band keys for word spans (Broder, 1997)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from platewatch.llm import ragged
from platewatch.llm.words import Words


@dataclass(frozen=True)
class MinHash:
    """MinHash similarity parameters and the LSH band layout derived from them.

    Two texts are similar if the Jaccard similarity of their ``shingle_words``-word shingle sets is
    at least ``threshold``. The ``hashes`` hash functions are split into the largest bands that keep
    the false negative rate at or below ``miss`` for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 252
    miss: float = 1e-5
    seed: int = 1

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if self.miss_with(band_rows=1) > self.miss:
            raise ValueError(
                f"{self.hashes} hashes are too few to miss only {self.miss}"
            )

    def miss_with(self, band_rows: int) -> float:
        """Return the false negative rate at the threshold with ``band_rows`` rows per band."""
        return (1 - self.threshold**band_rows) ** (self.hashes // band_rows)

    @cached_property
    def band_rows(self) -> int:
        return max(
            r for r in range(1, self.hashes + 1) if self.miss_with(r) <= self.miss
        )

    @property
    def bands(self) -> int:
        return self.hashes // self.band_rows

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching signature values expected of a similar pair.

        A similar pair falls below this bound with probability at most ``miss / 100``.
        """
        n, p = self.bands * self.band_rows, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, probability in enumerate(cdf) if probability > self.miss / 100
        )

    def is_similar(self, overlap, size_a, size_b):
        """Check the Jaccard threshold in exact integer math, on NumPy arrays or Spark columns."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (
            overlap * ratio.denominator >= (size_a + size_b - overlap) * ratio.numerator
        )

    @cached_property
    def coefficients(self) -> np.ndarray:
        """The multiplier, increment and band key weight of each hash function."""
        shape = (3, self.bands * self.band_rows)
        return np.random.default_rng(self.seed).integers(
            0, 2**64, shape, np.uint64
        ) | np.uint64(1)


class ShingleSets:
    """Sets of 64-bit shingle hashes for word spans, with their MinHash signatures and band keys.

    A span shorter than the shingle size yields a single shingle, and an empty span yields none.
    """

    def __init__(
        self, minhash: MinHash, words: Words, starts: np.ndarray, ends: np.ndarray
    ):
        widths = np.minimum(ends - starts, minhash.shingle_words)
        counts = np.where(widths > 0, ends - starts - widths + 1, 0)
        hashes = words.hashes(
            ragged.concat_ranges(starts, counts), np.repeat(widths, counts)
        )
        offsets = ragged.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][counts > 0]] = True
        self._minhash = minhash
        self._values = hashes[is_first]
        self._bounds = ragged.lengths_to_offsets(is_first)[offsets]
        self.sizes = np.diff(self._bounds)

    def shingles(self) -> pa.ListArray:
        return ragged.to_list_array(self._bounds, self._values.view(np.int64))

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit digest of each set. Identical sets have the same digest."""
        sets = (
            self._values[start:end] for start, end in pairwise(self._bounds.tolist())
        )
        return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())

    def signatures(self) -> pa.ListArray:
        return _matrix_to_list_array(self._minima().view(np.int32))

    def band_keys(self) -> pa.ListArray:
        """Return one LSH key per band for each set. Per-band weights keep the bands distinct."""
        weighted = self._minima() * self._minhash.coefficients[2]
        by_band = weighted.reshape(
            len(weighted), self._minhash.bands, self._minhash.band_rows
        )
        return _matrix_to_list_array(by_band.sum(axis=2).view(np.int64))

    def _minima(self) -> np.ndarray:
        """Compute each set's MinHash values with strongly universal multiply-add-shift hashing."""
        multipliers, increments, _ = self._minhash.coefficients
        keys = self._values >> np.uint64(32)
        non_empty = self.sizes > 0
        starts = self._bounds[:-1][non_empty]
        hashed = np.empty_like(keys)
        min_hashes = np.empty((len(multipliers), len(starts)), np.uint64)
        for multiplier, increment, row in zip(multipliers, increments, min_hashes):
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(non_empty), len(multipliers)), np.uint32)
        signatures[non_empty] = min_hashes.T >> np.uint64(32)
        return signatures


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return ragged.to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
