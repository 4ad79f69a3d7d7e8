"""A cache of token ids for previously encoded words, with vectorized batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewatch.llm import ragged

_SLOTS_PER_WORD = 4
_BYTES_PER_WORD = 32
_MAX_WORD_LENGTH = 64


class TokenIdCache:
    """Caches ``encode`` results for up to ``capacity`` words, preallocating 56 bytes per word.

    The hash only selects a slot; the stored word is compared in full to detect collisions. Long
    words rarely repeat and are not cached. The cache is cleared when it fills up.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = 1_500_000
    ):
        self._encode = encode
        self._slots = np.zeros(_SLOTS_PER_WORD * capacity, np.int32)
        # Each word is followed by its ids. Unused slots point to the empty sentinel at index 0.
        self._data = np.zeros(_BYTES_PER_WORD * capacity, np.uint8)
        self._bounds = np.zeros(2 * capacity + 3, np.int32)
        self._used = 2

    def __call__(self, vocabulary: list[bytes]) -> pa.LargeBinaryArray:
        """Return the token ids for each word in ``vocabulary``. The words must be distinct."""
        words = pa.array(vocabulary, pa.large_binary())
        slots = np.fromiter(map(hash, vocabulary), np.int64, len(words)) % len(
            self._slots
        )
        indices = self._slots[slots]
        is_miss = pc.not_equal(self._read(indices), words)
        cached_ids = self._read(indices + 1)
        new_words = words.filter(is_miss)
        new_ids = self._encode(new_words)
        self._keep(slots[is_miss.to_numpy(zero_copy_only=False)], new_words, new_ids)
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _read(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        entries = pa.Array.from_buffers(pa.binary(), self._used, buffers)
        return entries.take(indices).cast(pa.large_binary())

    def _keep(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        cacheable_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_WORD_LENGTH
        )
        interleaved_indices = np.column_stack(
            [cacheable_indices, cacheable_indices + len(words)]
        ).ravel()
        entries = pa.concat_arrays([words, ids]).take(interleaved_indices)
        offsets = ragged.lengths_to_offsets(pc.binary_length(entries).to_numpy())
        if not self._has_room(offsets):
            self._slots[:], self._used = 0, 2
        if self._has_room(offsets):
            data = np.frombuffer(entries.buffers()[2], np.uint8, offsets[-1])
            offsets += self._bounds[self._used]
            self._data[offsets[0] : offsets[-1]] = data
            self._bounds[self._used : self._used + len(offsets)] = offsets
            self._slots[slots[cacheable_indices]] = np.arange(
                self._used, self._used + len(entries), 2
            )
            self._used += len(entries)

    def _has_room(self, offsets: np.ndarray) -> bool:
        free_bytes = len(self._data) - self._bounds[self._used]
        return (
            self._used + len(offsets) <= len(self._bounds) and offsets[-1] <= free_bytes
        )
