"""Multi-pattern byte string search that skips most of the text (Wu and Manber, 1994)."""

import numpy as np

from platewatch.llm import ragged

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BLOCK_BYTES = 8
_MAX_PREFIX_BYTES = 128
# The text is split into lanes of this many bytes, whose cursors advance in one vectorized step.
_LANE_BYTES = 512


class WuManber:
    """A matcher for the patterns ``source[start:start + length]``.

    Only each pattern's prefix, no longer than the shortest pattern, is indexed. The search reads
    the last block of a prefix-sized window. The shift table gives how far the window can advance
    before that block could be part of any prefix. When the shift is zero, the patterns whose
    prefixes have the same first and last blocks as the window are compared with the text.
    """

    def __init__(self, source: bytes, starts: np.ndarray, lengths: np.ndarray):
        self._source = source
        self._starts = starts
        self._lengths = lengths
        self._head = min(int(lengths.min()), _MAX_PREFIX_BYTES)
        block_size = min(_MAX_BLOCK_BYTES, (self._head + 1) // 2)
        self._mask, self._last_block = (
            np.uint64(256**block_size - 1),
            self._head - block_size,
        )
        self._table_bits = min(26, max(16, len(source).bit_length() + 4))

        blocks = _blocks(source)
        self._shifts = np.full(2**self._table_bits, self._last_block + 1, np.uint8)
        for offset in range(self._last_block + 1):
            self._shifts[self._slots(blocks[starts + offset])] = (
                self._last_block - offset
            )
        keys = self._bucket_keys(blocks, starts)
        self._by_bucket = np.argsort(keys)
        self._buckets = keys[self._by_bucket]

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match, including overlapping ones."""
        blocks = _blocks(text)
        candidate_positions = self.stops(text)
        keys = self._bucket_keys(blocks, candidate_positions)
        bucket_starts, bucket_ends = (
            np.searchsorted(self._buckets, keys, side) for side in ("left", "right")
        )
        positions = np.repeat(candidate_positions, bucket_ends - bucket_starts)
        pattern_ids = self._by_bucket[
            ragged.concat_ranges(bucket_starts, bucket_ends - bucket_starts)
        ]
        candidates = np.stack(
            [positions, self._starts[pattern_ids], self._lengths[pattern_ids]], 1
        ).tolist()
        is_match = [
            text.startswith(self._source[start : start + n], pos)
            for pos, start, n in candidates
        ]
        return (
            positions[np.array(is_match, bool)],
            pattern_ids[np.array(is_match, bool)],
        )

    def stops(self, text: bytes) -> np.ndarray:
        """Return the candidate positions that the shift table cannot rule out."""
        last_blocks = _blocks(text)[self._last_block :]
        end = len(text) - self._head + 1
        cursors = np.arange(0, end, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(last_blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks & self._mask) * _HASH_MULTIPLIER >> np.uint64(
            64 - self._table_bits
        )

    def _bucket_keys(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix = blocks[starts + self._last_block]
        prefix = blocks[starts]
        return (suffix & self._mask) * _HASH_MULTIPLIER + (prefix & self._mask)


def _blocks(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position of ``data`` as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(_MAX_BLOCK_BYTES), strides=1)
