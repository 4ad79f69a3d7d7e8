"""Batched text processing with Arrow UDFs and NumPy-based word tokenization."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from platewatch.llm import ragged
from platewatch.session import ship_package

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Spans of a text as zero-based word offsets; the end is exclusive.
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

BATCH_BYTES = 1024**2
_MAX_CACHED_WORD_LENGTH = 64
_HASH_BASE = 0x9E3779B97F4A7C15


def text_function(
    spark: SparkSession, batch_fn: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``batch_fn`` as an Arrow UDF over a text column and any extra columns.

    ``batch_fn`` receives a list of UTF-8 texts, with nulls as empty texts, and the extra columns as
    Arrow arrays. Each call gets about a megabyte of text, or a single longer text in full.
    """
    ship_package(spark)

    def process_batches(
        arrow_batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for arrow_batch in arrow_batches:
            texts, *extra_columns = (
                arrow_batch if isinstance(arrow_batch, tuple) else [arrow_batch]
            )
            lengths = pc.binary_length(texts).fill_null(0).to_numpy()
            for batch_slice in ragged.batch_slices_by_length(lengths, BATCH_BYTES):
                batch_texts = to_bytes_list(texts[batch_slice].fill_null(""))
                yield batch_fn(
                    batch_texts, *(column[batch_slice] for column in extra_columns)
                )

    # Mark as nondeterministic so Spark does not duplicate the costly UDF in filters on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow text array to a list of bytes, 20x faster than ``to_pylist``."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word i is ``data[starts[i]:ends[i]]``, and text t has the words ``bounds[t]:bounds[t + 1]``.
    ``data`` has a newline before and after each text.
    """

    def __init__(
        self, texts: list[bytes], separators: bytes = WHITESPACE, lower: bool = True
    ):
        self.data = b"\n".join([b"", *texts, b""])
        self._compared = np.frombuffer(
            self.data.lower() if lower else self.data, np.uint8
        )
        word_byte_table = bytes(byte not in separators for byte in range(256))
        self._inside = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = (
            ragged.lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def line_bounds(self) -> np.ndarray:
        """Return line boundaries as word offsets, skipping lines without words."""
        newlines = np.flatnonzero(self._compared == ord("\n"))
        return np.unique(np.searchsorted(self.starts, newlines))

    def encoded(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        offsets = ragged.lengths_to_offsets(self.ends - self.starts)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self._compared[self._inside]),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return to_bytes_list(words.dictionary), words.indices.to_numpy()

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined and surrounded by single spaces, and those spaces' offsets."""
        keep_mask = self._inside.copy()
        keep_mask[0] = keep_mask[self.ends] = True
        data = np.where(self._inside, self._compared, np.uint8(ord(" ")))[keep_mask]
        return data.tobytes(), ragged.lengths_to_offsets(self.ends - self.starts + 1)

    def hashes(self, starts: np.ndarray, lengths) -> np.ndarray:
        """Return a 64-bit hash of each word n-gram that is stable across batches."""
        prefix_sums, inverse_powers = self._rolling_hash
        return (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[
            starts
        ]

    @cached_property
    def _rolling_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of the polynomial rolling hash, and modular inverses of the base's powers."""
        vocabulary, codes = self.encoded()
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            codes
        ]
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), pow(_HASH_BASE, sign, 2**64), np.uint64))
            for sign in (1, -1)
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]),
            inverse_powers,
        )

    def read_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a ``SPANS_SCHEMA`` column to batch-level start and end word offsets."""
        text_offsets = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        flat = spans.flatten()
        return (
            flat.field("start").to_numpy() + text_offsets,
            flat.field("end").to_numpy() + text_offsets,
        )

    def merge_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the spans and merge overlapping or adjacent ones within each text."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            np.diff(self.text_of(starts)) > 0
        )
        return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]

    def write_spans(
        self, starts: np.ndarray, ends: np.ndarray, **fields
    ) -> pa.ListArray:
        """Convert sorted batch-level spans to a ``SPANS_SCHEMA`` column with any extra fields."""
        text_ids = self.text_of(starts)
        text_offsets = self.bounds[text_ids]
        spans = ragged.to_struct_array(
            start=starts - text_offsets, end=ends - text_offsets, **fields
        )
        return ragged.to_list_array(
            ragged.parent_indices_to_offsets(text_ids, len(self.counts)), spans
        )


class WordCache:
    """Memoize an expensive per-word function for about ``capacity`` words.

    When full, the cache evicts its newest half, since common words tend to be inserted first.
    Long words rarely recur and are not cached.
    """

    def __init__(self, compute: Callable[[list[bytes]], list], capacity: int = 500_000):
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def __call__(self, words: list[bytes]) -> list:
        """Return the values for distinct ``words``, computing any cache misses."""
        if len(self._known) >= self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        missing = [word for word in words if word not in self._known]
        self._known.update(zip(missing, self._compute(missing), strict=True))
        values = list(map(self._known.__getitem__, words))
        for word in missing:
            if len(word) > _MAX_CACHED_WORD_LENGTH:
                del self._known[word]
        return values
