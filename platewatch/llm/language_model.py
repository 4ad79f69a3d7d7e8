"""Language identification model: one multinomial over hashed byte trigrams per language."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm import ragged
from platewatch.llm.words import BATCH_BYTES, Words, to_bytes_list
from platewatch.session import ship_package

MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())


class LanguageModel(NamedTuple):
    """The sorted ``languages`` and the log probability of each hash bucket per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihoods indexed by (text, language) and the trigram count per text."""
        buckets, counts = _hash_trigrams(texts)
        text_indices = ragged.parent_indices(counts)
        sums = [
            np.bincount(text_indices, log_probs[buckets], len(texts))
            for log_probs in self.log_probabilities
        ]
        return np.column_stack(sums), counts


def fit_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit the model by counting ``text`` trigrams per ``lang``, skipping rows missing either value.

    If there are no labelled rows, the model's only language is ``und`` (undetermined).
    """
    labelled = docs.select(F.lower("lang").alias("lang"), "text").filter(
        "lang <> '' AND text <> ''"
    )
    language_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages do not fit one model")
    languages = languages or ["und"]
    n_cells = len(languages) << _BUCKET_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, np.int64)
        for batch in batches:
            texts, language_indices = (
                to_bytes_list(batch["text"]),
                batch["number"].to_numpy(),
            )
            for batch_slice in ragged.batch_slices_by_length(
                [len(text) for text in texts], BATCH_BYTES
            ):
                buckets, counts = _hash_trigrams(texts[batch_slice])
                np.add.at(
                    totals,
                    np.repeat(language_indices[batch_slice] << _BUCKET_BITS, counts)
                    + buckets,
                    1,
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    ship_package(docs.sparkSession)
    language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    indexed = labelled.select(language_index.alias("number"), "text")
    totals = (
        indexed.mapInArrow(count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    counts = np.full(n_cells, smoothing)
    cell_indices, cell_counts = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    counts[cell_indices] += cell_counts
    counts = counts.reshape(len(languages), -1)
    return LanguageModel(
        languages, np.log(counts / counts.sum(1, keepdims=True), dtype=np.float32)
    )


def _hash_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return trigram hash buckets for the space-delimited words and the trigram count per text."""
    words = Words(texts, _NON_LETTER_BYTES)
    joined_words, space_offsets = words.spaced()
    data = np.frombuffer(joined_words, np.uint8).astype(np.uint32)
    text_offsets = space_offsets[words.bounds]
    hashes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)
    counts = np.maximum(np.diff(text_offsets) - 1, 0)
    return (hashes >> 32 - _BUCKET_BITS)[
        ragged.concat_ranges(text_offsets[:-1], counts)
    ], counts
