"""Find passages that also appear verbatim in a document with a smaller id.

Grouping every window of every text would shuffle one row per word, so texts are winnowed first
(Schleimer, Wilkerson and Aiken, SIGMOD 2003). A window's *anchor* is the minimum hash of the
shorter n-grams it contains. Identical windows have the same anchor, and adjacent windows usually
share one. Only windows whose anchor occurs in multiple documents are compared, which introduces no
false negatives. Exact copies of an earlier text, the most common case, are detected first and
excluded from the window comparison.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm import ragged
from platewatch.llm.groups import with_group_aggregates
from platewatch.llm.scratch import SaveFn, checkpoint_and_coalesce
from platewatch.llm.texts import TEXT_KEY, join_findings
from platewatch.llm.words import Words, text_function
from platewatch.operators.joins import join_lookup


def find_repeated_passages(texts: DataFrame, min_words: int, save: SaveFn) -> DataFrame:
    """Return ``TEXT_KEY``, ``start`` and ``end`` of duplicate spans at least ``min_words`` long."""
    winnowed = save(_winnow_texts(texts.filter(F.col("doc_id").isNotNull()), min_words))
    duplicates = checkpoint_and_coalesce(
        _filter_later_occurrences(winnowed.drop("anchors"), "digest")
    )
    originals = join_lookup(
        winnowed, duplicates.select(*TEXT_KEY), TEXT_KEY, "left_anti"
    )

    candidates = join_findings(
        texts, checkpoint_and_coalesce(_find_shared_anchors(originals))
    )
    windows = save(_hash_anchored_windows(candidates, min_words))
    spans = _merge_consecutive_windows(
        _filter_later_occurrences(windows, "hash"), min_words
    )
    return spans.union(duplicates.select(*TEXT_KEY, F.lit(0), "n_words"))


def _filter_later_occurrences(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` also occurs in a document with a smaller id."""
    with_first_id = with_group_aggregates(df, key, first_doc_id=F.min("doc_id"))
    return with_first_id.filter(F.col("doc_id") > F.col("first_doc_id"))


def _merge_consecutive_windows(windows: DataFrame, window_size: int) -> DataFrame:
    """Merge each text's windows with consecutive start offsets into spans."""
    grouped = windows.groupBy(*TEXT_KEY).agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )

    def find_boundaries(direction: int) -> Column:
        return F.array_except(
            "starts", F.transform("starts", lambda start: start - direction)
        )

    spans = F.zip_with(
        find_boundaries(-1),
        find_boundaries(+1),
        lambda first, last: F.struct(
            first.alias("start"), (last + window_size).alias("end")
        ),
    )
    return grouped.select(*TEXT_KEY, F.inline(spans))


def _winnow_texts(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ``TEXT_KEY``, ``n_words``, ``digest`` and ``anchors`` for each text.

    Texts with fewer than ``window_size`` words are dropped.
    """

    def winnow(batch: list[bytes]) -> pa.Array:
        words = Words(batch)
        text_idx, _, anchors = _sliding_windows(words, window_size)
        is_new_anchor = (np.diff(text_idx, prepend=-1) > 0) | (
            anchors != np.roll(anchors, 1)
        )
        offsets = ragged.parent_indices_to_offsets(text_idx[is_new_anchor], len(batch))
        return ragged.to_struct_array(
            n_words=words.counts,
            digest=pa.array(map(xxhash.xxh3_128_digest, batch), pa.binary()),
            anchors=ragged.to_list_array(offsets, anchors[is_new_anchor]),
        )

    result_type = "struct<n_words: long, digest: binary, anchors: array<long>>"
    result_col = text_function(texts.sparkSession, winnow, result_type)("text").alias(
        "found"
    )
    winnowed = texts.select(*TEXT_KEY, result_col).select(*TEXT_KEY, "found.*")
    return winnowed.filter(F.col("n_words") >= window_size)


def _find_shared_anchors(winnowed: DataFrame) -> DataFrame:
    """Return ``TEXT_KEY`` and ``anchors`` shared with other documents, omitting texts with none."""
    anchors = winnowed.select(*TEXT_KEY, F.explode("anchors").alias("anchor"))
    id_ranges = with_group_aggregates(
        anchors, "anchor", low=F.min("doc_id"), high=F.max("doc_id")
    )
    by_text = id_ranges.filter("low < high").groupBy(*TEXT_KEY)
    return by_text.agg(F.collect_set("anchor").alias("anchors"))


def _hash_anchored_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ``start`` and ``hash`` for each window whose anchor is in the text's ``anchors``."""

    def hash_windows(batch: list[bytes], shared_anchors: pa.ListArray) -> pa.Array:
        words = Words(batch)
        text_idx, starts, anchors = _sliding_windows(words, window_size)
        is_shared = pc.is_in(anchors, shared_anchors.flatten()).to_numpy(
            zero_copy_only=False
        )
        text_idx = text_idx[is_shared]
        starts = starts[is_shared]
        windows = ragged.to_struct_array(
            start=starts - words.bounds[text_idx],
            hash=words.hashes(starts, window_size).view(np.int64),
        )
        return ragged.to_list_array(
            ragged.parent_indices_to_offsets(text_idx, len(batch)), windows
        )

    hash_udf = text_function(
        texts.sparkSession, hash_windows, "array<struct<start: long, hash: long>>"
    )
    return texts.select(*TEXT_KEY, F.inline(hash_udf("text", "anchors")))


def _sliding_windows(
    words: Words, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and anchor of each window of ``window_size`` words."""
    words_covered = max(1, 2 * window_size // 5)
    minima = words.hashes(
        np.arange(len(words) - words_covered + 1), words_covered
    ).view(np.int64)
    ngrams_covered = 1
    while words_covered < window_size:
        step = min(ngrams_covered, window_size - words_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        words_covered = words_covered + step
        ngrams_covered = ngrams_covered + step
    window_counts = np.maximum(words.counts - window_size + 1, 0)
    starts = ragged.concat_ranges(words.bounds[:-1], window_counts)
    return ragged.parent_indices(window_counts), starts, minima[starts]
