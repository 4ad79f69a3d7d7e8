"""Remove duplicate text spans across a corpus, keeping the occurrence in the first document.

Paragraphs are matched by MinHash banding, verified by exact Jaccard similarity and clustered into
connected components, keeping the first paragraph of each. This finds near duplicates, but misses
passages embedded in a paragraph or crossing a paragraph boundary. A second pass therefore finds
exact repeats of word sequences, and the spans from both passes are removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm import ragged
from platewatch.llm.minhash import MinHash
from platewatch.llm.passages import find_repeated_passages
from platewatch.llm.scratch import checkpoint_and_coalesce, scratch_tables
from platewatch.llm.similarity import cluster_similar_spans
from platewatch.llm.texts import TEXT_KEY, select_keyed_texts, split_by_findings
from platewatch.llm.words import SPANS_SCHEMA, Words, text_function

MIN_WORDS = 50
PARAGRAPH_MINHASH = MinHash(hashes=100, miss=1e-3)


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, minhash: MinHash = PARAGRAPH_MINHASH
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed`` spans and ``n_removed_words`` per row.

    A paragraph is a line of at least ``min_words`` words, or a maximal run of shorter lines with
    at least that many in total. Near-duplicate paragraphs are removed in full. Exact repeats must
    also have at least ``min_words`` words. Words are split on ASCII whitespace and compared after
    ASCII lowercasing. The occurrence with the smallest ``doc_id`` is kept; ties between paragraphs
    go to the earliest. Spans are word offsets into the original text. Of the whitespace on either
    side of a removed span, the side with more line breaks is kept; nothing else changes.

    Null, empty and short texts, and rows with a null id, are returned unchanged. Long texts are
    searched in full. Identical rows get identical results and are not deduplicated against each
    other. Only ``doc_id`` and ``text`` are read, and empty input produces an empty result.
    """
    deduplicated = _deduplicate_text_column(
        select_keyed_texts(docs), min_words, minhash
    )
    zero = F.lit(0).cast("long")
    n_removed_words = F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id", "text", "removed", n_removed_words.alias("n_removed_words")
    )


def deduplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, minhash: MinHash = PARAGRAPH_MINHASH
) -> DataFrame:
    """Like ``remove_duplicate_spans``, but keep all input columns and drop rows it empties."""
    deduplicated = _deduplicate_text_column(
        select_keyed_texts(docs, F.struct("*").dropFields("text").alias("row")),
        min_words,
        minhash,
    )
    filtered = deduplicated.filter((F.size("removed") == 0) | (F.col("text") != ""))
    return filtered.select("row.*", "text").to(docs.schema.toNullable())


def _deduplicate_text_column(
    df: DataFrame, min_words: int, minhash: MinHash
) -> DataFrame:
    """Replace ``text`` and add ``removed``. Texts without duplicates are never sent to Python."""
    duplicate_spans = _find_duplicate_spans(
        df.select(*TEXT_KEY, "text"), min_words, minhash
    )
    candidates, unaffected = split_by_findings(df, duplicate_spans)
    remove_spans_udf = text_function(
        df.sparkSession, _remove_spans, f"struct<text: binary, removed: {SPANS_SCHEMA}>"
    )
    has_duplicates = F.col("spans").isNotNull()
    remaining_text = F.when(has_duplicates, F.col("cut.text").cast("string")).otherwise(
        F.col("text")
    )
    rewritten = (
        candidates.join(duplicate_spans, TEXT_KEY, "left")
        .withColumn(
            "cut", remove_spans_udf(F.when(has_duplicates, F.col("text")), "spans")
        )
        .withColumn("text", remaining_text)
        .select(*df.columns, "cut.removed")
    )
    return rewritten.unionByName(
        unaffected.withColumn("removed", F.array().cast(SPANS_SCHEMA))
    )


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, minhash: MinHash
) -> DataFrame:
    """Return ``TEXT_KEY`` and the ``spans`` to remove for each affected text. Spans may overlap."""
    spark = texts.sparkSession
    with scratch_tables(spark, "paragraphs") as save:
        clusters = cluster_similar_spans(
            texts, partial(_paragraph_spans, min_words=min_words), minhash, save
        )
        duplicates = clusters.filter("doc_id <> first_doc_id OR start <> first_start")
        paragraphs = checkpoint_and_coalesce(
            duplicates.select(*TEXT_KEY, "start", "end")
        )
    with scratch_tables(spark, "passages") as save:
        duplicate_spans = paragraphs.unionByName(
            find_repeated_passages(texts, min_words, save)
        )
        spans_agg = F.collect_set(F.struct("start", "end")).alias("spans")
        return checkpoint_and_coalesce(
            duplicate_spans.groupBy(*TEXT_KEY).agg(spans_agg)
        )


def _paragraph_spans(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find paragraph spans, splitting only around long lines so that short lines stay grouped."""
    line_offsets = words.line_bounds()
    is_long = np.diff(line_offsets) >= min_words
    boundaries = np.unique(
        np.concatenate(
            [words.bounds, line_offsets[:-1][is_long], line_offsets[1:][is_long]]
        )
    )
    is_paragraph = np.diff(boundaries) >= min_words
    starts = boundaries[:-1][is_paragraph]
    ends = boundaries[1:][is_paragraph]
    return words.text_of(starts), starts, ends


def _remove_spans(batch: list[bytes], spans: pa.ListArray) -> pa.Array:
    words = Words(batch, lower=False)
    starts, ends = words.merge_spans(*words.read_spans(spans))
    text_indices = words.text_of(starts)
    byte_ranges = np.stack([words.starts[starts], words.ends[ends - 1]], axis=1)
    byte_ranges -= words.text_starts[text_indices, None]
    ranges_by_text = np.split(
        byte_ranges, ragged.parent_indices_to_offsets(text_indices, len(batch))[1:-1]
    )
    texts = pa.array(map(_remove_byte_ranges, batch, ranges_by_text), pa.binary())
    return ragged.to_struct_array(text=texts, removed=words.write_spans(starts, ends))


def _remove_byte_ranges(text: bytes, cuts: np.ndarray) -> bytes:
    """Remove the byte ranges in ``cuts`` from ``text``. Each must start and end with a word."""
    boundaries = [0, *cuts.ravel().tolist(), len(text)]
    first, *rest = (
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
    parts = [first]
    for part in rest:
        before, after = parts[-1].rstrip(), part.lstrip()
        separators = parts[-1][len(before) :], part[: len(part) - len(after)]
        separator = (
            max(separators, key=lambda sep: sep.count(b"\n"))
            if before and after
            else b""
        )
        parts[-1:] = before, separator, after
    return b"".join(parts)
