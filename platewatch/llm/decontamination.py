"""Detect benchmark contamination by n-gram overlap, using a Wu-Manber search in each task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm import ragged
from platewatch.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    SPANS_SCHEMA,
    Words,
    text_function,
)
from platewatch.llm.wu_manber import WuManber
from platewatch.operators.execution import materialize, union_all
from platewatch.operators.joins import join_lookup

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# Approximate limit on the benchmark bytes broadcast per search. Does not affect results.
BENCHMARK_BYTES_CONF = "spark.platewatch.llm.benchmarkBytes"

_HITS_SCHEMA = (
    f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)
# Byte-length bucket boundaries. Buckets are searched separately so that short patterns do not
# limit the shift distance for longer ones.
_LENGTH_CLASSES = (8, 16, 32)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` per row.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased. An
    n-gram is ``ngram_size`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or
    the entire item if it is shorter. ``spans`` cover the ``n_hit`` words in matching n-grams, and
    ``item_ids`` lists the items those n-grams came from, sorted as strings. A document is
    contaminated if it has matches that cover at least ``threshold_percent`` % of its words.

    A null or empty document or item has no words, and long texts are never truncated. Each row is
    evaluated independently, regardless of its id. Item ids are deduplicated; a null id is omitted,
    but its text still matches. Other columns are not read. Empty ``docs`` yields no rows, and an
    empty ``benchmark`` yields no matches.

    The documents are not shuffled. A benchmark too large for a single broadcast is sharded, with
    one pass over the documents per shard.
    """
    shards = _shard_benchmark(benchmark)
    if len(shards) == 1:
        hits = docs.select("doc_id", _search(shards[0], ngram_size)).select(
            "doc_id", "hits.*"
        )
    else:
        hits_by_digest = _search_shards(docs, shards, ngram_size)
        hits = join_lookup(
            docs.select("doc_id", _text_digest()), hits_by_digest, ["digest"]
        ).drop("digest")
    with_counts = hits.withColumn("n_hit", _count_covered_words(F.col("spans")))
    is_contaminated = _is_contaminated(
        F.col("n_hit"), F.col("n_words"), threshold_percent
    )
    return with_counts.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that ``find_benchmark_overlaps`` flags as contaminated, keeping all columns."""
    shards = _shard_benchmark(benchmark)
    row = F.struct("*").alias("row")
    if len(shards) == 1:
        hits = docs.select(row, _search(shards[0], ngram_size)).select("row", "hits.*")
    else:
        hits_by_digest = _search_shards(docs, shards, ngram_size).filter(
            F.size("spans") > 0
        )
        hits = join_lookup(
            docs.select(row, _text_digest()), hits_by_digest, ["digest"], "left"
        )
    n_hit = F.coalesce(_count_covered_words(F.col("spans")), F.lit(0))
    return hits.filter(
        ~_is_contaminated(n_hit, F.col("n_words"), threshold_percent)
    ).select("row.*")


def _is_contaminated(n_hit: Column, n_words: Column, threshold_percent: int) -> Column:
    return (n_hit > 0) & (100 * n_hit >= threshold_percent * n_words)


def _count_covered_words(spans: Column) -> Column:
    word_indices = F.transform(
        spans, lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    return F.array_size(F.array_distinct(F.flatten(word_indices))).cast("long")


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")


def _shard_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into broadcast-sized shards."""
    max_bytes = int(
        benchmark.sparkSession.conf.get(BENCHMARK_BYTES_CONF, str(8 * 1024**2))
    )
    columns = F.col("item_id").cast("string"), F.col("text").cast("binary")
    items = benchmark.filter(F.col("text").isNotNull()).select(*columns).distinct()
    total_bytes = items.select(F.sum(F.octet_length("text") + 32)).first()[0] or 1
    n_shards = math.ceil(total_bytes / max_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    return [items.filter(shard_id == i) for i in range(n_shards)]


def _search(items: DataFrame, ngram_size: int) -> Column:
    """Return a ``hits`` column that matches the ``text`` column against one benchmark shard."""
    spark, table = items.sparkSession, items.toArrow()
    index = spark.sparkContext.broadcast(
        BenchmarkIndex(
            table["item_id"].to_pylist(), table["text"].to_pylist(), ngram_size
        )
    )
    return text_function(spark, lambda batch: index.value.hits(batch), _HITS_SCHEMA)(
        "text"
    ).alias("hits")


def _search_shards(
    docs: DataFrame, shards: list[DataFrame], ngram_size: int
) -> DataFrame:
    """Merge the hits from all shards by text ``digest``. Only one shard is in memory at a time."""
    shard_hits = union_all(
        materialize(docs.select(_text_digest(), _search(shard, ngram_size)))
        for shard in shards
    )
    merged_arrays = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(f"hits.{name}")))).alias(
            name
        )
        for name in ("spans", "item_ids")
    )
    return shard_hits.groupBy("digest").agg(
        F.max("hits.n_words").alias("n_words"), *merged_arrays
    )


class BenchmarkIndex:
    """An index of distinct benchmark n-grams. Patterns are space-padded to match whole words."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], ngram_size: int):
        words = Words(texts, ASCII_NON_ALPHANUMERIC)
        item_widths = np.minimum(words.counts, ngram_size)
        counts = np.where(item_widths > 0, words.counts - item_widths + 1, 0)
        start_words = ragged.concat_ranges(words.bounds[:-1], counts)
        item_indices = ragged.parent_indices(counts)
        ngrams = np.unique_all(words.hashes(start_words, item_widths[item_indices]))

        self._item_ids = item_ids
        self._items = item_indices[np.argsort(ngrams.inverse_indices)]
        self._item_bounds = ragged.lengths_to_offsets(ngrams.counts)
        self._widths = item_widths[item_indices[ngrams.indices]]

        (source, space_offsets), start_words = (
            words.spaced(),
            start_words[ngrams.indices],
        )
        starts = space_offsets[start_words]
        lengths = (
            space_offsets[start_words + self._widths] + 1 - space_offsets[start_words]
        )
        bucket_ids = np.digitize(lengths, _LENGTH_CLASSES)
        buckets = (
            np.flatnonzero(bucket_ids == bucket_id)
            for bucket_id in np.unique(bucket_ids)
        )
        self._searches = [
            (ngram_ids, WuManber(source, starts[ngram_ids], lengths[ngram_ids]))
            for ngram_ids in buckets
        ]

    def hits(self, batch: list[bytes]) -> pa.Array:
        """Return the word count, matched spans and matched item ids for each text."""
        words = Words(batch, ASCII_NON_ALPHANUMERIC)
        starts, ngram_ids = self._occurrences(words)
        item_ids = [set() for _ in batch]
        for text_index, ngram_id in set(
            zip(words.text_of(starts).tolist(), ngram_ids.tolist())
        ):
            item_indices = self._items[
                self._item_bounds[ngram_id] : self._item_bounds[ngram_id + 1]
            ]
            item_ids[text_index].update(self._item_ids[i] for i in item_indices)
        return ragged.to_struct_array(
            n_words=words.counts,
            spans=words.write_spans(
                *words.merge_spans(starts, starts + self._widths[ngram_ids])
            ),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        )

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and n-gram id of each match contained in a single text."""
        text, space_offsets = words.spaced()
        starts = ngram_ids = np.zeros(0, np.int64)
        for bucket_ngram_ids, matcher in self._searches:
            positions, pattern_indices = matcher.find(text)
            starts = np.append(starts, np.searchsorted(space_offsets, positions))
            ngram_ids = np.append(ngram_ids, bucket_ngram_ids[pattern_indices])
        in_same_text = words.text_of(starts) == words.text_of(
            starts + self._widths[ngram_ids] - 1
        )
        return starts[in_same_text], ngram_ids[in_same_text]
