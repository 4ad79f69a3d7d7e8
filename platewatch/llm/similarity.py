"""Cluster near-duplicate text spans, such as whole documents or paragraphs, with MinHash LSH.

1. Compute a fingerprint and MinHash band keys for each span in one pass over the texts.
2. Deduplicate spans with identical shingle sets, keeping the first as their *representative*.
3. Bucket representatives by band key. Each bucket's best-connected member is its *leader*. Buckets
   with the same leader form one *candidate group*, so a span is not processed once per band.
4. Re-read only the spans in candidate groups, for ``verification`` to confirm matching pairs.
5. Compute the clusters as the connected components of the verified pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.llm import ragged
from platewatch.llm.groups import with_group_aggregates
from platewatch.llm.minhash import MinHash, ShingleSets
from platewatch.llm.scratch import SaveFn, checkpoint_and_coalesce
from platewatch.llm.stars import star_components
from platewatch.llm.texts import TEXT_KEY, join_findings
from platewatch.llm.verification import verify_candidate_pairs
from platewatch.llm.words import Words, text_function
from platewatch.operators.joins import join_lookup

# Returns the spans of a batch in order, as arrays of text indices and start and end word offsets.
SpanFinder = Callable[[Words], tuple[np.ndarray, np.ndarray, np.ndarray]]

_SKETCHES_SCHEMA = """array<struct<
    start: bigint, end: bigint, size: bigint, fingerprint: binary, bands: array<bigint>>>"""
_SHINGLE_SETS_SCHEMA = """array<struct<
    id: bigint, leads: boolean, shingles: array<bigint>, signature: array<int>>>"""


def cluster_similar_spans(
    texts: DataFrame, find_spans: SpanFinder, minhash: MinHash, save: SaveFn
) -> DataFrame:
    """Return one row per span of ``select_keyed_texts`` output, with the first span of its cluster.

    The columns are ``TEXT_KEY``, the word offsets ``start`` and ``end``, the shingle set ``size``,
    ``first_doc_id`` and ``first_start``. A span with no words or a null ``doc_id`` is a singleton
    cluster. The result reads from tables written by ``save``.
    """
    spans = save(_compute_sketches(texts, find_spans, minhash))
    span_key = F.struct("doc_id", "start", "id")
    is_eligible = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    eligible = spans.filter(is_eligible)

    span_nodes = with_group_aggregates(
        eligible.drop("bands"), "fingerprint", original=F.min(span_key)
    )
    span_nodes = save(
        span_nodes.drop("fingerprint").withColumn("node", F.col("original.id"))
    )
    duplicate_ids = span_nodes.filter(F.col("id") != F.col("node")).select("id")
    representatives = join_lookup(
        eligible.select("id", "bands"), duplicate_ids, ["id"], "left_anti"
    )

    candidate_groups = checkpoint_and_coalesce(
        _build_candidate_groups(representatives, save)
    )
    leader_flags = candidate_groups.groupBy("id").agg(
        F.bool_or(F.col("id") == F.col("leader")).alias("leads")
    )
    candidates = checkpoint_and_coalesce(
        span_nodes.join(leader_flags, "id").drop("original")
    )
    shingle_sets = _build_shingle_sets(texts, candidates, minhash, save)
    components = star_components(
        verify_candidate_pairs(candidate_groups, shingle_sets, minhash)
    )

    matched = checkpoint_and_coalesce(candidates.join(components, "node"))
    first_spans = with_group_aggregates(
        matched, "component", first=F.min(span_key)
    ).select("node", "first")
    clusters = join_lookup(span_nodes, first_spans, ["node"], "left")

    def select_output(df: DataFrame, first_span) -> DataFrame:
        first_cols = (
            first_span[name].alias(f"first_{name}") for name in ("doc_id", "start")
        )
        return df.select(*TEXT_KEY, "start", "end", "size", *first_cols)

    singletons = select_output(spans.filter(~is_eligible), span_key)
    return select_output(clusters, F.coalesce("first", "original")).union(singletons)


def _compute_sketches(
    texts: DataFrame, find_spans: SpanFinder, minhash: MinHash
) -> DataFrame:
    """Compute a sketch for each span, with an ``id`` that is unique once the result is saved."""

    def sketch_batch(batch: list[bytes]) -> pa.Array:
        words = Words(batch)
        text_indices, starts, ends = find_spans(words)
        shingle_sets = ShingleSets(minhash, words, starts, ends)
        sketches = ragged.to_struct_array(
            start=starts - words.bounds[text_indices],
            end=ends - words.bounds[text_indices],
            size=shingle_sets.sizes,
            fingerprint=shingle_sets.fingerprints(),
            bands=shingle_sets.band_keys(),
        )
        return ragged.to_list_array(
            ragged.parent_indices_to_offsets(text_indices, len(batch)), sketches
        )

    sketches_col = text_function(texts.sparkSession, sketch_batch, _SKETCHES_SCHEMA)(
        "text"
    )
    spans = texts.select(*TEXT_KEY, F.inline(sketches_col))
    return spans.withColumn("id", F.monotonically_increasing_id())


def _build_candidate_groups(representatives: DataFrame, save: SaveFn) -> DataFrame:
    """Return ``(leader, id)`` rows such that any two spans sharing a bucket also share a leader.

    Among variants of one text, the one in the largest buckets is the most similar to the rest.
    Using it as the leader resolves most variants with a single comparison each.
    """
    bucket_entries = representatives.select("id", F.explode("bands").alias("bucket"))
    collisions = with_group_aggregates(
        bucket_entries, "bucket", members=F.count("*")
    ).filter("members > 1")
    weight = F.sum("members").over(Window.partitionBy("id"))
    weighted = save(collisions.select("bucket", "id", weight.alias("weight")))
    with_leaders = with_group_aggregates(
        weighted, "bucket", best=F.max(F.struct("weight", "id"))
    )
    return with_leaders.select(F.col("best.id").alias("leader"), "id").distinct()


def _build_shingle_sets(
    texts: DataFrame, spans: DataFrame, minhash: MinHash, save: SaveFn
) -> DataFrame:
    """Save and return one row per span with ``id``, ``leads``, ``shingles`` and ``signature``."""

    def shingle_batch(batch: list[bytes], batch_spans: pa.ListArray) -> pa.Array:
        words = Words(batch)
        shingle_sets = ShingleSets(minhash, words, *words.read_spans(batch_spans))
        records = ragged.to_struct_array(
            id=batch_spans.flatten().field("id"),
            leads=batch_spans.flatten().field("leads"),
            shingles=shingle_sets.shingles(),
            signature=shingle_sets.signatures(),
        )
        return ragged.to_list_array(
            ragged.lengths_to_offsets(batch_spans.value_lengths().to_numpy()), records
        )

    spans_agg = F.collect_list(F.struct("id", "leads", "start", "end")).alias("wanted")
    texts_with_spans = join_findings(
        texts, checkpoint_and_coalesce(spans.groupBy(*TEXT_KEY).agg(spans_agg))
    )
    shingles_col = text_function(
        texts.sparkSession, shingle_batch, _SHINGLE_SETS_SCHEMA
    )("text", "wanted")
    shingles_df = save(texts_with_spans.select(F.inline(shingles_col)))
    # Duplicate input rows produce duplicate shingle sets, which would fan out in downstream joins.
    return (
        shingles_df
        if shingles_df.count() == spans.count()
        else save(shingles_df.dropDuplicates(["id"]))
    )
