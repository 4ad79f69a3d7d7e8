"""Group near-duplicate documents with MinHash and keep one document per group."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.minhash import MinHash
from platewatch.llm.scratch import checkpoint_and_coalesce, scratch_tables
from platewatch.llm.similarity import cluster_similar_spans
from platewatch.llm.texts import TEXT_KEY, select_keyed_texts
from platewatch.llm.words import Words
from platewatch.operators.execution import materialize
from platewatch.operators.joins import join_lookup


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace and ASCII-lowercased. Two documents are linked if their
    full shingle sets meet the ``minhash`` similarity threshold. ``component_id`` is the smallest
    id in the connected component and identifies the document that is kept.

    Null, empty and blank texts have no shingles or links, and long texts are not truncated. Rows
    with a null id have no links, get a null component and are kept. Duplicate rows get identical
    results, while different texts that share an id are evaluated separately. Only ``doc_id`` and
    ``text`` are read, and empty input produces an empty result.
    """
    return _compute_groups(docs, minhash).drop("version")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, with all their columns.

    Rows with the same id and text are deduplicated to the one whose JSON serialization sorts first.
    Different texts that share an id are kept or dropped independently.
    """
    key_counts = (
        _compute_groups(docs, minhash)
        .dropna(subset="doc_id")
        .groupBy(*TEXT_KEY, "kept")
        .count()
    )
    duplicates = checkpoint_and_coalesce(key_counts.filter("NOT kept OR count > 1"))
    keyed_rows = select_keyed_texts(docs, F.struct("*").alias("row")).drop("text")
    deduped = join_lookup(
        keyed_rows, duplicates.select(*TEXT_KEY), TEXT_KEY, "left_anti"
    )
    repeated_keys = duplicates.filter("kept").select(*TEXT_KEY)
    if repeated_keys.count():
        by_key = join_lookup(keyed_rows, repeated_keys, TEXT_KEY, "left_semi").groupBy(
            *TEXT_KEY
        )
        deduped = deduped.unionByName(
            by_key.agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
    return deduped.select("row.*").to(docs.schema.toNullable())


def _compute_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    with scratch_tables(docs.sparkSession, "near-duplicates") as save:
        groups = cluster_similar_spans(
            select_keyed_texts(docs), _full_text_spans, minhash, save
        ).select(
            *TEXT_KEY,
            F.col("size").alias("n_shingles"),
            F.col("first_doc_id").alias("component_id"),
            F.col("doc_id").eqNullSafe(F.col("first_doc_id")).alias("kept"),
        )
        return materialize(groups)


def _full_text_spans(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.arange(len(words.counts)), words.bounds[:-1], words.bounds[1:]
