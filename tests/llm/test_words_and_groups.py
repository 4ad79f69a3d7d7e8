"""Test the helpers shared by multiple operators."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platewatch.llm import ragged
from platewatch.llm.groups import with_group_aggregates
from platewatch.llm.scratch import checkpoint_and_coalesce, scratch_tables
from platewatch.llm.stars import star_components
from platewatch.llm.words import WordCache, Words
from platewatch.session import shared_folder
from platewatch.sources.files import FileSystem
from tests.helpers import frame, collect_rows
from tests.llm.corpora import find_connected_components

TEXTS = st.text("aAbÉé \n\t\x0b\xa0", max_size=30).map(str.encode)
BATCHES = st.lists(TEXTS, min_size=1, max_size=5)


@given(BATCHES)
def test_words_match_builtin_split(batch):
    words = Words(batch)
    vocabulary, codes = words.encoded()
    expected = [word for text in batch for word in text.lower().split()]
    assert [vocabulary[code] for code in codes] == expected
    assert words.counts.tolist() == [len(text.split()) for text in batch]
    assert words.spaced()[0] == b" ".join([b"", *expected, b""])
    lengths = [
        len(line.split())
        for text in batch
        for line in text.split(b"\n")
        if line.split()
    ]
    assert np.diff(words.line_bounds()).tolist() == lengths


@given(BATCHES)
def test_ngram_hash_depends_only_on_words_and_order(batch):
    words = Words([*batch, b"One  two\nthree two one"])
    forward_hash, reversed_hash = words.hashes(words.bounds[-2] + np.array([0, 2]), 3)
    assert (
        Words([b"one two three"]).hashes(np.array([0]), 3)[0]
        == forward_hash
        != reversed_hash
    )


def test_batches_respect_size_limit_except_for_oversized_texts():
    slices = ragged.batch_slices_by_length([3, 3, 9, 0, 5, 1], 6)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 6)]


def test_full_cache_retains_earliest_words():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return list(map(len, words))

    cache = WordCache(compute_lengths, capacity=4)
    assert cache([b"a", b"bb", b"ccc", b"dddd"]) == [1, 2, 3, 4]
    assert cache([b"dddd", b"a"]) == [4, 1]
    assert cache_misses[4:] == [b"dddd"]


def test_aggregates_hot_key_without_partition_skew(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 3) key"
    )
    result = with_group_aggregates(df, "key", first=F.min("id"), size=F.count("*"))
    checks = result.selectExpr("key < 0", "size", "first = greatest(3 * key + 1, 0)")
    assert collect_rows(checks) == {
        (True, 20_000, True): 20_000,
        (False, 2, True): 40_000,
    }
    assert max(collect_rows(result, F.spark_partition_id()).values()) < 45_000
    assert len(collect_rows(result.filter("key < 0"), F.spark_partition_id())) == 6


def test_star_components_handles_chains_hubs_and_degenerate_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    edges_df = frame(
        spark, [*edges, *edges[:5], (7, None), (500, 500)], "a long, b long"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_rows(star_components(edges_df)) == Counter(expected.items())


def test_checkpoint_coalesces_small_partitions_and_preserves_rows(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(1000, numPartitions=6 * parallelism)
    checkpointed_df = checkpoint_and_coalesce(df)
    assert collect_rows(checkpointed_df) == collect_rows(df)
    assert parallelism <= checkpointed_df.rdd.getNumPartitions() <= 2 * parallelism


def test_scratch_tables_are_cleaned_up_on_error(spark):
    def list_scratch_dirs():
        root = shared_folder(spark)
        return [
            name
            for name in FileSystem(spark, root).names(root)
            if name.startswith("doomed")
        ]

    with pytest.raises(ZeroDivisionError), scratch_tables(spark, "doomed") as save:
        assert save(spark.range(3)).count() == 3 and list_scratch_dirs()
        raise ZeroDivisionError
    assert not list_scratch_dirs()
