import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platewatch.llm.packing import assemble_sequences, pack_pieces, place
from platewatch.llm.tokens import ID_TYPE, tokenize_into_pieces
from tests.helpers import collect_rows
from tests.llm.corpora import documents, generate_text


def pack_and_check_bins(lengths, capacity):
    """Return the item lengths per bin, asserting that items are contiguous and within capacity."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(zip(*place(lengths, capacity), lengths)):
        assert offset == sum(bins[bin_id]) <= capacity - length
        bins[bin_id].append(length)
    return sorted(bins.values(), reverse=True)


def count_max_pairs(lengths, capacity):
    if not lengths:
        return 0
    first, *rest = lengths
    candidates = (i for i, length in enumerate(rest) if first + length <= capacity)
    pair_counts = (
        1 + count_max_pairs(rest[:i] + rest[i + 1 :], capacity) for i in candidates
    )
    return max([count_max_pairs(rest, capacity), *pair_counts])


@given(st.lists(st.integers(34, 100), max_size=9))
def test_large_items_are_paired_optimally(lengths):
    assert len(pack_and_check_bins(lengths, 100)) == len(lengths) - count_max_pairs(
        lengths, 100
    )


@given(st.lists(st.integers(1, 100)))
def test_no_two_bins_can_be_merged(lengths):
    totals = sorted(map(sum, pack_and_check_bins(lengths, 100)))
    assert sum(totals) == sum(lengths) and (
        len(totals) < 2 or totals[0] + totals[1] > 100
    )


def test_pairs_longest_fitting_items_and_fills_gaps_by_best_fit():
    assert pack_and_check_bins([60, 55, 45, 38, 70, 80, 19, 29, 2], 100) == [
        [80, 19],
        [70, 29],
        [60, 38, 2],
        [55, 45],
    ]
    with pytest.raises(ValueError, match="cannot fit"):
        place([101], 100)


def test_packing_overhead_is_negligible_for_realistic_lengths():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 4096 + 1 for _ in range(20_000)]
    assert len(pack_and_check_bins(lengths, 4096)) < 1.001 * sum(lengths) / 4096


@pytest.mark.parametrize(
    "file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_through_packed_sequences(spark, file, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    capacity = 64
    texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        "x" * 3000,
        generate_text("long", 30_000),
    ]
    texts += [
        "It's ^ a^b <|endoftext|>, e\u0301 \u0301 ΟΔΟΣ İ 12\xa034\u2003\x1c日本 's \0"
    ]
    texts += [generate_text(seed, seed) for seed in range(40)]
    pieces = tokenize_into_pieces(
        documents(spark, enumerate(texts)), path, capacity, 1, by_word
    )
    packed = pack_pieces(pieces, capacity, shard_pieces=400)

    restored = defaultdict(dict)
    for sequence in assemble_sequences(packed).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        ends = list(accumulate(piece.length for piece in sequence.pieces))
        assert [piece.offset for piece in sequence.pieces] == [0, *ends[:-1]]
        assert len(ids) == ends[-1] <= capacity
        for piece, end in zip(sequence.pieces, ends):
            restored[piece.doc_id][piece.piece * capacity] = ids[piece.offset : end]

    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        starts = range(0, len(ids), capacity)
        assert restored[doc_id] == {
            start: ids[start : start + capacity] for start in starts
        }
    assert packed.filter(F.col("start") != F.col("piece") * capacity).isEmpty()


def test_packs_duplicate_rows_and_null_ids(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, 0, 5), (None, 0, 5)]
    pieces = documents(spark, rows, "doc_id long, piece int, length long")
    packed = pack_pieces(pieces, capacity=10)
    assert packed.columns == [*pieces.columns, "sequence_id"]
    assert collect_rows(packed.drop("sequence_id", "offset")) == collect_rows(
        pieces.drop("offset")
    )
    assert collect_rows(packed, "sequence_id", "offset") == Counter(
        [(0, 0), (0, 5), (1, 0), (1, 5)]
    )


def test_skewed_doc_id_is_distributed_across_shards(spark):
    pieces = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) doc_id", "0 piece", "1L length"
    )
    shards = collect_rows(
        pack_pieces(pieces, capacity=10**6, shard_pieces=100), "sequence_id"
    )
    assert len(shards) == 30 and max(shards.values()) < 200 and shards.total() == 3000
