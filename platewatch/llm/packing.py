"""Bin-pack document pieces into fixed-length training sequences without splitting any piece."""

import math
from bisect import bisect_left, insort
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.scratch import saved
from platewatch.operators.joins import join_lookup

# sequence_id = shard * _IDS_PER_SHARD + the sequence's index within the shard.
_IDS_PER_SHARD = 2**32


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 25_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, and ``place`` packs each
    shard. Shards follow the length distribution of the corpus, so the overhead compared with global
    packing is about one sequence per shard. Only ids and lengths are sent to Python workers.

    Every row is assigned exactly once, including duplicates and rows with a null id. Ties in length
    are broken by ``doc_id`` and ``piece``. Other columns pass through, but existing ``sequence_id``
    and ``offset`` columns are overwritten. Empty input produces an empty result; a length over
    ``capacity`` raises an error.
    """
    input_row = F.struct("*").alias("row")
    with_row_ids = pieces.select(
        input_row, F.monotonically_increasing_id().alias("number")
    )
    materialized = saved(with_row_ids, "pieces")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "number")]
        )
        bin_ids, offsets = place(shard["length"].to_numpy().tolist(), capacity)
        base_id = shard["shard"][0].as_py() * _IDS_PER_SHARD
        sequence_ids = [base_id + bin_id for bin_id in bin_ids]
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    keys = materialized.select("number", "row.doc_id", "row.piece", "row.length")
    by_shard = _assign_shards(keys, shard_pieces).groupBy("shard")
    assignments = by_shard.applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    output_row = F.col("row")
    for name in ("sequence_id", "offset"):
        output_row = output_row.withField(name, F.col(name))
    return (
        materialized.join(assignments, "number")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _assign_shards(keys: DataFrame, shard_pieces: int) -> DataFrame:
    """Assign shards by hashing piece ids, so the result is independent of input partitioning.

    Only a heavily duplicated id can skew a shard. Rows in a skewed shard are rehashed by row id.
    """
    num_shards = F.lit(max(1, math.ceil(keys.count() / shard_pieces)))
    sharded = keys.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece"), num_shards)
    )
    skewed_shards = (
        sharded.groupBy("shard").count().filter(F.col("count") > 2 * shard_pieces)
    )
    rehashed_shard = F.when(
        F.col("count").isNotNull(), F.pmod(F.xxhash64("number"), num_shards)
    )
    with_skew_counts = join_lookup(sharded, skewed_shards, ["shard"], "left")
    return with_skew_counts.withColumn(
        "shard", F.coalesce(rehashed_shard, "shard")
    ).drop("count")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one row per sequence from packed ``tokenize_into_pieces`` output.

    Returns ``sequence_id``, the concatenated token ``ids`` and the ``pieces`` metadata.
    """
    piece = F.struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda entry: entry.dropFields("ids")).alias("pieces"),
    )


def place(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items into bins and return each item's bin index and offset within that bin.

    A bin fits at most two items larger than a third of its capacity, so those are paired first.
    The remaining items are packed using best-fit decreasing.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece of {max(lengths)} tokens cannot fit into {capacity}")
    longest_first = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    large_items = [item for item in longest_first if 3 * lengths[item] > capacity]
    bin_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def assign_to_bin(item: int, bin_id: int) -> None:
        if bin_id == len(bin_loads):
            bin_loads.append(0)
        bin_ids[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]

    for bin_id, items in enumerate(_pair_large_items(large_items, lengths, capacity)):
        for item in items:
            assign_to_bin(item, bin_id)

    free_space = sorted(
        (capacity - load, bin_id) for bin_id, load in enumerate(bin_loads)
    )
    for item in longest_first[len(large_items) :]:
        best_fit = bisect_left(free_space, (lengths[item], 0))
        bin_id = (
            free_space.pop(best_fit)[1]
            if best_fit < len(free_space)
            else len(bin_loads)
        )
        assign_to_bin(item, bin_id)
        insort(free_space, (capacity - bin_loads[bin_id], bin_id))
    return bin_ids, offsets


def _pair_large_items(
    longest_first: list[int], lengths: list[int], capacity: int
) -> list[list[int]]:
    """Greedily pair each item with the longest unpaired item that fits, maximizing pair count."""
    remaining = deque(longest_first)
    candidates = []
    groups = []
    while remaining or candidates:
        item = remaining.popleft() if remaining else candidates.pop()
        # Items are processed in decreasing length order, so earlier candidates still fit.
        while remaining and lengths[item] + lengths[remaining[-1]] <= capacity:
            candidates.append(remaining.pop())
        groups.append([item, candidates.pop()] if candidates else [item])
    return groups
