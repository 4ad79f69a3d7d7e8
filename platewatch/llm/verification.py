"""Verify which members of an LSH bucket are similar, without enumerating all pairs.

Every comparison checks the MinHash signatures first and the full shingle sets second. Each member
is compared with the bucket leader, which is linear in the bucket size. Members that match the
leader (``tied``) are already connected. Only unmatched members still need to be compared with the
others, which happens in tiles of bounded size that each return a spanning forest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm import ragged
from platewatch.llm.groups import with_group_aggregates
from platewatch.llm.minhash import MinHash
from platewatch.llm.scratch import checkpoint_and_coalesce
from platewatch.operators.joins import join_salted

# Approximate number of shingles in each of a tile's two slices. Does not affect results.
SLICE_SHINGLES = "spark.platewatch.llm.sliceShingles"
# Minimum load assigned to a shingle set, which also bounds the number of sets per slice.
_LEAST_LOAD = 1000


def verify_candidate_pairs(
    buckets: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the buckets' similar pairs.

    ``buckets`` has ``leader`` and ``id``. ``sets`` has ``id``, ``shingles``, ``signature`` and
    ``leads``, which is true if the span is the leader of any bucket.
    """
    leaders = sets.filter("leads").drop("leads")
    sets = sets.drop("leads")
    members = checkpoint_and_coalesce(
        _compare_with_leaders(buckets, sets, leaders, minhash)
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, minhash)

    tiles = _deal_into_tiles(members, sets).groupBy("leader", "low_slice", "high_slice")
    leader_edges = members.filter("tied").select("leader", "id")
    return tiles.applyInArrow(find_edges, "a long, b long").union(leader_edges)


def _compare_with_leaders(
    buckets: DataFrame, sets: DataFrame, leaders: DataFrame, minhash: MinHash
) -> DataFrame:
    members = buckets.filter(F.col("id") != F.col("leader")).join(sets, "id")
    leaders = leaders.toDF("leader", "leader_shingles", "leader_signature")
    equal_hashes = F.zip_with("signature", "leader_signature", lambda a, b: a == b)
    signatures_agree = (
        F.size(F.array_remove(equal_hashes, False)) >= minhash.least_agreement
    )
    intersection_size = F.size(F.array_intersect("shingles", "leader_shingles")).cast(
        "long"
    )
    matches_leader = signatures_agree & minhash.is_similar(
        intersection_size, F.size("shingles"), F.size("leader_shingles")
    )
    load = F.greatest(F.size("shingles"), F.lit(_LEAST_LOAD))
    return join_salted(members, leaders, ["leader"]).select(
        "leader", "id", matches_leader.alias("tied"), load.alias("load")
    )


def _deal_into_tiles(guests: DataFrame, sets: DataFrame) -> DataFrame:
    """Hash members into matched and unmatched slices; pair each unmatched slice with all slices."""
    limit = int(guests.sparkSession.conf.get(SLICE_SHINGLES, "500000"))
    matches_leader = F.col("tied")

    def sum_load(condition: Column) -> Column:
        return F.sum(F.when(condition, F.least("load", F.lit(limit))).otherwise(0))

    sized_df = with_group_aggregates(
        guests,
        "leader",
        guests=F.count("*"),
        loose_load=sum_load(~matches_leader),
        tied_load=sum_load(matches_leader),
    )
    unmatched_slices = F.ceil(sized_df.loose_load / limit)
    matched_slices = F.ceil(sized_df.tied_load / limit)
    id_hash = F.xxhash64("id")
    slice_id = F.when(
        matches_leader, unmatched_slices + F.pmod(id_hash, matched_slices)
    ).otherwise(F.pmod(id_hash, unmatched_slices))
    num_partners = F.when(matches_leader, unmatched_slices).otherwise(
        unmatched_slices + matched_slices
    )
    sliced_df = sized_df.filter("loose_load > 0 AND guests > 1").select(
        "leader", "id", "tied", slice_id.alias("slice"), num_partners.alias("partners")
    )
    partner_slice = F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    tile_keys = {
        "low_slice": F.least("slice", "partner"),
        "high_slice": F.greatest("slice", "partner"),
    }
    replicated_df = sliced_df.join(sets, "id").withColumn("partner", partner_slice)
    return replicated_df.withColumns(tile_keys).drop("partner", "partners")


def _find_tile_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare low-slice members with high-slice members, skipping already connected pairs."""
    ids, slices, matches_leader = (
        tile[name].to_numpy() for name in ("id", "slice", "tied")
    )
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    codes = shingles.flatten().dictionary_encode().indices.to_numpy()
    offsets = ragged.lengths_to_offsets(sizes)
    last_seen_in = np.full(len(codes), -1)

    components = np.where(matches_leader, tile["leader"].to_numpy(), ids)
    pending = slices == tile["high_slice"][0].as_py()
    for member in np.flatnonzero(slices == tile["low_slice"][0].as_py()):
        pending[member] = False
        candidates = np.flatnonzero(pending & (components != components[member]))
        equal_hashes = signatures[candidates] == signatures[member]
        signatures_agree = (
            np.count_nonzero(equal_hashes, axis=1) >= minhash.least_agreement
        )
        candidates = candidates[signatures_agree]
        equal_hashes = equal_hashes[signatures_agree]
        if not len(candidates):
            continue
        last_seen_in[codes[offsets[member] : offsets[member + 1]]] = member
        is_shared = (
            last_seen_in[
                codes[ragged.concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == member
        )
        intersection_sizes = np.add.reduceat(
            is_shared, ragged.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_similar = minhash.is_similar(
            intersection_sizes, sizes[member], sizes[candidates]
        )
        # Require a common band for deterministic results: other pairs don't always share a bucket.
        equal_by_band = equal_hashes[is_similar].reshape(
            -1, minhash.bands, minhash.band_rows
        )
        matches = candidates[is_similar][equal_by_band.all(axis=2).any(axis=1)]
        components[np.isin(components, components[matches])] = components[member]
    return pa.table({"a": ids[components != ids], "b": components[components != ids]})
