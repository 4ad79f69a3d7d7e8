"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.operators.execution import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
)
from platewatch.session import rows_per_task

# Hot keys are detected by sampling. Less frequent keys are left to Spark's own skew handling.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MAX_HOT_KEYS = 256


class Split(NamedTuple):
    """Rows with and without a matching key in another table."""

    matched: DataFrame
    others: DataFrame


def split_by_key(rows: DataFrame, table: DataFrame, key: list[str]) -> Split:
    """Split ``rows`` by whether their key exists in ``table``. Assumes ``rows`` has no hot keys.

    Use this to process only the few affected rows of a large table. ``rows`` is not shuffled
    as long as the distinct keys of ``table`` are small enough to broadcast.
    """
    keys = broadcast_if_small(materialize(table.select(*key).distinct()))
    return Split(rows.join(keys, key, "left_semi"), rows.join(keys, key, "left_anti"))


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str = "inner",
    costly_rows: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed join keys in ``rows``.

    ``table`` is materialized, then broadcast if it is within the session's threshold. Otherwise
    this falls back to ``join_salted``, materializing ``rows`` first if ``costly_rows`` is set.
    """
    table = materialize(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), on, how)
    return join_salted(materialize(rows) if costly_rows else rows, table, on, how)


def join_salted(
    rows: DataFrame, table: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its frequency.

    Matching rows of ``table`` are replicated for each salt value. Detecting hot keys takes an
    extra scan of ``rows``; the sample affects only the partitioning, never the result.
    """
    num_salts = _salts_per_key(rows, on)
    if num_salts is None:
        return rows.join(table.hint("merge"), on, how)
    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across retries.
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(*rows.columns, F.spark_partition_id()), num_salts)
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def partition_by_key(
    rows: DataFrame, key: list[str], row_count: int, common_keys: bool = False
) -> DataFrame:
    """Repartition by ``key`` into bounded-size partitions, given an approximate ``row_count``.

    Spark sizes tasks by compressed bytes, so millions of rows may end up in one hash table or sort.
    Downstream aggregations and joins on ``key`` need no further shuffle, unless ``common_keys`` is
    set and hot keys are detected. Those keys are salted as in ``join_salted``, and Spark merges
    their partial results afterwards.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(row_count / rows_per_task(spark))
    if num_partitions <= 1:
        return rows
    num_salts = _salts_per_key(rows, key) if common_keys else None
    salt_cols = [] if num_salts is None else [F.pmod(F.spark_partition_id(), num_salts)]
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key, *salt_cols
    )


def _salts_per_key(rows: DataFrame, on: list[str]) -> Column | None:
    """Return the number of salt buckets for each row's key, or None if there are no hot keys.

    Each bucket is sized to about a quarter of an average shuffle partition.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in on)
    )
    key_counts = (
        rows.select(key_hash.alias("key"))
        .sample(_SAMPLE_FRACTION, seed=1)
        .rollup("key")
        .count()
    )
    top_counts = dict(
        key_counts.orderBy(F.desc("count"), "key").take(_MAX_HOT_KEYS + 1)
    )
    sample_size = top_counts.pop(None, 0)
    map_entries = []
    for hash_value, count in top_counts.items():
        if count >= _MIN_SAMPLED_ROWS and count * num_partitions > sample_size / 2:
            map_entries += [
                F.lit(hash_value).cast("long"),
                F.lit(math.ceil(4 * num_partitions * count / sample_size)),
            ]
    if not map_entries:
        return None
    return F.coalesce(F.try_element_at(F.create_map(*map_entries), key_hash), F.lit(1))
