"""Add per-key aggregates to every row, handling heavily skewed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 4
# A key is hot if its row count exceeds the average rows per task divided by this value.
_KEYS_PER_TASK = 2


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over rows with the same non-null ``key``.

    Non-skewed keys use a window function with one shuffle. Rows with hot keys are not shuffled:
    they are pre-aggregated, and the results (at most two per shuffle partition) are broadcast
    back. ``df`` should be materialized, since it is first sampled to detect hot keys. Sampling
    only affects the execution strategy for a key, never the result.
    """
    window = Window.partitionBy(key)
    window_cols = {name: expr.over(window) for name, expr in aggregates.items()}
    hot_hashes = _find_hot_key_hashes(df.select(F.xxhash64(key).alias("hash")))
    if not hot_hashes:
        return df.withColumns(window_cols)
    is_hot = F.xxhash64(key).isin(hot_hashes)
    skewed = df.filter(is_hot)
    skewed_aggregates = skewed.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    non_skewed = df.filter(~is_hot).withColumns(window_cols)
    return non_skewed.unionByName(skewed.join(F.broadcast(skewed_aggregates), key))


def _find_hot_key_hashes(hashes: DataFrame) -> list[int]:
    max_hot_keys = _KEYS_PER_TASK * int(
        hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = hashes.sample(_SAMPLE_FRACTION, seed=1).rollup("hash").count()
    candidates = counts.filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    top_counts = dict(
        candidates.orderBy(F.desc("count"), "hash").take(max_hot_keys + 1)
    )
    sample_size = top_counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count * max_hot_keys > sample_size
    ]
