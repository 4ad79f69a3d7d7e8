"""Deduplication to one row per key, selected by sort order.

These operators use aggregations, so partial aggregation leaves one row per key in each task
before the shuffle. A hot key with billions of rows therefore causes no shuffle skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_order(col_name: str) -> list[Column]:
    """Return sort expressions that put nulls last. By default, nulls sort first."""
    return [F.col(col_name).isNull(), F.col(col_name)]


def max_row_per_key(
    df: DataFrame, key: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Return the last row per key in ``order_by`` order, treating null keys as equal."""
    return _select_row_per_key(df, key, order_by, F.max)


def min_row_per_key(
    df: DataFrame, key: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Return the first row per key in ``order_by`` order, treating null keys as equal."""
    return _select_row_per_key(df, key, order_by, F.min)


def _select_row_per_key(
    df: DataFrame, key: list[str], order_by: list, agg_func
) -> DataFrame:
    # Break ties on the non-key columns so the result is deterministic across task retries.
    value_cols = [name for name in df.columns if name not in key]
    candidate = F.struct(F.struct(*order_by).alias("_order"), *value_cols)
    deduplicated = df.groupBy(*key).agg(agg_func(candidate).alias("_row"))
    return deduplicated.select(
        *(name if name in key else f"_row.{name}" for name in df.columns)
    )
