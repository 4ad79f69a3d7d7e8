"""Distributed row numbering and lag operators that scale to arbitrarily large groups.

A window function processes an entire group in one task. These operators use range partitioning
instead, so a large group can span multiple tasks.
"""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.operators.execution import array_literal, materialize
from platewatch.operators.joins import join_lookup
from platewatch.session import rows_per_task

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order_by: list[Column | str], output_col: str
) -> NumberedRows:
    """Add ``output_col``, a global 0-based row number in ``order_by`` order.

    The row number is the offset within the sorted partition plus the sizes of earlier partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0))),
    ]
    partition_offset = F.get(array_literal(offsets, "array<bigint>"), partition_id)
    row_number = partition_offset + F.col(output_col).bitwiseAND(
        2**_ROW_OFFSET_BITS - 1
    )
    return NumberedRows(
        sorted_df.withColumn(output_col, row_number), sum(sizes.values())
    )


def rank_within_group(
    df: DataFrame, group_col: str, order_by: list[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number within each non-null ``group_col`` value."""
    numbered = number_rows(df, [group_col, *order_by], output_col).rows
    group_offsets = numbered.groupBy(group_col).agg(F.min(output_col).alias("_first"))
    ranked = join_lookup(numbered, group_offsets, [group_col])
    return ranked.withColumn(output_col, F.col(output_col) - F.col("_first") + 1).drop(
        "_first"
    )


def with_lag_columns(
    df: DataFrame,
    group_col: str,
    order_by: list[Column | str],
    value: Column,
    lags: dict[str, int],
) -> DataFrame:
    """Add lags of ``value`` within each group. ``lags`` maps output column names to row offsets.

    The sorted rows are split into blocks, each overlapping the previous one by the maximum lag.
    """
    max_lag = max(lags.values())
    block_size = max(rows_per_task(df.sparkSession) // 16, max_lag)
    numbered = number_rows(df, [group_col, *order_by], "_place").rows
    primary_block = F.expr(f"_place div {block_size}")
    block_ids = F.sequence(
        primary_block, F.expr(f"(_place + {max_lag}) div {block_size}")
    )
    window = Window.partitionBy("_block", group_col).orderBy("_place")
    return (
        numbered.withColumn("_block", F.explode(block_ids))
        .withColumns(
            {name: F.lag(value, offset).over(window) for name, offset in lags.items()}
        )
        .filter(F.col("_block") == primary_block)
        .drop("_block", "_place")
    )


def find_consecutive_runs(
    df: DataFrame,
    group_cols: list[str],
    position_col: str,
    value: Column,
    shortest: int = 1,
) -> DataFrame:
    """Find runs of consecutive integers in ``position_col`` per group (gaps and islands).

    Positions must be unique within a group. The result has the group columns, ``value`` at the
    ``first`` and ``last`` position, and the run ``length``, which is at least ``shortest``. Runs
    are first found within blocks of positions. Only those touching a block boundary, at most two
    per block, are merged across blocks in a second pass.
    """
    block_size = max(rows_per_task(df.sparkSession), 1)
    single_row_runs = df.select(
        *group_cols,
        F.expr(f"{position_col} div {block_size}").alias("_block"),
        F.col(position_col).alias("_from"),
        F.col(position_col).alias("_to"),
        value.alias("first"),
        value.alias("last"),
    )
    length = F.col("_to") - F.col("_from") + 1
    at_boundary = (F.col("_from") % block_size == 0) | (
        F.col("_to") % block_size == block_size - 1
    )
    block_runs = _merge_adjacent_runs(single_row_runs, group_cols).filter(
        at_boundary | (length >= shortest)
    )
    runs = _merge_adjacent_runs(
        block_runs.withColumn("_block", F.when(~at_boundary, F.col("_block"))),
        group_cols,
    )
    return runs.filter(length >= shortest).select(
        *group_cols, "first", "last", length.alias("length")
    )


def _merge_adjacent_runs(segments: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge contiguous run segments within each group and block."""
    window = Window.partitionBy(*group_cols, "_block").orderBy("_from")
    boundary_flags = {
        "_opens": ~F.lag("_to").over(window).eqNullSafe(F.col("_from") - 1),
        "_closes": ~F.lead("_from").over(window).eqNullSafe(F.col("_to") + 1),
    }
    # Once interior segments are filtered out, a run's last segment directly follows its first.
    boundary_segments = segments.withColumns(boundary_flags).filter("_opens OR _closes")
    run_end_cols = {
        name: F.when(F.col("_closes"), F.col(name)).otherwise(F.lead(name).over(window))
        for name in ("_to", "last")
    }
    return (
        boundary_segments.withColumns(run_end_cols)
        .filter("_opens")
        .drop(*boundary_flags)
    )
