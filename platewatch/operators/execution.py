"""Helpers for controlling DataFrame materialization, partitioning and parallelism."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from platewatch.session import (
    MAX_FILE_WRITERS_CONF,
    broadcast_limit,
    rows_per_task,
    shared_folder,
    max_streamed_shuffle_tasks,
)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a materialized ``df`` to another session, whose configuration applies downstream."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, which should be materialized, is within the broadcast threshold."""
    threshold = broadcast_limit(df.sparkSession)
    if threshold < 0:
        return False
    row_size_sql = " + ".join(
        _estimated_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return (
        df.selectExpr(f"coalesce(sum(8L + {row_size_sql}), 0)").first()[0] <= threshold
    )


def _estimated_size_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that estimates the in-memory size of ``expr`` in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _estimated_size_sql(f"{expr}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, (StringType, ArrayType, MapType)):
        return f"12 + coalesce(octet_length(CAST({expr} AS STRING)), 0)"
    return "8"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized ``df`` fits, otherwise a sort-merge join."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def repartition_if_small(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Repartition a small scan or checkpoint across all cores before expensive per-row work.

    A large input already has enough splits and is not shuffled. With ``large_rows``, a single
    Parquet row group can span many splits and leave all but one empty, so more are required.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions > parallelism or (
        2 * num_partitions >= parallelism and not large_rows
    ):
        return df
    return df.repartition(parallelism)


def partition_by_folder(
    df: DataFrame, partition_col: str, together: list[str]
) -> DataFrame:
    """Prepare ``df`` for a write partitioned by the string column ``partition_col``.

    A task that reaches the open file limit falls back to sorting its remaining input. If a large
    task would do so, the output folders are assigned round-robin to new tasks, with large folders
    split into several buckets. Rows from the same input partition with equal ``together`` values
    stay in one bucket so that they still compress well.
    """
    spark = df.sparkSession
    folder = F.coalesce(partition_col, F.lit(""))
    max_rows = rows_per_task(spark)
    max_writers = int(spark.conf.get(MAX_FILE_WRITERS_CONF))
    needs_large_sort = (F.count_distinct(folder) >= max_writers) & (
        F.count("*") > max_rows
    )
    if (
        df.groupBy(F.spark_partition_id())
        .agg(needs_large_sort.alias("sorts"))
        .where("sorts")
        .isEmpty()
    ):
        return df
    row_counts = Counter(dict(df.groupBy(folder).count().collect()))
    max_tasks = max_streamed_shuffle_tasks(spark)
    rows_per_bucket = max(max_rows, row_counts.total() / max_tasks)
    bucket_ranges, total_buckets = [], 0
    for name, count in row_counts.most_common():
        num_buckets = math.ceil(count / rows_per_bucket)
        bucket_ranges.append((name, total_buckets, num_buckets))
        total_buckets += num_buckets
    bucket_lookup = create_small_dataframe(
        spark, bucket_ranges, StructType.fromDDL("_name string, _first int, _share int")
    )
    bucket_id = F.col("_first") + F.pmod(
        F.hash(*together, F.spark_partition_id()), "_share"
    )
    joined = df.join(F.broadcast(bucket_lookup), folder == F.col("_name"))
    repartitioned = joined.withColumn("_task", bucket_id % max_tasks).repartitionById(
        min(total_buckets, max_tasks), "_task"
    )
    return repartitioned.select(*df.columns)


def with_column_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating it.

    Predicate pushdown inlines projected expressions into filters, but never a generator's input.
    """
    return df.select("*", F.explode(F.array(expr)).alias(col_name))


def array_literal(values: list, data_type: str) -> Column:
    """Build a single array literal of the DDL type; ``lit`` creates one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Results are returned in input order. All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
