"""Intermediate tables written to shared storage so that they survive executor loss.

Unlike a checkpoint, a Parquet table is compact and supports column pruning in later steps.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators.execution import materialize
from platewatch.session import scratch_folder
from platewatch.sources.files import literal_pattern

SaveFn = Callable[[DataFrame], DataFrame]

_TASKS_PER_CORE = 2


def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, such as ids, and coalesce it to two partitions per core.

    A plain checkpoint keeps one partition per writing task, even if it is empty. Shuffles are sized
    for full texts and unions add up partition counts, so most partitions would be nearly empty.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return materialize(df).coalesce(_TASKS_PER_CORE * num_cores)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back. The table is not cleaned up."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[SaveFn]:
    """Yield a function like ``saved`` that writes to a temporary directory, deleted on exit."""
    scratch_dir = scratch_folder(spark, purpose)
    table_ids = count()
    try:
        yield lambda df: _write_and_read_back(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        # Spark cleans up the shuffle files of completed stages only after a garbage collection.
        spark._jvm.System.gc()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(literal_pattern(path))
