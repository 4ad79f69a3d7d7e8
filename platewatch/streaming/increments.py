"""Shared streaming utilities: query startup, idempotent micro-batches and deduplication."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewatch.operators.execution import bind_to_session, materialize
from platewatch.schemas import LONG, STRING, columns
from platewatch.sources.table import Table
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming.landing import CORRUPT_FILE_COLUMN

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handle: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``handle``.

    ``every`` is the trigger interval, such as "5 minutes". If None, the query processes the
    available input and stops. The checkpoint is stored in the warehouse, and the last
    micro-batch may be replayed after a restart.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(handle)
        .start()
    )


def make_batch_metadata(number: int) -> dict:
    """Build the commit metadata for a table version that includes micro-batch ``number``."""
    return {"increment": number}


def is_batch_committed(table: Table, number: int) -> bool:
    """Return whether a replayed micro-batch is already committed to ``table`` and must be skipped."""
    return table.note() == make_batch_metadata(number)


def get_corrupt_files_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table of corrupt record counts per input file for the job ``name``."""
    schema = columns(**{CORRUPT_FILE_COLUMN: STRING}, line_count=LONG)
    return warehouse.table(
        f"reports/{name}_damaged_input", schema, key=[CORRUPT_FILE_COLUMN]
    )


def start_deduplicated(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    key: str,
    handle: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Like ``start``, but deduplicate on ``key`` across all micro-batches before calling ``handle``.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so
    a hot key does not overload one task. There is no watermark, because duplicates can arrive
    arbitrarily late; the state store holds one small entry per key.

    Corrupt records from a ``lenient_stream`` are not passed to ``handle``. They are counted in
    the table returned by ``get_corrupt_files_table``.

    ``handle`` receives a DataFrame bound to the warehouse's session. Spark disables adaptive query
    execution in a stateful stream's session, so even tiny shuffles would use the full task count.
    """
    if CORRUPT_FILE_COLUMN not in stream.columns:
        stream = stream.withColumn(CORRUPT_FILE_COLUMN, F.lit(None).cast(STRING))
    value_columns = stream.drop(key, CORRUPT_FILE_COLUMN).columns
    aggregated_df = (
        stream.withColumn("_increment_time", F.current_timestamp())
        .groupBy(key, CORRUPT_FILE_COLUMN)
        .agg(
            (F.min("_increment_time") == F.max("_increment_time")).alias("_is_new"),
            F.count("*").alias("line_count"),
            *(F.first(column).alias(column) for column in value_columns),
        )
    )
    corrupt_files_table = get_corrupt_files_table(warehouse, name)

    def process_new_records(updated_df: DataFrame, number: int) -> None:
        # Spark only commits state if the micro-batch is consumed, so read it even if the handler skips it.
        new_df = bind_to_session(
            materialize(updated_df.filter("_is_new")), warehouse.spark
        )
        corrupt_df = new_df.select(*corrupt_files_table.schema.names).dropna()
        if not corrupt_df.isEmpty():
            corrupt_files_table.merge(corrupt_df)
            log.warning(
                "Increment %d has damaged lines; see %s",
                number,
                corrupt_files_table.path,
            )
        handle(
            new_df.filter(F.col(CORRUPT_FILE_COLUMN).isNull()).select(
                key, *value_columns
            ),
            number,
        )

    return start(warehouse, name, aggregated_df, process_new_records, every)
