"""Streaming jobs over raw score requests. Each request is processed once, even if late or duplicated.

The jobs call a token loader for every micro-batch, so a running job picks up added and revoked
tokens, and its checkpoint stores only token digests.
"""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewatch.functions.times import hour_start
from platewatch.jobs.refresh import LAST_RUN, get_run_labels
from platewatch.operators.execution import array_literal, materialize, union_all
from platewatch.operators.site_index import SiteIndex
from platewatch.plans import requests
from platewatch.plans.batches import format_batch_name
from platewatch.schemas import (
    INT,
    LONG,
    SCORE_REQUEST_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    columns,
)
from platewatch.sources.table import Table
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming import increments
from platewatch.streaming.landing import Landing

TokenLoader = Callable[[], DataFrame]

_COUNT_COLUMNS = [
    "request_count",
    "malformed_count",
    "unknown_token_count",
    "accepted_count",
]


def read_landed_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream requests from a landing zone. The jobs report corrupt records instead of failing."""
    return Landing(spark, landing_dir, SCORE_REQUEST_SCHEMA).lenient_stream(
        "request_id", "received_at"
    )


def answers(warehouse: Warehouse) -> Table:
    """Return the answers table. ``last_run`` is the latest refresh run as of the request time."""
    answer_schema = columns(
        request_id=LONG, rank=INT, restaurant=STRING, inspection_date=STRING, score=INT
    )
    return warehouse.table(
        "curated/score_answers", columns(answer_schema, last_run=TIMESTAMP_NTZ)
    )


def answer_requests(
    warehouse: Warehouse,
    stream: DataFrame,
    tokens: TokenLoader,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends the answer to each valid request to ``answers``.

    Requests are answered from the current version of the inspections table. If a request arrives
    after a newer refresh run has been merged, it is answered from the version preceding that run.
    A refresh therefore does not have to wait for earlier requests to be processed.
    """
    answers_table = answers(warehouse)
    inspections = warehouse.inspections

    @lru_cache(maxsize=2)
    def get_score_index(version: int) -> SiteIndex:
        return requests.build_score_index(inspections.read(version))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if increments.is_batch_committed(answers_table, batch_id):
            return
        valid_df = requests.authorise(batch_df, tokens()).filter("answerable")
        runs = (
            get_run_labels(warehouse.run_log.read())
            if warehouse.run_log.exists()
            else []
        )
        current_version = inspections.version()
        # An in-progress refresh publishes its inspections before it writes to the run log.
        if merged_run := inspections.note(current_version).get(LAST_RUN):
            runs.append(merged_run)
        with_run_df = valid_df.withColumn("last_run", _get_latest_run_at_receipt(runs))
        with_run_df = materialize(with_run_df.hint("rebalance", "request_id"))
        answer_dfs = []
        for (run,) in with_run_df.select("last_run").distinct().collect():
            searches_df = requests.answerable(
                with_run_df.filter(F.col("last_run").eqNullSafe(run))
            )
            is_late = run != max(runs, default=None)
            version = (
                _find_version_as_of_run(inspections, current_version, run or "")
                if is_late
                else current_version
            )
            answer_df = requests.answer(searches_df, get_score_index(version))
            answer_dfs.append(
                answer_df.withColumn("last_run", F.lit(run).cast(TIMESTAMP_NTZ))
            )
        if answer_dfs:
            answers_table.append(
                union_all(answer_dfs), increments.make_batch_metadata(batch_id)
            )

    parsed_df = requests.parse_requests(stream)
    return increments.start_deduplicated(
        warehouse, "answers", parsed_df, "request_id", process_batch, every
    )


def _get_latest_run_at_receipt(runs: list[str]) -> Column:
    received_label = format_batch_name("received_at")
    return F.array_max(
        F.filter(
            array_literal(runs, "array<string>"), lambda run: run <= received_label
        )
    )


def _find_version_as_of_run(
    inspections: Table, current_version: int, last_run: str
) -> int:
    """Return the latest version, up to ``current_version``, with no run after ``last_run`` merged."""
    as_of_version = version = current_version
    while version:
        run = inspections.note(version).get(LAST_RUN)
        version = version - 1
        if run and run <= last_run:
            break
        as_of_version = version if run else as_of_version
    return as_of_version


def hourly_traffic(warehouse: Warehouse) -> Table:
    """Return the table of hourly request counts by outcome, maintained by ``count_traffic``."""
    schema = columns(hour_start=TIMESTAMP_NTZ, **dict.fromkeys(_COUNT_COLUMNS, LONG))
    return warehouse.table("reports/hourly_traffic", schema)


def count_traffic(
    warehouse: Warehouse,
    stream: DataFrame,
    tokens: TokenLoader,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that counts accepted and rejected requests per clock hour in ``hourly_traffic``."""
    traffic_table = hourly_traffic(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if increments.is_batch_committed(traffic_table, batch_id):
            return
        is_unknown_token = F.col("verdict") == requests.UNKNOWN_TOKEN
        is_accepted = F.col("verdict") == requests.ACCEPTED
        count_conditions = (
            F.lit(True),
            ~is_unknown_token & ~is_accepted,
            is_unknown_token,
            is_accepted,
        )
        batch_counts_df = requests.authorise(batch_df, tokens()).select(
            hour_start(F.col("received_at")),
            *(condition.cast(LONG) for condition in count_conditions),
        )

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            by_hour = existing_df.union(batch_counts_df).groupBy("hour_start")
            return by_hour.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))

        traffic_table.rewrite(merge_counts, increments.make_batch_metadata(batch_id))

    parsed_df = requests.parse_requests(stream)
    return increments.start_deduplicated(
        warehouse, "traffic", parsed_df, "request_id", process_batch, every
    )
