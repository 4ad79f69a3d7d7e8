"""A Spark data source that fetches the pages of a feed's trailing window in parallel.

    register(spark)
    spark.read.format("inspection_feed").options(
        feed="violations", as_of="2024-01-31", app_token=token, url=endpoint
    ).load()

The source returns raw pages; their JSON is parsed downstream in the JVM.
"""

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from functools import cache
from pkgutil import resolve_name

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewatch.functions.parsing import parse_date
from platewatch.functions.times import window_days
from platewatch.operators.execution import with_column_once
from platewatch.schemas import (
    FEED_PAGE_SCHEMA,
    RECORD_KINDS,
    STRING,
    TIMESTAMP_NTZ,
    RecordKind,
    curated_name,
    string_schema,
)
from platewatch.session import ship_package
from platewatch.sources.feed_pages import get_record_field, parse_pages
from platewatch.sources.transports import (
    ARCHIVE_PAGE_SIZE,
    FeedError,
    HttpTransport,
    Transport,
)
from platewatch.sources.web import Reply


def _get_record_kind(feed: str | None) -> RecordKind:
    if feed not in RECORD_KINDS:
        raise ValueError(
            f"Unknown feed {feed!r}; expected one of: {', '.join(RECORD_KINDS)}"
        )
    return RECORD_KINDS[feed]


def _get_import_path(transport: type[Transport]) -> str:
    return f"{transport.__module__}:{transport.__qualname__}"


class FeedSource(DataSource):
    """Data source that returns one row per feed page.

    Options: ``feed``; ``as_of``, the run date or timestamp (comma-separated for multiple runs);
    ``app_token``; ``connections``, the maximum number of concurrent requests; ``transport``, as
    ``module:Class``; and any transport-specific options.

    Every run yields at least one page: an empty page if the window has no records, or a failed
    page if the pages cannot be listed.
    """

    @classmethod
    def name(cls) -> str:
        return "inspection_feed"

    def schema(self) -> StructType:
        return FEED_PAGE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PageReader(dict(self.options))


class _PageReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options
        self.feed = _get_record_kind(options.get("feed")).name
        self.runs = options["as_of"].split(",")

    def _transport(self, run: str) -> Transport:
        import_path = self.options.get("transport", _get_import_path(HttpTransport))
        return resolve_name(import_path)(self.options | {"as_of": run})

    def _requests(self, run: str) -> list[tuple | Reply]:
        """List a run's (day, page handle) pairs, or one placeholder response if empty or failed."""
        transport = self._transport(run)
        days = window_days(datetime.fromisoformat(run).date())
        try:
            pages = [(day, page) for day in days for page in transport.pages(day)]
        except FeedError as error:
            return [Reply(None, str(error))]
        return pages or [Reply(200, "[]")]

    def partitions(self) -> list[InputPartition]:
        """Assign pages to partitions round-robin, so a high-volume day does not cause skew."""
        pages = list(
            enumerate(
                (
                    (run, request)
                    for run in self.runs
                    for request in self._requests(run)
                ),
                1,
            )
        )
        num_partitions = min(int(self.options.get("connections", 8)), len(pages))
        return [
            InputPartition(pages[index::num_partitions])
            for index in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        get_transport = cache(self._transport)
        schema = to_arrow_schema(FEED_PAGE_SCHEMA)
        for page_id, (run, request) in partition.value:
            response = (
                request
                if isinstance(request, Reply)
                else get_transport(run).fetch(*request)
            )
            run_time = datetime.fromisoformat(run)
            row = (
                page_id,
                self.feed,
                run_time,
                response.status or 0,
                response.header,
                response.body,
            )
            yield pa.record_batch([[value] for value in row], schema=schema)


def register(spark: SparkSession) -> None:
    """Register the ``inspection_feed`` data source with the session."""
    ship_package(spark)
    spark.dataSource.register(FeedSource)


def read_pages(
    spark: SparkSession,
    feed: str,
    as_of: date | datetime | Sequence[datetime],
    app_token: str = "",
    transport: type[Transport] = HttpTransport,
    **options,
) -> DataFrame:
    """Read the raw pages of one or more runs, including failures, as input to the refresh job."""
    kind = _get_record_kind(feed)
    runs = as_of if isinstance(as_of, Sequence) else [as_of]
    register(spark)
    options = {"connections": spark.sparkContext.defaultParallelism, **options}
    reader = spark.read.format(FeedSource.name()).options(
        feed=kind.name,
        as_of=",".join(run.isoformat() for run in runs),
        app_token=app_token,
        transport=_get_import_path(transport),
        **options,
    )
    return reader.load()


def read_window(
    spark: SparkSession, feed: str, as_of: date | datetime, **options
) -> DataFrame:
    """Read the window's records as strings, with ``feed_name``, ``feed_day`` and ``extracted_at``.

    Accepts the same options as ``read_pages``. A failed page raises an error. Archived records
    keep their original extraction timestamp; live records use ``as_of``.
    """
    kind = _get_record_kind(feed)
    record_type = string_schema(kind.extract.names).simpleString()
    pages_df = parse_pages(read_pages(spark, feed, as_of, **options), record_type)
    error_message = F.format_string(
        "Page %s of the %s feed failed or is not a JSON array of records (status %s)",
        "page_id",
        "feed_name",
        "http_status",
    )
    records = F.explode(F.coalesce("records", F.raise_error(error_message))).alias(
        "record"
    )
    return pages_df.select("feed_name", "extracted_at", records).select(
        "feed_name",
        parse_date(get_record_field("date")).alias("feed_day"),
        F.coalesce(
            F.col("record.extracted_at").try_cast(TIMESTAMP_NTZ), "extracted_at"
        ).alias("extracted_at"),
        *(get_record_field(field).alias(curated_name(field)) for field in kind.fields),
    )


def write_archive(extracts_df: DataFrame, kind: RecordKind, archive_dir: str) -> None:
    """Write a feed's records partitioned by day, so ``ArchiveTransport`` can serve any window.

    Records without a parseable date belong to no window and are dropped.
    """
    record_struct = F.struct(
        *kind.fields, F.col("extracted_at").cast(STRING).alias("extracted_at")
    )
    dated_df = with_column_once(extracts_df, "feed_day", parse_date(F.col("date")))
    records_df = dated_df.select(
        "feed_day", "extracted_at", F.to_json(record_struct).alias("record")
    )
    rebalanced_df = records_df.dropna(subset="feed_day").hint("rebalance", "feed_day")
    writer = rebalanced_df.write.option(
        "parquet.block.row.count.limit", ARCHIVE_PAGE_SIZE
    )
    writer.partitionBy("feed_day").parquet(f"{archive_dir}/{kind.name}")
    extracts_df.select("extracted_at").distinct().write.parquet(
        f"{archive_dir}/{kind.name}_extracts"
    )
