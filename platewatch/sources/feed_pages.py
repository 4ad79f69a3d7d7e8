"""Parse feed service responses. Each page body is a JSON array of flat records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.json_text import (
    mark_numbers,
    parse_json_strict,
    unmark_numbers,
)
from platewatch.operators.execution import repartition_if_small, with_column_once
from platewatch.schemas import (
    INSPECTIONS,
    RECORD_KINDS,
    VIOLATIONS,
    curated_name,
    string_schema,
)

RECORD_TYPE = string_schema(VIOLATIONS.fields).simpleString()

_RECORDS_PER_CHUNK = 250


def parse_pages(pages_df: DataFrame, record_type: str = RECORD_TYPE) -> DataFrame:
    """Parse the pages of both feeds, replacing ``body`` with a ``records`` array.

    ``records`` is null for a broken page: one whose status is not 200, or whose body is not a
    strictly valid JSON array of objects. Missing fields are null and unknown fields are dropped.
    Use ``get_record_field`` to read a field's value.
    """
    feed_pages_df = repartition_if_small(
        pages_df.filter(F.col("feed_name").isin(*RECORD_KINDS)), large_rows=True
    )
    body = F.when(F.col("http_status") == 200, mark_numbers(F.col("body")))
    parsed_df = with_column_once(
        feed_pages_df, "records", parse_json_strict(body, f"array<{record_type}>")
    )
    all_objects = F.forall("records", lambda record: record.isNotNull())
    return parsed_df.withColumn("records", F.when(all_objects, F.col("records"))).drop(
        "body"
    )


def split_into_chunks(parsed_df: DataFrame) -> DataFrame:
    """Split each large parsed page into multiple rows, each with a chunk of its ``records``.

    Checkpoints are written and read 100 rows at a time, and 100 full pages may not fit in
    memory. A broken or empty page stays a single row. ``record_no`` restarts in each chunk.
    """
    chunk_size = F.lit(_RECORDS_PER_CHUNK)
    start_indices = F.sequence(
        F.lit(1), F.greatest(F.size("records"), F.lit(1)), chunk_size
    )
    chunks = F.transform(
        start_indices, lambda start: F.slice("records", start, chunk_size)
    )
    return parsed_df.withColumn("records", F.explode(chunks))


def get_record_field(field: str) -> Column:
    """Extract a field from ``record``, an element of ``records``, preserving number formatting."""
    return unmark_numbers(F.col(f"record.{field}"))


def explode_page_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed pages into one raw row per record, using the curated column names."""
    is_violation = F.col("feed_name") == VIOLATIONS.name

    def build_column(field: str):
        value = get_record_field(field)
        is_shared = field in INSPECTIONS.fields
        return (value if is_shared else F.when(is_violation, value)).alias(
            curated_name(field)
        )

    return parsed_df.select(
        "*", F.posexplode("records").alias("place", "record")
    ).select(
        "page_id",
        (F.col("place") + 1).alias("record_no"),
        "feed_name",
        "extracted_at",
        *map(build_column, VIOLATIONS.fields),
    )


def broken_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages with an HTTP error or invalid body, with the reason in ``problem``."""
    problem = F.when(F.col("http_status") == 200, "invalid_body").otherwise(
        "http_error"
    )
    return parsed_df.filter(F.col("records").isNull()).select(
        "page_id", "feed_name", "extracted_at", "http_status", problem.alias("problem")
    )
