"""Validate and merge any number of batches in one pass.

Raw rows have a string column ``batch``, and batches are applied in its sort order. Merging them
one by one would rewrite the target once per batch. Because merges are last-write-wins, the
result for a key depends only on its first and latest batch, so a single merge is enough.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.operators.execution import materialize, with_column_once
from platewatch.operators.joins import join_lookup, partition_by_key
from platewatch.operators.upsert import any_null
from platewatch.plans import records
from platewatch.schemas import AUDIT_COLUMNS, STRING, TIMESTAMP_NTZ, RecordKind

SUCCESS, FAILURE = "success", "failure"
REPEATED_KEY = "repeated_key"

# Columns preserved when a row is updated. Coordinates are also kept, since batches never have them.
PRESERVED_COLUMNS = ["created_ymd"]


class Verdict(NamedTuple):
    """A row of the batch log. Both counts refer to raw rows."""

    batch: str
    status: str
    row_count: int
    offending_count: int


def format_batch_name(timestamp_col: str = "extracted_at") -> Column:
    """Format a run timestamp column as a batch name that sorts chronologically."""
    return F.col(timestamp_col).cast(STRING)


def parse_batch_time() -> Column:
    """Parse the batch name as a timestamp; the inverse of ``format_batch_name``."""
    return F.col("batch").cast(TIMESTAMP_NTZ)


def from_extracts(
    kind: RecordKind, extracts: DataFrame, windowed: bool = False
) -> DataFrame:
    """Build one raw batch per ``extracted_at``, filtered to its trailing window if ``windowed``."""
    raw = records.to_raw_schema(kind, extracts, "extracted_at")
    raw = records.filter_trailing_window(raw) if windowed else raw
    return raw.withColumn("batch", format_batch_name()).drop("extracted_at")


def from_history(kind: RecordKind, history: DataFrame) -> DataFrame:
    """Build one raw batch per export file, clearing the placeholder scores in old exports."""
    raw = records.clear_placeholder_scores(
        records.to_raw_schema(kind, history, "source_file")
    )
    return raw.withColumnRenamed("source_file", "batch")


def is_in_batches(batch_names: list[str]) -> Column:
    """Return a predicate matching the rows of the given batches."""
    return F.col("batch").isin(batch_names)


@dataclass(frozen=True)
class CheckedBatches:
    """The ``typed`` rows and their validation results (``verdicts``), the latter in batch order."""

    kind: RecordKind
    typed: DataFrame
    verdicts: list[Verdict]

    @property
    def accepted(self) -> list[str]:
        """The names of the batches that passed validation."""
        return [entry.batch for entry in self.verdicts if entry.status == SUCCESS]

    @property
    def rejected(self) -> list[str]:
        """The names of the batches that failed validation."""
        return [entry.batch for entry in self.verdicts if entry.status == FAILURE]

    @property
    def sound(self) -> DataFrame:
        """The typed rows of the accepted batches, one per ``batch`` and key."""
        valid = self.typed.filter(is_in_batches(self.accepted))
        if self.kind.one_per_id:
            return valid.drop("unreadable_count")
        partitioned = partition_by_key(
            valid, self.kind.key, self.accepted_rows, common_keys=True
        )
        return records.count_occurrences(partitioned)

    @property
    def accepted_rows(self) -> int:
        """The number of raw rows in the accepted batches."""
        return sum(
            entry.row_count for entry in self.verdicts if entry.status == SUCCESS
        )

    def verdict_on(self, batch: str) -> Verdict | None:
        """Return the validation result for a batch, or None if it was not validated."""
        return next((entry for entry in self.verdicts if entry.batch == batch), None)


def check(
    kind: RecordKind, raw: DataFrame, expected: Iterable[str] = ()
) -> CheckedBatches:
    """Cast and validate raw batches. A single invalid row fails its batch.

    An ``expected`` batch with no rows is logged as a success. Inspections are cast once and
    materialized. Violations only need their key, which is re-read from ``raw`` to count them.
    """
    if kind.one_per_id:
        typed = materialize(records.cast_and_count_unparseable(raw, "batch"))
    else:
        typed = records.cast_violations(raw, "batch")
    entries = {batch: Verdict(batch, SUCCESS, 0, 0) for batch in expected}
    for batch, row_count, invalid_count in _count_rows_per_batch(kind, typed).collect():
        entries[batch] = Verdict(
            batch, FAILURE if invalid_count else SUCCESS, row_count, invalid_count
        )
    return CheckedBatches(kind, typed, sorted(entries.values()))


def _count_rows_per_batch(kind: RecordKind, typed: DataFrame) -> DataFrame:
    """Count the total and invalid raw rows in each batch."""
    if kind.one_per_id:
        is_invalid = any_null(kind.key) | (F.col("unreadable_count") > 0)
        typed = typed.groupBy("batch", *kind.key).agg(
            F.count("*").alias("copies"), F.count_if(is_invalid).alias("bad")
        )
        row_count = F.col("copies")
        invalid_count = F.when(row_count > 1, row_count).otherwise(F.col("bad"))
    else:
        row_count = F.lit(1)
        invalid_count = F.when(any_null(kind.key), row_count).otherwise(0)
    return typed.groupBy("batch").agg(F.sum(row_count), F.sum(invalid_count))


def offending_rows(kind: RecordKind, raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with a ``reason`` column."""
    reason = records.rejection_reason(kind)
    if kind.one_per_id:
        join_key = ["batch", "inspection_id"]
        raw = join_lookup(
            raw, raw.groupBy(*join_key).count().filter("count > 1"), join_key, "left"
        )
        reason = reason.when(F.col("count").isNotNull(), REPEATED_KEY)
    with_reason = with_column_once(raw, "reason", reason)
    return with_reason.filter(F.col("reason").isNotNull()).select(*kind.refused.names)


def net_changes(kind: RecordKind, curated: DataFrame, loaded_at: Column) -> DataFrame:
    """Return each key's values from its latest batch, with its first and latest load times."""
    value_columns = [
        name for name in curated.columns if name not in ("batch", *kind.key)
    ]
    return (
        curated.groupBy(*kind.key)
        .agg(
            F.max_by(F.struct(*value_columns), "batch").alias("newest"),
            F.min(loaded_at).alias("created_ymd"),
            F.max(loaded_at).alias("updated_ymd"),
        )
        .select(*kind.key, "newest.*", *AUDIT_COLUMNS)
    )
