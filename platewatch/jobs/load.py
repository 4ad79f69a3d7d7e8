"""Load batches into a curated table: stage them as text, validate them and merge the valid ones.

Merges are idempotent, and reports overwrite a batch's previous entries, so an interrupted load
can be recovered by rerunning it.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from platewatch.operators.execution import run_concurrently, create_small_dataframe
from platewatch.plans import batches, quarantine
from platewatch.plans.batches import SUCCESS, CheckedBatches, Verdict
from platewatch.schemas import (
    BATCH_LOG_SCHEMA,
    INSPECTIONS,
    STRING,
    RecordKind,
    columns,
)
from platewatch.session import enable_concurrent_writers
from platewatch.sources.files import literal_pattern
from platewatch.sources.table import StagedVersion
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_extracts(
    warehouse: Warehouse, kind: RecordKind, extracts: DataFrame, windowed: bool = False
) -> list[Verdict]:
    """Merge feed extracts, oldest first. Invalid extracts are rejected entirely; the rest load.

    With ``windowed``, each extract is filtered to the trailing window of its own run time, so
    late-arriving records and corrections inside the window are loaded and older ones are ignored.
    """
    load = start_load(warehouse, kind, batches.from_extracts(kind, extracts, windowed))
    staged_version, _ = run_concurrently(
        warehouse.spark, load.draft_merge, load.report_offenders
    )
    if staged_version:
        staged_version.publish()
    load.log_verdicts()
    return load.checked.verdicts


def load_with_quarantine(warehouse: Warehouse, extracts: DataFrame) -> None:
    """Merge inspection extracts, quarantining invalid rows instead of rejecting their extract."""
    staged = stage(warehouse, INSPECTIONS, batches.from_extracts(INSPECTIONS, extracts))
    curated, quarantined = quarantine.split(staged.rows)
    changes = batches.net_changes(INSPECTIONS, curated, batches.parse_batch_time())
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine.replace_where(
            batches.is_in_batches(staged.names), quarantined
        ),
        lambda: warehouse.inspections.merge(changes, keep=batches.PRESERVED_COLUMNS),
    )


class StagedBatches(NamedTuple):
    """The staged raw ``rows``, including their ``batch`` column, and the sorted batch ``names``."""

    rows: DataFrame
    names: list[str]


def stage(
    warehouse: Warehouse,
    kind: RecordKind,
    raw_df: DataFrame,
    expected: Iterable[str] = (),
) -> StagedBatches:
    """Overwrite the raw table with each batch in turn.

    One Spark job writes all batches, each to a partition that becomes a version of the raw table.
    An ``expected`` batch with no rows produces an empty version.
    """
    table = warehouse.raw(kind)
    folder = table.new_folder()
    enable_concurrent_writers(raw_df.sparkSession)
    raw_df.select(*kind.raw.names, "batch").write.partitionBy("batch").parquet(folder)
    partitions = table.files.partitions(folder, "batch")
    batch_names = sorted({*partitions, *expected})
    for name in batch_names:
        table.point_to(
            [partitions[name]] if name in partitions else [], {"batch": name}
        )
    reader = warehouse.spark.read.schema(columns(kind.raw, batch=STRING))
    staged_df = reader.parquet(literal_pattern(folder))
    return StagedBatches(staged_df.fillna("", "batch"), batch_names)


@dataclass(frozen=True)
class StagedLoad:
    """A load whose batches are staged and validated. Its methods run the remaining steps."""

    warehouse: Warehouse
    kind: RecordKind
    staged: StagedBatches
    checked: CheckedBatches

    def draft_merge(self) -> StagedVersion | None:
        """Stage a version of the curated table with the accepted extracts merged in, if any."""
        if not self.checked.accepted:
            return None
        changes = batches.net_changes(
            self.kind, self.checked.sound, batches.parse_batch_time()
        )
        return self.warehouse.curated(self.kind).draft_merge(
            changes, keep=batches.PRESERVED_COLUMNS
        )

    def report_offenders(self) -> None:
        """Write the rows that failed validation, and clear old entries for now-valid batches."""
        table = self.warehouse.offending_rows(self.kind)
        if self.checked.rejected or table.exists():
            rejected_df = self.staged.rows.filter(
                batches.is_in_batches(self.checked.rejected)
            )
            invalid_df = batches.offending_rows(self.kind, rejected_df)
            table.replace_where(batches.is_in_batches(self.staged.names), invalid_df)

    def log_verdicts(self) -> None:
        """Record each batch's result. Call this last, once the merged table is published."""
        entries = create_small_dataframe(
            self.warehouse.spark, self.checked.verdicts, BATCH_LOG_SCHEMA
        )
        table = self.warehouse.batch_log(self.kind)
        table.replace_where(batches.is_in_batches(self.staged.names), entries)
        for entry in self.checked.verdicts:
            level = logging.INFO if entry.status == SUCCESS else logging.WARNING
            log.log(
                level, "%s batch %s: %s, %d rows, %d offending", self.kind.name, *entry
            )


def start_load(
    warehouse: Warehouse,
    kind: RecordKind,
    raw_df: DataFrame,
    expected: Iterable[str] = (),
) -> StagedLoad:
    """Stage raw batches and validate their types and keys, without modifying curated tables."""
    staged = stage(warehouse, kind, raw_df, expected)
    return StagedLoad(
        warehouse, kind, staged, batches.check(kind, staged.rows, staged.names)
    )
