"""Split batches of raw inspections into valid and quarantined rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.operators.execution import materialize
from platewatch.operators.joins import join_lookup
from platewatch.plans import records
from platewatch.schemas import REPORTED_COLUMNS

CONFLICTING_ROWS = "conflicting_rows"

_BATCH_ROW_KEY = ["batch", "inspection_id"]


class Split(NamedTuple):
    """The typed rows to merge and the raw rows to quarantine."""

    curated: DataFrame
    quarantined: DataFrame


def split(raw: DataFrame) -> Split:
    """Return typed rows, one per batch and id, and the original rejected rows with a ``reason``.

    Placeholder scores are cleared and rows are deduplicated after casting. If an id still has
    conflicting rows within a batch, the correct one cannot be determined, so all are quarantined.
    """
    cleaned = records.clear_placeholder_scores(
        raw.withColumn("original", F.struct(*raw.columns))
    )
    typed = materialize(
        records.cast_and_count_unparseable(cleaned, "batch", "original")
    )
    valid = typed.filter(
        F.col("inspection_id").isNotNull() & (F.col("unreadable_count") == 0)
    )

    # An id's rows are all identical if min equals max, regardless of the number of duplicates.
    values = F.struct(*REPORTED_COLUMNS)
    per_id = valid.groupBy(*_BATCH_ROW_KEY).agg(
        F.min(values).alias("low"), F.max(values).alias("high")
    )
    per_id = materialize(
        per_id.select(
            *_BATCH_ROW_KEY, "low.*", (F.col("low") == F.col("high")).alias("agreed")
        )
    )
    conflicts = per_id.filter(~F.col("agreed")).select(*_BATCH_ROW_KEY, "agreed")

    reason = (
        F.when(F.col("inspection_id").isNull(), "null_key")
        .when(F.col("unreadable_count") > 0, "unreadable_value")
        .when(~F.col("agreed"), CONFLICTING_ROWS)
    )
    with_reason = join_lookup(typed, conflicts, _BATCH_ROW_KEY, "left").withColumn(
        "reason", reason
    )
    return Split(
        curated=per_id.filter("agreed").drop("agreed"),
        quarantined=with_reason.select("original.*", "reason").dropna(subset="reason"),
    )
