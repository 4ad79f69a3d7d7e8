"""Audit how extracts change the curated tables, including changes not visible after a merge."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platewatch.functions.parsing import parse_date
from platewatch.functions.times import LOOKAHEAD_DAYS, LOOKBACK_DAYS, in_window
from platewatch.operators.best import max_row_per_key, min_row_per_key
from platewatch.operators.execution import (
    materialize,
    create_small_dataframe,
    union_all,
)
from platewatch.operators.joins import join_lookup, split_by_key
from platewatch.plans import batches, quarantine
from platewatch.schemas import (
    BATCH_LOG_SCHEMA,
    DATE,
    INSPECTIONS,
    REPORTED_COLUMNS,
    VIOLATION_KEY,
    VIOLATIONS,
    RecordKind,
)


def _validate_extracts(kind: RecordKind, extracts: DataFrame) -> batches.CheckedBatches:
    return batches.check(kind, batches.from_extracts(kind, extracts))


def _version_window() -> WindowSpec:
    """Return a window over an id's existing row, then its accepted batches (at most one row each)."""
    return Window.partitionBy("inspection_id").orderBy(F.asc_nulls_first("batch"))


def _classify_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label every row in an id's history with its ``effect``: inserted, changed or unchanged."""
    history = union_all(
        [
            existing.select(
                "inspection_id",
                *REPORTED_COLUMNS,
                F.col("created_ymd").alias("valid_from"),
            ),
            incoming.withColumn("valid_from", batches.parse_batch_time()),
        ]
    ).select(
        "inspection_id",
        "batch",
        "valid_from",
        F.struct(*REPORTED_COLUMNS).alias("values"),
    )
    previous = F.lag("values").over(_version_window())
    change_type = F.when(previous.isNull(), "inserted").when(
        previous == F.col("values"), "unchanged"
    )
    return history.withColumn("effect", change_type.otherwise("changed"))


def inspection_versions(inspections: DataFrame, extracts: DataFrame) -> DataFrame:
    """Build each inspection's version history with validity periods (SCD Type 2).

    Inspections that appear in no extract have one version and are not shuffled.
    """
    valid = _validate_extracts(INSPECTIONS, extracts).sound
    matched, unmatched = split_by_key(inspections, valid, INSPECTIONS.key)
    versions = (
        _classify_changes(matched, valid)
        .filter(F.col("effect") != "unchanged")
        .select(
            "inspection_id",
            F.row_number().over(_version_window()).alias("version"),
            "valid_from",
            F.lead("valid_from").over(_version_window()).alias("valid_to"),
            "values.*",
        )
    )
    single_versions = unmatched.select(
        "inspection_id",
        F.lit(1).alias("version"),
        F.col("created_ymd").alias("valid_from"),
        *REPORTED_COLUMNS,
    )
    return union_all([versions, single_versions])


def merge_change_counts(inspections: DataFrame, extracts: DataFrame) -> DataFrame:
    """Count the inserted, changed and unchanged rows in each extract."""
    validated = _validate_extracts(INSPECTIONS, extracts)
    matched = split_by_key(inspections, validated.sound, INSPECTIONS.key).matched
    change_types = ["inserted", "changed", "unchanged"]
    counts = (
        _classify_changes(matched, validated.sound)
        .groupBy("batch")
        .agg(
            *(F.count_if(F.col("effect") == name).alias(name) for name in change_types)
        )
    )
    return (
        create_small_dataframe(
            extracts.sparkSession, validated.verdicts, BATCH_LOG_SCHEMA
        )
        .join(counts, "batch", "left")
        .select(
            batches.parse_batch_time().alias("extracted_at"),
            "status",
            "row_count",
            *change_types,
        )
        .fillna(0, change_types)
    )


def withdrawn_violations(violations: DataFrame, extracts: DataFrame) -> DataFrame:
    """Find violations missing from the latest accepted extract that contains their inspection."""
    valid = materialize(_validate_extracts(VIOLATIONS, extracts).sound)
    incoming = valid.withColumn("seen_at", batches.parse_batch_time()).drop("batch")
    last_seen = incoming.groupBy("inspection_id").agg(
        F.max("seen_at").alias("checked_at")
    )
    all_violations = union_all(
        [incoming, violations.select(*VIOLATION_KEY, "num_item_violations")]
    )
    joined = join_lookup(all_violations, last_seen, ["inspection_id"])
    latest = max_row_per_key(joined, VIOLATION_KEY, ["seen_at"])
    return latest.filter(~F.col("seen_at").eqNullSafe(F.col("checked_at"))).drop(
        "seen_at"
    )


def arrival_lag(inspections: DataFrame, extracts: DataFrame) -> DataFrame:
    """How many days after their date new inspections first reach the feed."""
    dated = extracts.select(
        "inspection_id", "extracted_at", parse_date(F.col("date")).alias("day")
    )
    first_seen = min_row_per_key(
        dated.dropna(), ["inspection_id"], ["extracted_at", "day"]
    )
    lag_counts = (
        first_seen.join(inspections, "inspection_id", "left_anti")
        .groupBy(F.datediff(F.col("extracted_at").cast(DATE), "day").alias("lag_days"))
        .agg(F.count("*").alias("inspection_count"))
    )
    # There is one row per distinct lag, so these unpartitioned windows are small.
    running_window = Window.orderBy("lag_days")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum("inspection_count")
    return lag_counts.withColumns(
        {
            "in_window": F.col("lag_days").between(-LOOKAHEAD_DAYS, LOOKBACK_DAYS),
            "cumulative_share": count.over(running_window) / count.over(total_window),
        }
    )


def find_missing_or_stale(inspections: DataFrame, extracts: DataFrame) -> DataFrame:
    """Find ids that are missing from ``inspections`` or differ from their latest feed record.

    Only feed rows that would not be quarantined are compared. ``in_window`` distinguishes rows
    dropped with a rejected batch from rows that arrived too late for the trailing window.
    """
    valid = quarantine.split(batches.from_extracts(INSPECTIONS, extracts)).curated
    latest = max_row_per_key(valid, INSPECTIONS.key, ["batch"])
    stored = inspections.select(
        *INSPECTIONS.key, F.struct(*REPORTED_COLUMNS).alias("stored")
    )
    is_stored = F.col("stored").isNotNull()
    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(F.expr(f"NOT {name} <=> stored.{name}"), name)
            for name in sorted(REPORTED_COLUMNS)
        ),
    )
    is_in_window = in_window(F.col("inspection_date"), batches.parse_batch_time())
    compared = latest.join(stored, INSPECTIONS.key, "left").select(
        "inspection_id",
        F.when(is_stored, "stale").otherwise("missing").alias("problem"),
        batches.parse_batch_time().alias("last_seen"),
        F.col("inspection_date").alias("feed_date"),
        is_in_window.eqNullSafe(True).alias("in_window"),
        F.when(is_stored, differing_columns).alias("differing_columns"),
    )
    return compared.filter(~F.col("differing_columns").eqNullSafe(""))
