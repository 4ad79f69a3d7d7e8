"""Data quality checks and lookups on the curated tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions.geo import has_coordinates
from platewatch.functions.text import trimmed_inspection_id
from platewatch.operators.execution import union_all
from platewatch.schemas import (
    ADDRESS_COLUMNS,
    AUDIT_COLUMNS,
    POSITION_COLUMNS,
    VIOLATION_KEY,
    RecordKind,
)

RECENT_ROWS_LIMIT = 5000

_FACILITY_COLUMNS = ["facility", *ADDRESS_COLUMNS, *POSITION_COLUMNS]


def newest(
    kind: RecordKind, rows: DataFrame, by: str, count: int = RECENT_ROWS_LIMIT
) -> DataFrame:
    """Return the latest ``count`` rows sorted on ``by``, with nulls first and ties broken by key."""
    return rows.orderBy(F.desc_nulls_first(by), *kind.key).limit(count)


def inspections_without_violations(
    inspections: DataFrame, violations: DataFrame
) -> DataFrame:
    """Return inspections with no violations, latest first. Ids are trimmed for the join."""
    cited_ids = violations.select(trimmed_inspection_id().alias("_id")).distinct()
    unmatched = inspections.join(
        cited_ids, trimmed_inspection_id() == F.col("_id"), "left_anti"
    )
    return unmatched.orderBy(F.desc_nulls_first("inspection_date"), "inspection_id")


def orphan_violations(violations: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return violations with no matching inspection, by id descending. Ids are trimmed for the join."""
    # These ids are nearly unique, and distinct() would prevent Spark's skew join optimization.
    inspection_ids = inspections.select(trimmed_inspection_id().alias("_id"))
    unmatched = violations.join(
        inspection_ids, trimmed_inspection_id() == F.col("_id"), "left_anti"
    )
    return unmatched.orderBy(F.desc("inspection_id"), *VIOLATION_KEY[1:])


def ungeocoded_facilities(inspections: DataFrame) -> DataFrame:
    """Return the facilities that need manual geocoding."""
    return inspections.filter(~has_coordinates()).select(*_FACILITY_COLUMNS).distinct()


def repeat_violations(violations: DataFrame) -> DataFrame:
    """Return violations that occur more than once. Counts are not summed across keys."""
    return violations.filter(F.col("num_item_violations") > 1)


def filter_by_inspection_id(violations: DataFrame, inspection_id: str) -> DataFrame:
    """Return violations that match the inspection id exactly, without trimming."""
    return violations.filter(F.col("inspection_id") == inspection_id)


def filter_by_address(inspections: DataFrame, pattern: str) -> DataFrame:
    """Return inspections whose address matches a case-insensitive LIKE pattern."""
    return inspections.filter(F.col("address").ilike(pattern))


def summary(
    inspections: DataFrame,
    violations: DataFrame,
    unmatched_inspections: DataFrame,
    unmatched_violations: DataFrame,
) -> DataFrame:
    """Return one row per check, with its row count and latest audit timestamps.

    ``unmatched_inspections`` and ``unmatched_violations`` are the results of
    ``inspections_without_violations`` and ``orphan_violations``.
    """
    max_created = F.max("created_ymd")
    max_updated = F.max("updated_ymd")
    ungeocoded = inspections.filter(~has_coordinates())
    check_results = {
        "inspections": inspections,
        "violations": violations,
        "inspections_without_violations": unmatched_inspections,
        "orphan_violations": unmatched_violations,
        "repeat_violations": repeat_violations(violations),
        "unlocated_inspections": ungeocoded,
        "ungeocoded_facilities": ungeocoded.groupBy(*_FACILITY_COLUMNS).agg(
            max_created.alias("created_ymd"), max_updated.alias("updated_ymd")
        ),
    }
    labelled = union_all(
        rows.select(
            F.lit(name).alias("check_name"), F.lit(1).alias("found"), *AUDIT_COLUMNS
        )
        for name, rows in check_results.items()
    )
    check_names = inspections.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(check_results))).alias("check_name")
    )
    return (
        union_all([labelled, check_names])
        .groupBy("check_name")
        .agg(
            F.count("found").alias("row_count"),
            max_created.alias("newest_created"),
            max_updated.alias("newest_updated"),
        )
    )


def describe_columns(datasets: dict[str, DataFrame]) -> DataFrame:
    """Return the position, data type, row count and non-null count of each dataset's columns."""

    def describe(name: str, rows: DataFrame) -> DataFrame:
        stats_sql = ", ".join(
            f"struct('{field.name}' AS column_name, {position} AS position,"
            f" '{field.dataType.simpleString()}' AS data_type,"
            f" count(*) AS row_count, count({field.name}) AS filled_count)"
            for position, field in enumerate(rows.schema, 1)
        )
        stats = rows.selectExpr(f"array({stats_sql}) AS entries")
        return stats.select(F.lit(name).alias("object_name"), F.inline("entries"))

    return union_all(describe(name, rows) for name, rows in datasets.items())
