"""Conform feed records to the raw schema and cast raw rows to their curated types."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.parsing import parse_as, parse_date
from platewatch.functions.times import in_window
from platewatch.operators.upsert import any_null
from platewatch.schemas import (
    INSPECTIONS,
    INT,
    REPORTED_COLUMNS,
    STRING,
    VIOLATIONS,
    RecordKind,
    curated_name,
)

# Sentinel values the source uses for a missing score and a missing violation type.
PLACEHOLDER_SCORE = "P"
MISSING_TYPE = "-"

PREVIOUS_SCORE_COLUMNS = ["last_inspection_score", "prior_inspection_score"]


def to_raw_schema(
    kind: RecordKind, records: DataFrame, *extra_columns: str
) -> DataFrame:
    """Conform to the raw schema: use curated names, null-fill missing fields, drop unknown ones."""
    source_names = {
        curated_name(name) if name in kind.fields else name: name
        for name in records.columns
    }

    def resolve_column(name: str) -> Column:
        return (
            F.col(source_names[name])
            if name in source_names
            else F.lit(None).cast(STRING)
        ).alias(name)

    return records.select(*map(resolve_column, kind.raw.names), *extra_columns)


def filter_trailing_window(raw: DataFrame) -> DataFrame:
    """Keep rows dated within the trailing window of their ``extracted_at``."""
    return raw.filter(
        in_window(parse_date(F.col("inspection_date")), F.col("extracted_at"))
    )


def find_placeholder_scores(raw: DataFrame) -> DataFrame:
    """Return rows where any of the three scores is the placeholder."""
    conditions = (
        F.col(name) == PLACEHOLDER_SCORE for name in ("score", *PREVIOUS_SCORE_COLUMNS)
    )
    return raw.filter(reduce(or_, conditions))


def clear_placeholder_scores(raw: DataFrame) -> DataFrame:
    """Replace placeholder last and prior scores with null. A placeholder ``score`` stays invalid."""
    return raw.withColumns(
        {
            name: F.nullif(name, F.lit(PLACEHOLDER_SCORE))
            for name in PREVIOUS_SCORE_COLUMNS
        }
    )


def _is_present(name: str) -> Column:
    is_not_null = F.col(name).isNotNull()
    return (
        is_not_null & (F.col(name) != "")
        if name in PREVIOUS_SCORE_COLUMNS
        else is_not_null
    )


def _typed(kind: RecordKind, name: str) -> Column:
    return parse_as(F.col(name), kind.curated[name].dataType)


def is_unparseable(kind: RecordKind, name: str) -> Column:
    """Return a predicate matching raw values that are present but cannot be parsed."""
    return _is_present(name) & _typed(kind, name).isNull()


def rejection_reason(kind: RecordKind) -> Column:
    """Return the first reason a raw row fails validation, or null if it is valid."""
    reason = F.when(any_null(kind.required), "null_key")
    for name in kind.typed:
        reason = reason.when(is_unparseable(kind, name), f"unreadable_{name}")
    return reason


def cast_inspections(raw: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select the inspection id and cast the reported columns. Unparseable values become null."""
    columns = (
        _typed(INSPECTIONS, name).alias(name) if name in INSPECTIONS.typed else name
        for name in REPORTED_COLUMNS
    )
    return raw.select(*extra_columns, "inspection_id", *columns)


def cast_and_count_unparseable(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply ``cast_inspections`` and count each row's unparseable values in ``unreadable_count``."""
    present_count = sum(_is_present(name).cast(INT) for name in INSPECTIONS.typed)
    parsed_count = sum(F.col(name).isNotNull().cast(INT) for name in INSPECTIONS.typed)
    typed = cast_inspections(raw, *extra_columns, present_count.alias("_given"))
    return typed.withColumn("unreadable_count", F.col("_given") - parsed_count).drop(
        "_given"
    )


def cast_violations(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Select and cast the violation key columns. An unparseable risk flag becomes null."""
    return raw.select(
        *extra_columns,
        "inspection_id",
        "inspection_item",
        F.coalesce("inspection_type", F.lit(MISSING_TYPE)).alias("inspection_type"),
        _typed(VIOLATIONS, "foodborne_illness_risk").alias("foodborne_illness_risk"),
    )


def count_occurrences(typed: DataFrame) -> DataFrame:
    """The distinct rows of ``type_violations``, each with its ``num_item_violations``."""
    return typed.groupBy(*typed.columns).agg(
        F.count("*").cast(INT).alias("num_item_violations")
    )


def count_violations(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Count rows per violation key. The flag is cast first, so 'Yes' and 'true' group together."""
    return count_occurrences(cast_violations(raw, *extra_columns))
