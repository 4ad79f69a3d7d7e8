"""Data quality audits that run on raw input before it is loaded."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.text import declared_fields
from platewatch.operators.execution import materialize, union_all
from platewatch.operators.joins import join_lookup
from platewatch.operators.upsert import any_null
from platewatch.plans import records
from platewatch.plans.batches import REPEATED_KEY
from platewatch.schemas import INSPECTION_FIELDS, STRING, TIMESTAMP_NTZ, RecordKind
from platewatch.sources.feed_pages import parse_pages

_LINEAGE_COLUMNS = ["source_table", "extracted_at", "source_file"]


class RawInput(NamedTuple):
    """Raw rows of one kind, with lineage columns for their source table and extract or file."""

    kind: RecordKind
    rows: DataFrame

    @classmethod
    def of_feed(
        cls, table_name: str, kind: RecordKind, extracts: DataFrame
    ) -> "RawInput":
        """Build an input from feed records, using curated column names."""
        lineage = {
            "source_table": F.lit(table_name),
            "source_file": F.lit(None).cast(STRING),
        }
        return cls(
            kind,
            records.to_raw_schema(kind, extracts, "extracted_at").withColumns(lineage),
        )

    @classmethod
    def of_history(
        cls, table_name: str, kind: RecordKind, history: DataFrame
    ) -> "RawInput":
        """Build an input from exports, ignoring placeholder scores that the initial load clears."""
        lineage = {
            "source_table": F.lit(table_name),
            "extracted_at": F.lit(None).cast(TIMESTAMP_NTZ),
        }
        return cls(kind, records.clear_placeholder_scores(history).withColumns(lineage))


def unreadable_values(inputs: list[RawInput]) -> DataFrame:
    """Count unparseable values by batch, inspection and column."""

    def find_unparseable(kind: RecordKind, df: DataFrame) -> DataFrame:
        unparseable = (
            F.when(records.is_unparseable(kind, name), F.col(name))
            for name in kind.typed
        )
        by_column = F.map_from_arrays(F.lit(kind.typed), F.array(*unparseable))
        exploded = F.explode(by_column).alias("column_name", "raw_value")
        return df.select(*_LINEAGE_COLUMNS, "inspection_id", exploded).dropna(
            subset="raw_value"
        )

    parse_errors = union_all(find_unparseable(*source) for source in inputs)
    return parse_errors.groupBy(*parse_errors.columns).agg(
        F.count("*").alias("row_count")
    )


def bad_keys(inputs: list[RawInput]) -> DataFrame:
    """Return the null and duplicate keys in each batch, with their row counts."""

    def select_candidates(kind: RecordKind, df: DataFrame) -> DataFrame:
        has_null_key = any_null(kind.required)
        problem = (
            F.when(has_null_key, "null_key").otherwise(REPEATED_KEY).alias("problem")
        )
        df = df if kind.one_per_id else df.filter(has_null_key)
        return df.select(*_LINEAGE_COLUMNS, "inspection_id", problem)

    keys = union_all(select_candidates(*source) for source in inputs)
    key_counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("row_count"))
    return key_counts.filter(
        (F.col("problem") != REPEATED_KEY) | (F.col("row_count") > 1)
    )


def profile_columns(history: DataFrame) -> DataFrame:
    """Profile each export's columns: null, empty, padded and distinct counts, and maximum length."""
    column_names = history.drop("source_file").columns
    value = F.col("value")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        history.select(
            "source_file", F.posexplode(F.array(*column_names)).alias("place", "value")
        )
        .groupBy("source_file", "place", "value")
        .count()
        .groupBy(
            "source_file", F.get(F.lit(column_names), "place").alias("column_name")
        )
        .agg(
            F.sum("count").alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count_where(value == "").alias("empty_count"),
            count_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def audit_fields(pages: DataFrame) -> DataFrame:
    """Count the pages declaring each field and the records with and without it, per feed and run."""
    valid_pages = parse_pages(pages, "map<string,string>").filter(
        F.col("records").isNotNull()
    )
    run_key = ["feed_name", "extracted_at"]
    declared, keys = F.col("declared"), F.col("keys")
    # Records have few distinct key sets, so aggregate by key set before exploding into fields.
    # A null key set is a sentinel for the page itself.
    key_sets = F.array_append(
        F.transform("records", lambda record: F.map_keys(record)), F.lit(None)
    )
    key_set_counts = (
        valid_pages.select(*run_key, "field_list", F.explode(key_sets).alias("keys"))
        .groupBy(*run_key, "field_list", "keys")
        .count()
        .withColumn(
            "declared", F.coalesce(declared_fields(F.col("field_list")), F.array())
        )
    )
    fields = key_set_counts.withColumn(
        "field_name", F.explode(F.array_union(declared, F.coalesce(keys, F.array())))
    )
    is_present = F.array_contains(keys, F.col("field_name"))
    count_conditions = {
        "declaring_pages": keys.isNull(),
        "present_records": is_present,
        "padded_records": ~is_present,
    }
    return fields.groupBy(*run_key, "field_name").agg(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        )
    )


def feed_disagreements(
    violation_feed: DataFrame, inspection_feed: DataFrame
) -> DataFrame:
    """Find denormalized values in violations that match no inspection with the same extract and id.

    Most records match an inspection on every field and are filtered out before the unpivot.
    """
    join_key = ["extracted_at", "inspection_id"]
    fields = [name for name in INSPECTION_FIELDS if name != "inspection_id"]

    def aggregate_records(feed: DataFrame) -> DataFrame:
        counts = feed.dropna(subset=join_key).groupBy(*join_key, *fields).count()
        return counts.select(*join_key, F.struct(*fields).alias("record"), "count")

    def unpivot_fields(df: DataFrame) -> DataFrame:
        wide = df.select(*join_key, "count", "record.*")
        long = wide.unpivot(
            [*join_key, "count"], fields, "field_name", "violation_value"
        )
        # Wrap the value in a struct to make the join null-safe.
        return long.select(
            *join_key, F.struct("field_name", "violation_value").alias("cell"), "count"
        )

    inspections = materialize(aggregate_records(inspection_feed))
    unmatched = materialize(
        aggregate_records(violation_feed).join(
            inspections, [*join_key, "record"], "left_anti"
        )
    )
    shared_keys = (
        unmatched.select(*join_key)
        .distinct()
        .join(inspections.select(*join_key).distinct(), join_key)
    )
    violation_values, inspection_values = (
        unpivot_fields(join_lookup(df, shared_keys, join_key, "left_semi"))
        .groupBy(*join_key, "cell")
        .agg(F.sum("count").alias("row_count"))
        for df in (unmatched, inspections)
    )
    return violation_values.join(
        inspection_values, [*join_key, "cell"], "left_anti"
    ).select(*join_key, "cell.*", "row_count")
