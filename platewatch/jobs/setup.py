"""Initialize a warehouse, optionally migrating rows from a legacy system."""

from functools import partial

from pyspark.sql import DataFrame

from platewatch.operators.execution import run_concurrently
from platewatch.operators.upsert import find_invalid_keys
from platewatch.plans.search_function import (
    register_candidates,
    register_nearest_function,
)
from platewatch.schemas import INSPECTIONS, VIOLATIONS, RecordKind
from platewatch.sources.table import Table
from platewatch.sources.warehouse import Warehouse, register_view

_MAX_ERROR_EXAMPLES = 5


class PrimaryKeyViolationError(ValueError):
    """Raised when input rows for a curated table have a null or duplicate primary key."""


def set_up(
    warehouse: Warehouse,
    inspections: DataFrame | None = None,
    violations: DataFrame | None = None,
) -> None:
    """Create missing raw, stage and curated tables, insert any rows, and register the SQL objects.

    Both primary keys are validated before anything is written. Rows whose key already exists are
    skipped, so the operation is idempotent.
    """
    spark = warehouse.spark
    inputs = [(INSPECTIONS, inspections), (VIOLATIONS, violations)]
    run_concurrently(
        spark, *(partial(_validate_primary_key, kind, rows) for kind, rows in inputs)
    )
    unseeded_tables = [
        warehouse.raw(INSPECTIONS),
        warehouse.raw(VIOLATIONS),
        warehouse.saved_geocodes,
    ]
    run_concurrently(
        spark,
        *(partial(_create_if_not_exists, table) for table in unseeded_tables),
        *(
            partial(_insert_new_rows, warehouse.curated(kind), kind, rows)
            for kind, rows in inputs
        ),
    )
    register_sql_objects(warehouse)


def register_sql_objects(warehouse: Warehouse) -> None:
    """Register the SQL view and search function in the warehouse's Spark session.

    Both reflect each new inspections version as soon as a job in this session publishes it.
    """
    register_nearest_function(warehouse.inspections.read())
    warehouse.inspections.follow(register_candidates)
    warehouse.inspections.follow(register_view)


def _validate_primary_key(kind: RecordKind, rows: DataFrame | None) -> None:
    examples = (
        []
        if rows is None
        else find_invalid_keys(rows, kind.key).take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        raise PrimaryKeyViolationError(
            f"Null or repeated keys in {kind.name}, such as {examples}"
        )


def _create_if_not_exists(table: Table) -> None:
    if not table.exists():
        table.publish(table.read())


def _insert_new_rows(table: Table, kind: RecordKind, rows: DataFrame | None) -> None:
    if rows is None:
        _create_if_not_exists(table)
    elif table.exists():
        table.append(rows.join(table.read(), kind.key, "left_anti"))
    else:
        table.publish(rows)
