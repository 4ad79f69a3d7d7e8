"""Post-load data quality checks. They write reports and never modify the checked tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.operators.execution import materialize, run_concurrently
from platewatch.plans import change_audits, quality
from platewatch.plans.search_function import FUNCTION_NAME
from platewatch.schemas import INSPECTIONS, LONG, VIOLATIONS
from platewatch.sources.feed_pages import (
    broken_pages,
    explode_page_records,
    parse_pages,
)
from platewatch.sources.warehouse import VIEW_NAME, Warehouse

log = logging.getLogger(__name__)


def run_checks(warehouse: Warehouse) -> DataFrame:
    """Write the results of each check under ``reports`` and return the summary."""
    inspections = warehouse.inspections.read()
    violations = warehouse.violations.read()
    get_latest_inspections = partial(quality.newest, INSPECTIONS, inspections)
    checks = {
        "inspections_without_violations": partial(
            quality.inspections_without_violations, inspections, violations
        ),
        "orphan_violations": partial(
            quality.orphan_violations, violations, inspections
        ),
        "ungeocoded_facilities": partial(quality.ungeocoded_facilities, inspections),
        "recently_created_inspections": partial(get_latest_inspections, "created_ymd"),
        "recently_updated_inspections": partial(get_latest_inspections, "updated_ymd"),
        "most_recent_inspections": partial(get_latest_inspections, "inspection_date"),
        "recently_created_violations": partial(
            quality.newest, VIOLATIONS, violations, "created_ymd"
        ),
    }

    def write_report(name: str) -> DataFrame:
        return warehouse.save(f"reports/{name}", checks[name]())

    without_violations, orphans, *_ = run_concurrently(
        warehouse.spark, *(partial(write_report, name) for name in checks)
    )
    summary = quality.summary(inspections, violations, without_violations, orphans)
    return warehouse.save("reports/summary", summary)


def scan_pages(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Return the records from all valid feed pages and write a report of the broken pages."""
    parsed = materialize(parse_pages(pages))
    broken_count = warehouse.save(
        "reports/broken_pages", broken_pages(parsed).hint("rebalance")
    ).count()
    if broken_count:
        log.warning(
            "%d broken pages are listed in %s/reports/broken_pages",
            broken_count,
            warehouse.root,
        )
    return explode_page_records(parsed)


def check_search(
    spark: SparkSession, latitude: float, longitude: float, k: int
) -> DataFrame:
    """Call the registered SQL search function and return its results with the view's row counts."""
    count_exprs = (
        "count(*) AS view_rows, count(latitude, longitude) AS view_located_rows"
    )
    view_counts = spark.sql(f"SELECT {count_exprs} FROM {VIEW_NAME}").first().asDict()
    search_call = f"{FUNCTION_NAME}({float(latitude)}, {float(longitude)}, {int(k)})"
    count_cols = (
        F.lit(count).cast(LONG).alias(name) for name, count in view_counts.items()
    )
    return spark.sql(f"SELECT * FROM {search_call}").select(*count_cols, "*")


def reconcile(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Write and return the inspections that are missing or stale relative to the feed."""
    worklist = change_audits.find_missing_or_stale(
        warehouse.inspections.read(), extracts
    )
    return warehouse.save("reports/backfill_worklist", worklist)
