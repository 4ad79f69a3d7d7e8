"""Read Parquet inputs with explicit schemas from a folder with one ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from platewatch import schemas

SCHEMAS = {
    "inspections": schemas.INSPECTION_SCHEMA,
    "violations": schemas.VIOLATION_SCHEMA,
    "inspection_feed": schemas.INSPECTIONS.extract,
    "violation_feed": schemas.VIOLATIONS.extract,
    "feed_pages": schemas.FEED_PAGE_SCHEMA,
    "inspection_history": schemas.INSPECTIONS.history,
    "violation_history": schemas.VIOLATIONS.history,
    "initial_geocodes": schemas.SAVED_GEOCODE_SCHEMA,
    "geocoder_replies": schemas.GEOCODER_RESPONSE_SCHEMA,
    "score_requests": schemas.SCORE_REQUEST_SCHEMA,
    "api_tokens": schemas.API_TOKEN_SCHEMA,
    "search_points": schemas.SEARCH_POINT_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by its name in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read(spark, data_dir, name) for name in names]
