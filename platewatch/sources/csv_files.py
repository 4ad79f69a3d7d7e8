"""Lossless CSV exports that preserve whitespace, quotes, line breaks, nulls and empty strings.

An empty field is null and ``""`` is an empty string. Multiline CSV files are not splittable
across tasks, so exports are folders of moderately sized files.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewatch.operators.execution import partition_by_folder
from platewatch.schemas import SAVED_GEOCODE_SCHEMA, RecordKind
from platewatch.session import enable_concurrent_writers
from platewatch.sources.files import FileSystem

_ROWS_PER_FILE = 500_000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The files are already non-splittable, so gzip does not reduce read parallelism.
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )


def _build_csv_reader(
    spark: SparkSession, schema: StructType, line_sep: str
) -> DataFrameReader:
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        lineSep=line_sep,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # The default is NUL, which would be stripped from values that also contain a quote.
        charToEscapeQuoteEscaping='"',
        # Spark reads even quoted strings equal to nullValue as null, so use a unique sentinel.
        nullValue=uuid.uuid4().hex,
    )


def write_history(history_df: DataFrame, kind: RecordKind, folder: str) -> None:
    """Write raw rows to a new ``folder`` as gzipped CSV, partitioned by ``source_file``."""
    enable_concurrent_writers(history_df.sparkSession)
    df = history_df.select(*kind.history.names)
    partitioned_df = partition_by_folder(df, "source_file", together=["inspection_id"])
    _writer(partitioned_df).options(**_FAST_GZIP_OPTIONS).partitionBy(
        "source_file"
    ).csv(folder)


def read_history(
    spark: SparkSession, kind: RecordKind, folder: str, line_sep: str = "\n"
) -> DataFrame:
    """Read all exports in ``folder`` as string columns, with each row's ``source_file``.

    An export is either a file or a partition folder written by ``write_history``. A mismatched
    header or malformed record raises an error.
    """
    if FileSystem(spark, folder).partitions(folder, "source_file"):
        df = _build_csv_reader(spark, kind.history, line_sep).csv(folder)
        return df.withColumn("source_file", F.coalesce("source_file", F.lit("")))
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return (
        _build_csv_reader(spark, kind.raw, line_sep)
        .csv(folder)
        .withColumn("source_file", file_name)
    )


def write_geocodes(geocodes_df: DataFrame, folder: str) -> None:
    """Write saved geocodes to a new ``folder``. File names sort in row order."""
    _writer(geocodes_df.select(*SAVED_GEOCODE_SCHEMA.names)).csv(folder)


def read_geocodes(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read saved geocodes from a CSV file or a folder of CSV files."""
    return _build_csv_reader(spark, SAVED_GEOCODE_SCHEMA, line_sep).csv(path)
