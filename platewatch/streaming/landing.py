"""Landing zones for streaming ingestion of JSON deliveries."""

import math
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from platewatch.operators.upsert import any_null
from platewatch.schemas import STRING, columns
from platewatch.session import enable_concurrent_writers
from platewatch.sources.files import FileSystem

CORRUPT_FILE_COLUMN = "damaged_file"

# By default Spark skips files a week older than the newest, and renames preserve modification times.
_MAX_FILE_AGE = "365000d"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class Landing:
    """A directory that receives deliveries, each a folder of JSON Lines files such as one extract.

    A delivery is staged under ``incoming`` and then renamed into ``arrived``, so a micro-batch
    contains either all of it or none of it. This requires atomic directory renames.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.files = FileSystem(spark, folder)
        self.files.make_folder(f"{folder}/arrived")

    def stream(self) -> DataFrame:
        """Stream the delivered rows, failing on corrupt records to avoid loading a partial extract."""
        return self._read(self.schema, mode="FAILFAST")

    def lenient_stream(self, *required_columns: str) -> DataFrame:
        """Stream the delivered rows with a ``CORRUPT_FILE_COLUMN`` that is null for valid records.

        A record that cannot be parsed, or has a null in any of ``required_columns``, yields a row
        containing only its file path. The raw text is discarded because it may contain secrets.
        """
        schema = columns(self.schema, _line=STRING)
        raw_df = self._read(
            schema, mode="PERMISSIVE", columnNameOfCorruptRecord="_line"
        )
        is_corrupt = F.col("_line").isNotNull() | any_null(list(required_columns))
        return raw_df.select(
            *(
                F.when(~is_corrupt, F.col(name)).alias(name)
                for name in self.schema.names
            ),
            F.when(is_corrupt, F.col("_metadata.file_path")).alias(CORRUPT_FILE_COLUMN),
        )

    def _read(self, schema: StructType, **options: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema).options(**options)
        return reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE).json(
            f"{self.folder}/arrived"
        )

    def prepare(self, df: DataFrame, label: Column) -> list["Delivery"]:
        """Stage one delivery per ``label`` value without making it visible to the stream."""
        staging_dir = f"{self.folder}/incoming/{uuid.uuid4().hex}"
        labeled_df = df.select(*self.schema.names, label.cast("string").alias("label"))
        enable_concurrent_writers(df.sparkSession)
        labeled_df.write.partitionBy("label").option(
            "timestampNTZFormat", _TIMESTAMP_FORMAT
        ).json(staging_dir)
        partition_paths = self.files.partitions(staging_dir, "label")
        return [Delivery(value, path, self) for value, path in partition_paths.items()]


class Delivery(NamedTuple):
    """Files staged by ``Landing.prepare`` that are not yet visible to the stream."""

    label: str
    folder: str
    landing: Landing

    def arrive(self) -> None:
        """Atomically publish the staged files to the stream."""
        self.landing.files.move(
            self.folder, f"{self.landing.folder}/arrived/{uuid.uuid4().hex}"
        )


def replay(
    deliveries: list[Delivery],
    start_job: Callable[[], StreamingQuery],
    num_batches: int,
) -> None:
    """Publish deliveries in label order, in ``num_batches`` batches, running the job after each.

    Each run resumes from the job's checkpoint, as it would under a scheduler.
    """
    pending = sorted(deliveries, key=lambda delivery: delivery.label)
    batch_size = max(math.ceil(len(pending) / num_batches), 1)
    for offset in range(0, max(len(pending), 1), batch_size):
        for delivery in pending[offset : offset + batch_size]:
            delivery.arrive()
        start_job().awaitTermination()
