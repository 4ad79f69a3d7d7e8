"""Tables bucketed by key so that merges do not shuffle the target table."""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewatch.operators.execution import union_all
from platewatch.operators.upsert import prepare_upsert
from platewatch.sources.table import StagedVersion, Table, Transform


class BucketedTable(Table):
    """A table with one sorted file per bucket. Each merge rewrites it with one task per bucket.

    Use it when a load has too many keys to broadcast and would rewrite most files anyway. An
    existing table is converted on its next write and remains readable by a plain ``Table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        buckets: int,
    ):
        super().__init__(spark, path, schema, key)
        self.buckets = buckets

    def read(self, version: int | None = None) -> DataFrame:
        """Read a table version, exposing its bucketing metadata to Spark's planner."""
        paths, _, num_buckets = self._describe(version)
        if not num_buckets:
            return self._read(paths)
        key_sql = ", ".join(self.key)
        location = json.dumps(paths[0])
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet LOCATION {location}"
                f" CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {num_buckets} BUCKETS"
            )
            return self.spark.table(table_name)

    def draft(self, df: DataFrame, base_version: int | None = None) -> StagedVersion:
        """Repartition ``df`` by key and stage it as sorted buckets."""
        return self._draft_buckets(
            df.repartition(self.buckets, *self.key), base_version
        )

    def draft_merge(
        self, *changes: DataFrame, keep: Collection[str] = ()
    ) -> StagedVersion:
        """Stage an upsert: shuffle the changes by key, then join and write each bucket."""
        base_version = self.version()
        if self._describe(base_version).buckets != self.buckets:
            return super().draft_merge(*changes, keep=keep)
        upsert = prepare_upsert(self.key, changes, keep)
        return self._draft_buckets(
            upsert.merged(self.read(base_version), self.buckets), base_version
        )

    def draft_update(
        self, touched: Transform, updates: Sequence[Transform]
    ) -> StagedVersion:
        """Stage ``updates`` as a full rewrite, since all bucket files must share one folder."""
        base_version = self.version()
        df = self.read(base_version)
        return self.draft(union_all(update(df) for update in updates), base_version)

    def _draft_buckets(self, df: DataFrame, base_version: int | None) -> StagedVersion:
        folder = self.new_folder()
        writer = self._writer(df).bucketBy(self.buckets, *self.key).sortBy(*self.key)
        with self._catalog_entry() as table_name:
            writer.saveAsTable(table_name, format="parquet", path=folder)
        return StagedVersion(self, [folder], self.buckets, base_version)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only through its catalog. The table is external, so dropping it
        does not delete the data files.
        """
        table_name = f"platewatch_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
