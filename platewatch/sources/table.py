"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place is unsafe while it is being read or if the job fails. Instead, rows
are written to a new directory, and a numbered manifest then lists the table's data paths. A job
that fails before that commit leaves the table unchanged. If another writer publishes while an
update is being written, the update is rejected to prevent a lost update (optimistic concurrency).

Small updates are copy-on-write: only files that contain affected rows are rewritten, and the new
version reuses the rest.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from platewatch.operators.execution import run_concurrently, create_small_dataframe
from platewatch.operators.upsert import prepare_upsert
from platewatch.sources.files import FileSystem, literal_pattern, uri_to_path

Transform = Callable[[DataFrame], DataFrame]

_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1024**2,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    # Row groups are sized by their stored bytes, so the compression ratio must stay bounded.
    "parquet.enable.dictionary": False,
    "compression": "snappy",
}

# Per session, maps each publish listener to the path of the table it is subscribed to.
_FOLLOWERS: WeakKeyDictionary[SparkSession, dict[Callable, str]] = WeakKeyDictionary()


class ConcurrentUpdateError(RuntimeError):
    """Another version was published after this update read the table. Rerun the job."""


class TableVersion(NamedTuple):
    """Contents of a version manifest. ``buckets`` is 0 unless written by a ``BucketedTable``."""

    paths: list[str]
    note: dict
    buckets: int


class StagedVersion(NamedTuple):
    """A table's next version: fully written, but not yet visible to readers.

    ``base`` is the version it was derived from, or None if it does not depend on one.
    """

    table: "Table"
    paths: list[str]
    buckets: int = 0
    base: int | None = None

    def publish(self, note: dict | None = None) -> None:
        """Commit this as the table's current version."""
        self.table.point_to(self.paths, note, self.buckets, self.base)


class Table:
    """A versioned table stored at ``path``. A ``key`` is required only for merges.

    A writer can attach commit metadata, such as its progress, to a version as a ``note``. The note
    is committed atomically with the rows, so a restarted writer can tell what is already loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.files = FileSystem(spark, path)
        self.path = self.files.absolute(path)

    def version(self) -> int:
        """Return the current version number, starting at 1, or 0 if none has been published."""
        manifest_name = self.files.last_name(f"{self.path}/versions", "[0-9]*.json")
        return int(manifest_name.removesuffix(".json")) if manifest_name else 0

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version() > 0

    def paths(self, version: int | None = None) -> list[str]:
        """Return the Parquet directories and files of a version (default: current)."""
        return self._describe(version).paths

    def note(self, version: int | None = None) -> dict:
        """Return the commit metadata of a version (default: current)."""
        return self._describe(version).note

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of a version (default: current). Later commits do not affect it."""
        return self._read(self.paths(version))

    def follow(self, listener: Callable[[DataFrame], object]) -> None:
        """Call ``listener`` with the table's rows now and whenever this session publishes a version.

        Replaces the listener's subscription to any other table.
        """
        _FOLLOWERS.setdefault(self.spark, {})[listener] = self.path
        listener(self.read())

    def publish(self, df: DataFrame, note: dict | None = None) -> None:
        """Overwrite the table with ``df``, regardless of versions published during the write."""
        self.draft(df).publish(note)

    def rewrite(self, transform: Transform, note: dict | None = None) -> None:
        """Overwrite the table with the result of applying ``transform`` to its current rows."""
        base_version = self.version()
        self.draft(transform(self.read(base_version)), base_version).publish(note)

    def append(self, df: DataFrame, note: dict | None = None) -> None:
        """Append rows without rewriting existing files."""
        base_version = self.version()
        StagedVersion(
            self, [*self.paths(base_version), self._write(df)], base=base_version
        ).publish(note)

    def replace_where(
        self, condition: Column, df: DataFrame, note: dict | None = None
    ) -> None:
        """Idempotently replace the rows that match ``condition`` with ``df``."""

        def replace_rows(target_df: DataFrame) -> DataFrame:
            return target_df.filter(~condition.eqNullSafe(True)).unionByName(df)

        self.draft_update(
            lambda target_df: target_df.filter(condition), [replace_rows]
        ).publish(note)

    def merge(self, *changes: DataFrame, keep: Collection[str] = ()) -> None:
        """Upsert rows by the table's key. See ``prepare_upsert`` for the merge semantics."""
        self.draft_merge(*changes, keep=keep).publish()

    def draft(self, df: DataFrame, base_version: int | None = None) -> StagedVersion:
        """Stage ``df`` as the next version. Pass ``base_version`` if it derives from this table."""
        return StagedVersion(self, [self._write(df)], base=base_version)

    def draft_merge(
        self, *changes: DataFrame, keep: Collection[str] = ()
    ) -> StagedVersion:
        """Stage the result of ``merge`` without publishing it.

        A small merge writes changed and unchanged rows to separate files, because the next
        extract mostly repeats the rows that this one changed. A large merge touches nearly all
        files anyway, so it runs as a single join against the full table.
        """
        upsert = prepare_upsert(self.key, changes, keep)
        if upsert.is_small:
            return self.draft_update(upsert.touched, [upsert.unchanged, upsert.changed])
        base_version = self.version()
        return self.draft(upsert.merged(self.read(base_version)), base_version)

    def draft_update(
        self, touched: Transform, updates: Sequence[Transform]
    ) -> StagedVersion:
        """Stage a copy-on-write update of the files that contain rows selected by ``touched``.

        ``touched`` filters the existing rows, and only the columns it references are scanned across
        the full table. Each transform in ``updates`` receives all rows of the affected files, and
        its output is written to a separate directory.
        """
        base_version = self.version()
        touched_files, untouched_files = self._split_files(
            self.read(base_version), touched
        )
        df = self._read(touched_files)
        write_tasks = (partial(self._write, update(df)) for update in updates)
        return StagedVersion(
            self,
            [*untouched_files, *run_concurrently(self.spark, *write_tasks)],
            base=base_version,
        )

    def compact(self) -> None:
        """Rewrite the table to compact the small files left by repeated merges or appends."""
        self.rewrite(lambda df: df, self.note())

    def point_to(
        self,
        paths: Iterable[str],
        note: dict | None = None,
        buckets: int = 0,
        base_version: int | None = None,
    ) -> None:
        """Commit existing Parquet data as the table's next version without copying it."""
        manifest = TableVersion(list(paths), note or {}, buckets)
        next_version = (self.version() if base_version is None else base_version) + 1
        try:
            self.files.write(
                self._version_file(next_version),
                json.dumps(manifest._asdict()).encode(),
            )
        except FileExistsError:
            raise ConcurrentUpdateError(
                f"Another job wrote version {next_version} of {self.path}"
            ) from None
        for listener, path in list(_FOLLOWERS.get(self.spark, {}).items()):
            if path == self.path:
                listener(self.read())

    def new_folder(self) -> str:
        """Return a unique data directory path that can later be committed with ``point_to``."""
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and aborted writes. They must be deleted manually."""
        data_dir = f"{self.path}/data/"
        referenced_dirs = {
            path.removeprefix(data_dir).partition("/")[0] for path in self.paths()
        }
        return [
            data_dir + name
            for name in self.files.names(data_dir)
            if name not in referenced_dirs
        ]

    def _split_files(
        self, target_df: DataFrame, touched: Transform
    ) -> tuple[list[str], list[str]]:
        """Split the files of ``target_df`` into those that contain a touched row and the rest."""
        files = {uri_to_path(uri) for uri in target_df.inputFiles()}
        if len(files) <= 1:
            return list(files), []
        touched_df = touched(
            target_df.withColumn("_file", F.col("_metadata.file_path"))
        )
        touched_files = {
            uri_to_path(uri)
            for (uri,) in touched_df.select("_file").distinct().collect()
        }
        return sorted(touched_files), sorted(files - touched_files)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(literal_pattern, paths))

    def _write(self, df: DataFrame) -> str:
        output_dir = self.new_folder()
        self._writer(df).parquet(output_dir)
        return output_dir

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(*self.schema.names).to(self.schema).write

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010}.json"

    def _describe(self, version: int | None) -> TableVersion:
        resolved_version = self.version() if version is None else version
        if resolved_version == 0:
            return TableVersion(paths=[], note={}, buckets=0)
        return TableVersion(
            **json.loads(self.files.read(self._version_file(resolved_version)))
        )


class LargeRowTable(Table):
    """A table that uses small row groups because each row can be several megabytes.

    By default, Parquet buffers at least 100 rows before checking their size, and Spark reads
    thousands of rows from a row group per batch. Statistics are disabled for string columns: the
    writer keeps each row group's min and max in memory until the file is closed, which here would
    amount to most of the file.
    """

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        string_columns = (
            field.name
            for field in self.schema
            if isinstance(field.dataType, StringType)
        )
        stats_options = {
            f"parquet.column.statistics.enabled#{name}": False
            for name in string_columns
        }
        return super()._writer(df).options(**_SMALL_ROW_GROUP_OPTIONS, **stats_options)
