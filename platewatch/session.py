"""Spark session setup, package configuration and the shared folder for intermediate results."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from platewatch.sources.files import FileSystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
ROWS_PER_TASK_CONF = "spark.platewatch.rowsPerTask"
BROADCAST_BYTES_CONF = "spark.platewatch.broadcastBytes"
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    MAX_FILE_WRITERS_CONF: "16",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_INIT_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("platewatch").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum row count of a group that an operator may assign to one task."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "100000"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in measured in-memory bytes, or -1 if disabled.

    Spark's own threshold applies to compressed file size estimates, so it is lower than this
    limit. Disabling Spark's automatic broadcasts also disables these.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 1024**2)))


def max_streamed_shuffle_tasks(spark: SparkSession) -> int:
    """Return the maximum shuffle partition count that avoids buffering map output in memory."""
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Allow each task in a ``partitionBy`` write to keep files open for multiple partitions.

    By default, a task first sorts its rows by partition, using as much memory as it can acquire.
    An existing session setting is preserved. The value set here is never reset, because writes
    in other threads may depend on it.
    """
    if spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None:
        spark.conf.set(MAX_FILE_WRITERS_CONF, SETTINGS[MAX_FILE_WRITERS_CONF])


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder, which is accessible to all executors.

    It is created under ``spark.checkpoint.dir``, which may be left unset only in local mode.
    """
    sc = spark.sparkContext
    with _INIT_LOCK:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or _create_temp_folder(
                spark
            )
            sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> str:
    """Create a temporary folder that is deleted on process exit."""
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="platewatch-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers."""
    archive_name = "platewatch-modules.zip"
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, so --py-files already distributed it to the workers.
    with _INIT_LOCK:
        if not any(
            path.endswith(archive_name) for path in spark.sparkContext.listFiles
        ):
            path = f"{scratch_folder(spark, 'code')}/{archive_name}"
            FileSystem(spark, path).write(path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
