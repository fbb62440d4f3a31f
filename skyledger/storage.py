"""Shared storage for intermediate results that survive executor loss, and for marker files."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Staging truncates lineage, so shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_local_default: str | None = None
# Folders created for intermediate results in the innermost ``staging`` context.
_created_folders: ContextVar[list[str]] = ContextVar("made")


def set_local_default(folder: str) -> None:
    """Set the fallback folder for local sessions that leave ``spark.checkpoint.dir`` unset."""
    global _local_default
    _local_default = folder


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    Only local sessions may leave it unset. They fall back to the folder passed to
    ``set_local_default``, then to a folder in the Spark warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = (
            _local_default
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints.tmp"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path under the shared folder."""
    return f"{shared_folder(spark)}/skyledger/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Use for aggregates and iterative steps."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (tracked_folders := _created_folders.get(None)) is not None:
        tracked_folders.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def stage(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet. Use for large data that later steps read in part."""
    return stage_result(rows.sparkSession, lambda: rows)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``compute`` and delete its intermediate results."""
    folder = scratch_folder(spark, "stage")
    _created_folders.get([]).append(folder)
    with staging(spark):
        df = compute()
        with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the data written by ``stage`` and ``checkpoint`` within this context.

    Use it around a job that publishes its outputs. DataFrames created inside are invalid after exit.
    """
    token = _created_folders.set(tracked_folders := [])
    try:
        yield
    finally:
        _created_folders.reset(token)
        for folder in tracked_folders:
            _remove(spark, folder)


class StagingFolder:
    """A unique folder under ``parent`` for data to retain on failure and delete on success."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self._spark, self._path = spark, f"{parent}/{self.name}"

    def store(self, rows: DataFrame) -> DataFrame:
        rows.write.parquet(self._path)
        return self._spark.read.schema(rows.schema).parquet(self._path)

    def release(self) -> None:
        """Delete any data written by this instance's ``store``."""
        _remove(self._spark, self._path)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in ``folder`` that match a glob, or ``[]`` if the folder does not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return [
        entry.getPath().getName()
        for entry in filesystem.listStatus(hadoop_path, glob_filter)
    ]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified URI."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toString()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small marker file by writing a temp file and renaming it."""
    filesystem, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = filesystem.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not filesystem.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def _remove(spark: SparkSession, own_folder: str) -> None:
    filesystem, hadoop_path = _resolve(spark, own_folder)
    filesystem.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
