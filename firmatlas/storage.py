"""Shared storage utilities: scratch directories, materialized intermediate tables and file system helpers.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. They survive executor
loss, and Spark plans downstream joins from their actual size, so a table is broadcast only
when its files really are small.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Remove shuffle files as soon as a table is written instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maps each overridden setting to its reference count across all threads and its original value.
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_settings_lock = Lock()

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "scratch folder of the enclosing block", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, scoped to the application or :func:`brief_scratch` block."""
    parent = _scoped_scratch_folder.get() or _get_application_folder(
        spark, get_checkpoint_dir(spark)
    )
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def brief_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, so that long-running jobs do not accumulate them."""
    folder = new_scratch_path(spark, "block")
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage."""
    folder = new_scratch_path(df.sparkSession, prefix)
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return metrics observed during the write (0 for empty input)."""
    observation = Observation()
    table = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items())),
        prefix,
    )
    observed = observation.get
    return table, {name: observed.get(name) or 0 for name in metrics}


def to_local_relation(df: DataFrame) -> DataFrame:
    """Collect a DataFrame known to be small into a local relation, so that reusing it triggers no further jobs."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def has_data_files(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a data file or contains one at any depth, ignoring markers such as _SUCCESS."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.isDirectory(path):
        return file_system.exists(path)
    files = file_system.listFiles(path, True)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def allows_accented_names(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` supports non-ASCII file names. On a local disk, the JVM needs a UTF-8 locale."""
    file_system, _ = _resolve_hadoop_path(spark, folder)
    return (
        file_system.getUri().getScheme() != "file"
        or spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. Each is restored when the last context that overrides it exits."""
    with _settings_lock:
        for name, value in settings.items():
            ref_count, original = _active_overrides.get(
                (spark, name), (0, spark.conf.get(name, None))
            )
            _active_overrides[spark, name] = ref_count + 1, original
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                ref_count, original = _active_overrides.pop((spark, name))
                if ref_count > 1:
                    _active_overrides[spark, name] = ref_count - 1, original
                elif original is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmatlas-"))
    return sc.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    """Return this application's scratch directory, which is created on first use and deleted by Hadoop on exit."""
    folder = f"{parent.rstrip('/')}/firmatlas-{uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
