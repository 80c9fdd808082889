"""Materialize intermediate tables in shared storage so that they survive executor loss."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridcast.session import resolve_output_folder

Store = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Previous values per session and config key, one per active context. The first is the original.
_saved_settings: dict[tuple[SparkSession, str], list[str]] = {}
_lock = threading.Lock()


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: bool | int
) -> Iterator[None]:
    """Temporarily override a session config. Contexts in different threads may overlap.

    The original value is restored when the last context exits.
    """
    key = spark, name
    with _lock:
        _saved_settings.setdefault(key, []).append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            saved_values = (
                _saved_settings[key]
                if len(_saved_settings[key]) > 1
                else _saved_settings.pop(key)
            )
            spark.conf.set(name, saved_values.pop())


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which queries delete their shuffle files on completion."""
    return session_setting(spark, SHUFFLE_CLEANUP_CONF, True)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, deleting its shuffle files immediately."""
    with shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute a DataFrame once by writing it to a new table in shared storage, then read it back."""
    return _write_and_read_back(df, resolve_output_folder(df.sparkSession, name, None))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    folder = resolve_output_folder(spark, "scratch", None)
    try:
        yield lambda df: _write_and_read_back(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
