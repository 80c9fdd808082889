"""Spark session setup and shared storage for checkpoints and intermediate job data."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridcast.sources.folders import ManagedFolders

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the library. Results never depend on these settings."""
    conf = SparkConf().setAppName("gridcast")
    conf.setAll(list({**SESSION_DEFAULTS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder, which is
    removed when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="gridcast-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job_name: str, output: str | None
) -> str:
    """Return ``output`` if given, otherwise a unique path for this run in the shared folder."""
    if output is not None:
        return str(output).rstrip("/")
    return f"{get_shared_folder(spark)}/gridcast/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[ManagedFolders]:
    """Yield a scratch folder on shared storage and delete it when the context exits."""
    shared_folders = ManagedFolders(spark, f"{get_shared_folder(spark)}/gridcast")
    name = f"scratch-{uuid.uuid4().hex}"
    try:
        yield ManagedFolders(spark, shared_folders.claim(name))
    finally:
        shared_folders.remove(name)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory to the shared folder if it is not already set."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, where it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
