"""Folder and Parquet utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob. A missing folder gives an empty list."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(folder))
    glob = spark._jvm.org.apache.hadoop.fs.Path(f"{escaped_folder}/{pattern}")
    statuses = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    return [status.getPath().toString() for status in statuses or []]


def write_committed(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    file_rows: int = 0,
    page_rows: int = 0,
) -> None:
    """Write Parquet with a ``_SUCCESS`` marker, even if the cluster disables these markers.

    ``file_rows`` and ``page_rows`` cap the rows per file and per page; 0 sets no limit.
    """
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer = writer.option("maxRecordsPerFile", file_rows)
    if page_rows:
        writer = writer.option("parquet.page.row.count.limit", page_rows)
    writer.parquet(path, mode=mode, partitionBy=list(partition_by))


@dataclass
class ManagedFolders:
    """Track the subfolders of ``parent`` owned by this instance and restrict deletes to them."""

    spark: SparkSession
    parent: str
    names: set[str] = field(default_factory=set)

    def claim(self, name: str) -> str:
        """Register a subfolder that must not exist yet and return its path for writing."""
        if list_matching_paths(self.spark, self.parent, name):
            raise FileExistsError(f"{self.parent}/{name}")
        self.names.add(name)
        return f"{self.parent}/{name}"

    def remove(self, name: str, subpath: str = "") -> None:
        """Delete a managed subfolder, or a ``subpath`` within it. Unmanaged names are ignored."""
        if name in self.names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(
                f"{self.parent}/{name}/{subpath}"
            )
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            if not subpath:
                self.names.remove(name)


def list_committed_versions(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the ascending versions of the ``PREFIX-N`` subfolders with a ``_SUCCESS`` marker."""
    markers = list_matching_paths(spark, folder, f"{prefix}-[0-9]*/_SUCCESS")
    return sorted(
        int(marker.removesuffix("/_SUCCESS").rpartition("-")[2]) for marker in markers
    )


def get_next_version(spark: SparkSession, folder: str) -> int:
    """Return the version after the highest ``NAME-N`` subfolder, committed or not. Starts at 1."""
    suffixes = [
        path.rpartition("-")[2]
        for path in list_matching_paths(spark, folder, "*-[0-9]*")
    ]
    return max((int(suffix) for suffix in suffixes if suffix.isdigit()), default=0) + 1


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can prune work on it."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if there is no data."""
    if not list_matching_paths(spark, path, "[!_.]*"):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)
