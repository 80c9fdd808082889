"""Size-bounded Parquet files and the manifests that index them by key.

A manifest is a regular table with one row per key and file, so files can be pruned with a join
without opening them. Committing a manifest adds its files to a store. Data and manifest files are
both sorted by key and use small pages, whose value ranges Parquet records in its page index.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.sources.folders import write_committed

PAGE_ROWS = 2048


def build_manifest_schema(schema: StructType, key_cols: Sequence[str]) -> StructType:
    """Build a schema of the key columns, store-relative file path, file size and key row count."""
    file_fields = StructType.fromDDL("file string, file_bytes bigint, rows bigint")
    return StructType([*(schema[name] for name in key_cols), *file_fields])


def write_files(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    file_rows: int = 0,
    file_by: Sequence[str] = (),
    files: int = 1,
) -> DataFrame:
    """Write sorted files into a new subfolder of a store, and return their manifest.

    Rows with the same key are co-located, unless they exceed one task's capacity or ``file_rows``.
    With ``file_by``, exactly one file is written per value of those columns instead. The first
    column must be a partition id below ``files``, and each id is written by a separate task.
    """
    if file_by:
        clustered_df = df.repartitionById(files, F.col(file_by[0]).cast("int"))
    else:
        clustered_df = df.hint("rebalance", *key_cols)
    sorted_df = clustered_df.sortWithinPartitions(*file_by, *key_cols, *order_by)
    write_committed(
        sorted_df, path, partition_by=file_by, file_rows=file_rows, page_rows=PAGE_ROWS
    )
    written_df = df.sparkSession.read.schema(df.select(*key_cols).schema).parquet(path)
    file = F.substring_index("_metadata.file_path", "/", -2 - len(file_by)).alias(
        "file"
    )
    size = F.col("_metadata.file_size").alias("file_bytes")
    return (
        written_df.select(*key_cols, file, size)
        .groupBy(*key_cols, "file", "file_bytes")
        .agg(F.count("*").alias("rows"))
    )


def write_manifest(manifest: DataFrame, path: str, key_cols: Sequence[str]) -> None:
    """Commit a manifest sorted by key, so a lookup reads one page regardless of the key count."""
    write_committed(manifest.orderBy(*key_cols, "file"), path, page_rows=PAGE_ROWS)


def listed_files(manifest: DataFrame) -> list[str]:
    """Collect a manifest's distinct file paths, which Spark needs on the driver to scan them."""
    return sorted(file for (file,) in manifest.select("file").distinct().collect())
