"""Upserts on plain Parquet."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.operators.pruning import build_key_filter, build_pruning_predicate
from gridcast.sources.folders import (
    list_committed_versions,
    create_empty_table,
    get_next_version,
    write_committed,
)
from gridcast.sources.manifest import (
    PAGE_ROWS,
    listed_files,
    build_manifest_schema,
    write_files,
    write_manifest,
)

# Maximum rows per file in an indexed table, which bounds the cost of reading a key with few rows.
FILE_ROWS = 100_000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table where each upsert replaces all rows for the incoming keys.

    Each load writes only its own rows to a new versioned folder, and readers resolve every key to
    its latest committed load, so loads are atomic and idempotent. Every ``merge_every`` loads are
    compacted into one folder, and those folders are compacted in turn at the same ratio. This
    tiered compaction limits reads to a few folders and rewrites older rows progressively less
    often. Concurrent writers are not supported.

    If ``index_by`` is set to a subset of the key columns, rows are clustered by those columns into
    files of at most ``file_rows`` rows, and the load folder holds their manifest. A growing table
    or a hot key then produces more files rather than larger ones, and a lookup opens only the files
    containing its keys. With or without an index, a lookup of a few keys reads only the Parquet
    pages that contain them.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    schema: StructType
    merge_every: int = 16
    index_by: Sequence[str] = ()
    file_rows: int = FILE_ROWS

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._parts())

    def read(self) -> DataFrame:
        """Return the current rows for all keys."""
        return self._read(self._parts())

    def rows_for(self, changes: DataFrame, scope: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``changes`` on the key columns in ``scope``."""
        if not self.exists():
            return self.read()
        sort_cols = self.index_by or self.key[:1]
        predicate = build_pruning_predicate(
            changes, [name for name in sort_cols if name in scope]
        )
        key_filter = build_key_filter(changes, scope)
        return self.rows_where(lambda df: key_filter(df.filter(predicate)))

    def rows_where(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the current rows that pass ``key_filter``, applying it to the manifest first."""
        return self._read(self._parts(), key_filter)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` and return the written rows, read back from storage."""
        version = get_next_version(self.spark, self.folder)
        path = self._write(df, f"load-{version}")
        if version % self.merge_every == 0:
            self._write(
                self._read(self._parts(after=version - self._span(version))),
                f"merged-{version}",
            )
        return self.spark.read.schema(self.schema).parquet(path)

    def _span(self, version: int) -> int:
        """Return the number of loads to compact after writing ``version``."""
        span = 1
        while version % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _parts(self, after: int = 0) -> list[str]:
        """Return the fewest committed folders that cover all versions greater than ``after``."""
        merged = set(list_committed_versions(self.spark, self.folder, "merged"))
        versions = merged.union(
            list_committed_versions(self.spark, self.folder, "load")
        )
        folders, max_uncovered = [], math.inf
        for version in sorted(versions, reverse=True):
            if after < version <= max_uncovered:
                folders.append(
                    f"{self.folder}/{'merged' if version in merged else 'load'}-{version}"
                )
                max_uncovered = version - (
                    self._span(version) if version in merged else 1
                )
        return folders

    def _write(self, df: DataFrame, name: str) -> str:
        """Write and commit the folder ``name``, and return the path to its data files."""
        df = df.select(*self.schema.names)
        path = f"{self.folder}/{name}"
        if not self.index_by:
            write_committed(
                df.sortWithinPartitions(*self.key), path, page_rows=PAGE_ROWS
            )
            return path
        data_path = f"{self.folder}/files-of-{name}"
        manifest = write_files(df, data_path, self.index_by, self.key, self.file_rows)
        write_manifest(manifest, path, self.index_by)
        return data_path

    def _read(
        self,
        folders: Sequence[str],
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        paths, num_versions = folders, len(folders)
        if folders and self.index_by:
            reader = self.spark.read.schema(
                build_manifest_schema(self.schema, self.index_by)
            )
            files = listed_files(key_filter(reader.parquet(*folders)))
            paths = [f"{self.folder}/{file}" for file in files]
            num_versions = len({file.partition("/")[0] for file in files})
        if not paths:
            return key_filter(create_empty_table(self.spark, self.schema))
        version = F.regexp_extract("_metadata.file_path", r"-([0-9]+)/[^/]+\z", 1).cast(
            "bigint"
        )
        df = key_filter(
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .withColumn("_load", version)
        )
        if num_versions > 1:
            version_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_load"))
            )
            df = df.withColumn("_load", version_rank).filter(F.col("_load") == 1)
        return df.drop("_load")
