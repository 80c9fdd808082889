"""Many append-only tables in shared Parquet files, with a manifest and atomic compaction."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.operators.skew import lookup_join, with_running_totals
from gridcast.session import truncate_lineage
from gridcast.sources.folders import (
    ManagedFolders,
    create_empty_table,
    list_matching_paths,
    get_next_version,
    write_committed,
)
from gridcast.sources.manifest import listed_files, build_manifest_schema, write_files

FILE_BYTES = 128 << 20
COMPACT_EVERY = 16

# Stop packing tables into a file once it has this many rows. A single task sorts each output
# file, and its rows take many times their compressed size in memory.
SHARED_FILE_ROWS = 1_000_000

# Partition column (and thus subfolder) that identifies a row's target file during compaction.
_BIN_COLUMN = "new-file"


class _Commit(NamedTuple):
    """A committed delta (``added``) or snapshot (``whole``) manifest and its total batch count."""

    version: int
    kind: str
    batches: int

    @property
    def name(self) -> str:
        return f"{self.kind}-{self.batches}-{self.version}"


class AppendStore:
    """Store one logical table per value of the ``table_by`` columns, which must be non-null.

    A file becomes visible once a committed manifest lists it. An append commits a delta of the new
    files and a compaction commits a snapshot of all active files, so both are atomic. ``schema``
    defines the columns common to all rows. Appends may add columns, which read as null in all
    other rows. Concurrent writers are not supported.

    Compaction only deletes replaced files written by this instance. Files from earlier runs are
    just dropped from the manifest, and :meth:`leftovers` lists them for their owner to expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        table_by: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.table_by, self.order = list(table_by), order
        self._own = ManagedFolders(spark, folder)

    def manifest(self) -> DataFrame:
        """Return one entry per table and ``file``, with the row count in ``rows``."""
        reader = self.spark.read.schema(
            build_manifest_schema(self.schema, self.table_by)
        )
        return reader.parquet(
            *[f"{self.folder}/{commit.name}" for commit in self._commits()]
        )

    def read(self, **filters: object) -> DataFrame:
        """Read the tables matching ``filters`` (all by default), scanning only their files."""
        manifest = self.manifest()
        df = create_empty_table(self.spark, self.schema)
        predicate = F.lit(True)
        for name, value in filters.items():
            predicate &= F.col(name) == value
        if files := listed_files(manifest.filter(predicate)):
            paths = [f"{self.folder}/{file}" for file in files]
            df = self.spark.read.parquet(*paths, mergeSchema=True)
        return df.filter(predicate)

    def append(self, df: DataFrame) -> None:
        """Append rows to their tables."""
        self._commit("added", self._write(df), self._batches())

    def append_batch(
        self, df: DataFrame, batch_id: int, compact_every: int = COMPACT_EVERY
    ) -> None:
        """Idempotently append a streaming micro-batch and compact periodically."""
        if batch_id >= self._batches():
            self._commit("added", self._write(df), batch_id + 1)
        if len(self._commits()) > compact_every and not self.compact():
            self._replace(self.manifest(), [])

    def compact(self, target_bytes: int = FILE_BYTES) -> bool:
        """Compact small files and fragmented tables into files of up to about ``target_bytes``.

        Returns whether anything was rewritten. Merged rows compress better than estimated, so
        compaction repeats until there is no further improvement.
        """
        rewritten = False
        while (plan := self._compaction_plan(max(target_bytes // 2, 1))) is not None:
            replaced_files = listed_files(plan)
            paths = [f"{self.folder}/{file}" for file in replaced_files]
            file = F.regexp_extract(
                "_metadata.file_path", r"(?s).*/(files-[0-9]+/.*)", 1
            )
            df = self.spark.read.parquet(*paths, mergeSchema=True).withColumn(
                "_file", file
            )
            target_bins = plan.select(
                *self.table_by, F.col("file").alias("_file"), _BIN_COLUMN
            )
            df = lookup_join(df, target_bins, [*self.table_by, "_file"], "inner").drop(
                "_file"
            )
            retained_entries = self.manifest().join(
                plan.select("file"), "file", "left_anti"
            )
            num_files = plan.agg(F.max(_BIN_COLUMN)).first()[0] + 1
            self._replace(
                retained_entries.unionByName(self._write(df, [_BIN_COLUMN], num_files)),
                replaced_files,
            )
            rewritten = True
        return rewritten

    def leftovers(self) -> list[str]:
        """List orphan data files, either replaced by compaction or left by interrupted runs."""
        active_files = set(listed_files(self.manifest()))
        return sorted(
            path
            for pattern in ("files-*/*.parquet", "files-*/*/*.parquet")
            for path in list_matching_paths(self.spark, self.folder, pattern)
            if path[path.rindex("/files-") + 1 :] not in active_files
        )

    def _compaction_plan(self, bin_bytes: int) -> DataFrame | None:
        """Assign each table fragment in the files worth rewriting to an output bin.

        A fragment is one table's rows in one file. Returns None if compaction would not help.
        """
        file_window = Window.partitionBy("file")
        table_window = Window.partitionBy(*self.table_by)
        size = F.col("bytes")
        row_fraction = F.col("rows") / F.sum("rows").over(file_window)
        is_fragmented = (size < bin_bytes) & (
            F.count_if(size < bin_bytes).over(table_window) > 1
        )
        has_few_rows = F.sum("rows").over(file_window) < SHARED_FILE_ROWS / 2
        is_small_file = (F.col("file_bytes") < bin_bytes / 2) & has_few_rows
        file_version = F.regexp_extract("file", "[0-9]+", 0).cast("bigint")
        table_offset = (
            F.sum(size).over(table_window.orderBy(file_version, "file")) - size
        )
        # Weight highly compressed fragments by row count instead of byte size.
        weight = F.greatest(
            size, F.ceil(F.col("rows") * (bin_bytes / SHARED_FILE_ROWS))
        )
        split_window = Window.partitionBy(
            *self.table_by, F.floor(F.col("offset") / bin_bytes)
        )
        fragments = (
            self.manifest()
            .withColumn("bytes", F.ceil(F.col("file_bytes") * row_fraction))
            .withColumn("loose", is_fragmented | is_small_file)
            .withColumn("loose", F.bool_or("loose").over(file_window))
            .filter("loose")
            .withColumn("offset", table_offset)
            .withColumn(
                "padding", F.sum(weight - size).over(split_window.orderBy("offset"))
            )
        )
        # Bin-pack tables sequentially and split only large ones, so no table gains fragments.
        bucket = F.pmod(F.hash(*self.table_by), F.lit(1024))
        packed = with_running_totals(
            fragments, [], [*self.table_by, "offset"], bucket, {"end": weight}
        )
        start_offset = (
            F.col("end") - F.col("padding") - size - F.col("offset") % bin_bytes
        )
        plan = truncate_lineage(
            packed.withColumn(_BIN_COLUMN, F.floor(start_offset / bin_bytes))
        )
        cost_before = F.count("*") + F.count_distinct("file")
        cost_after = F.count_distinct(*self.table_by, _BIN_COLUMN) + F.count_distinct(
            _BIN_COLUMN
        )
        return plan if plan.agg(cost_after < cost_before).first()[0] else None

    def _commits(self) -> list[_Commit]:
        """Return the latest snapshot commit, if any, and all subsequent deltas."""
        markers = list_matching_paths(
            self.spark, self.folder, "{added,whole}-*/_SUCCESS"
        )
        name_parts = [marker.split("/")[-2].split("-") for marker in markers]
        commits = sorted(
            _Commit(int(version), kind, int(batches))
            for kind, batches, version in name_parts
        )
        base_version = max(
            (commit.version for commit in commits if commit.kind == "whole"), default=0
        )
        return [commit for commit in commits if commit.version >= base_version]

    def _batches(self) -> int:
        return max((commit.batches for commit in self._commits()), default=0)

    def _write(
        self, df: DataFrame, file_by: Sequence[str] = (), files: int = 1
    ) -> DataFrame:
        path = self._own.claim(f"files-{get_next_version(self.spark, self.folder)}")
        return write_files(
            df, path, self.table_by, self.order, file_by=file_by, files=files
        )

    def _commit(self, kind: str, manifest: DataFrame, batches: int) -> str:
        name = _Commit(get_next_version(self.spark, self.folder), kind, batches).name
        write_committed(manifest, self._own.claim(name))
        return name

    def _replace(self, manifest: DataFrame, replaced_files: Sequence[str]) -> None:
        """Commit ``manifest`` as a snapshot, then delete obsolete files this instance wrote."""
        active_folders = {
            self._commit("whole", manifest.hint("rebalance"), self._batches())
        }
        active_folders |= {
            file.partition("/")[0] for file in listed_files(self.manifest())
        }
        for name in self._own.names - active_folders:
            self._own.remove(name)
        for file in replaced_files:
            self._own.remove(*file.split("/", 1))
