"""Batch and streaming readers for the source Parquet tables."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gridcast.sources.folders import list_matching_paths
from gridcast.sources.schemas import LAP_DETAILS, SCHEMAS

# Per-type sentinels that never occur in real data, used as defaults for columns missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.7E308D",
    "string": "'(this file lacks the column)'",
    "timestamp": "TIMESTAMP '1000-01-01 00:00:00Z'",
}

# Columns that jobs filter on. Their predicates must be pushed down to the scan.
_FILTER_COLUMNS = ("series_id", "season", "round_no", "session_type", "folder")


class MissingColumnsError(ValueError):
    """A source table is missing columns required by its declared schema."""


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with a declared schema, failing on missing columns instead of returning nulls.

    A column missing from the first file raises immediately. A column missing from any other file
    fails the jobs that use it. Unused columns are still pruned.
    """
    df = read_validated_parquet(spark.read, path, schema, always=_FILTER_COLUMNS)
    raw_df = spark.read.parquet(path)
    missing = [name for name in df.columns if name not in raw_df.columns]
    if missing:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}.")
    return df


def read_validated_parquet(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: str,
    always: Sequence[str] | None = None,
) -> DataFrame:
    """Read Parquet as a batch or a stream, failing on any file that is missing a declared column.

    A missing column would be indistinguishable from an all-null one, so the reader fills it with a
    sentinel that tasks check for without an extra pass. If ``always`` is given, columns not listed
    in it are read and validated only where their values are used.
    """
    declared_schema = StructType.fromDDL(schema)
    sentinels = {}
    for field in declared_schema:
        if sentinel := _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString()):
            field.metadata["EXISTS_DEFAULT"] = sentinels[field.name] = sentinel

    def build_check_sql(name: str, value: str) -> str:
        error_sql = (
            f"raise_error(concat(_metadata.file_path, ' lacks the column {name}'))"
        )
        # An equality check would be optimised away when combined with a job's own equality filter.
        return f"IF(array_contains(array({sentinels[name]}), {name}), {error_sql}, {value})"

    def build_validated_column(name: str) -> Column:
        check_lazily = always is not None and name in sentinels.keys() - always
        value = F.expr(build_check_sql(name, name) if check_lazily else name)
        # Replace the metadata so the sentinel does not leak into downstream tables.
        return value.alias(name, metadata={"checked": True})

    eager_checks = [
        build_check_sql(name, "true")
        for name in sentinels
        if always is None or name in always
    ]
    df = (
        reader.schema(declared_schema)
        .parquet(path)
        .filter(" AND ".join(["true", *eager_checks]))
    )
    return df.select(*map(build_validated_column, declared_schema.names))


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str]
) -> None:
    """Write sorted Parquet, overwriting only the partitions present in ``df``."""
    writer = df.sortWithinPartitions(*partition_by, *sort_by).write.partitionBy(
        *partition_by
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


class RaceTables:
    """The source tables in a data folder, each a file or folder named ``NAME.parquet``.

    Rows are returned as ingested, including duplicates. Operators deduplicate after filtering and
    projecting, which keeps the shuffle small.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return bool(list_matching_paths(self.spark, self.folder, f"{name}.parquet"))

    def scan(self, name: str) -> DataFrame:
        """Read the table as a batch."""
        return read_table(self.spark, f"{self.folder}/{name}.parquet", SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches one.
        return read_validated_parquet(
            reader, f"{self.folder}/{{{name}}}.parquet", SCHEMAS[name]
        )

    def checked_scan(self, name: str) -> DataFrame:
        """Read the table as a batch, failing on any file that is missing a required column."""
        return read_validated_parquet(
            self.spark.read, f"{self.folder}/{name}.parquet", SCHEMAS[name]
        )

    @cached_property
    def laps(self) -> DataFrame:
        return self.scan("laps")

    @cached_property
    def detailed_laps(self) -> DataFrame:
        schema = f"{SCHEMAS['laps']}, {LAP_DETAILS}"
        return read_table(self.spark, f"{self.folder}/laps.parquet", schema)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.scan("race_calendar")

    @cached_property
    def qualifying(self) -> DataFrame:
        return self.scan("quali_results")

    @cached_property
    def results(self) -> DataFrame:
        return self.scan("race_results")

    @cached_property
    def standings(self) -> DataFrame:
        return self.scan("standings_docs")

    @cached_property
    def polls(self) -> DataFrame:
        return self.scan("timing_polls")

    @cached_property
    def forecasts(self) -> DataFrame:
        return self.scan("forecasts")

    @cached_property
    def files(self) -> DataFrame:
        return self.scan("race_files")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.scan("update_ledger")

    @cached_property
    def requests(self) -> DataFrame:
        return self.scan("race_requests")

    def calls(self, **fields: object) -> DataFrame:
        """Return the logged requests, or a single request built from ``fields`` if any is set."""
        if all(value is None for value in fields.values()):
            return self.requests
        if fields.get("series_id") is None or fields.get("season") is None:
            raise ValueError("A single call needs a series and a season.")
        request = {"request_id": 0, "requested_at": datetime.now(UTC), **fields}
        return self.spark.createDataFrame([request], SCHEMAS["race_requests"])

    @cached_property
    def circuits(self) -> DataFrame:
        return self.scan("circuits")

    @cached_property
    def tiers(self) -> DataFrame:
        return self.scan("overtaking_tiers")
