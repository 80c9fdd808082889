"""The model update ledger, stored as an append-only Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridcast.sources.folders import (
    list_matching_paths,
    read_parquet_or_empty,
    write_committed,
)
from gridcast.sources.schemas import SCHEMAS

_SCHEMA = SCHEMAS["update_ledger"]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger at ``path``. A missing ledger reads as empty."""
    return read_parquet_or_empty(spark, path, _SCHEMA)


def append_ledger(entries: DataFrame, path: str) -> None:
    """Append entries to the ledger at ``path``, creating it if it does not exist."""
    write_committed(
        entries.select(*StructType.fromDDL(_SCHEMA).names), path, mode="append"
    )


def start_ledger(seed_df: DataFrame, path: str) -> None:
    """Initialise the ledger at ``path`` from ``seed_df`` unless it is already initialised."""
    if not list_matching_paths(seed_df.sparkSession, path, "_SUCCESS"):
        append_ledger(seed_df, path)
