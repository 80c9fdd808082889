"""The model update ledger as human-readable CSV, partitioned by series."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridcast.sources.csv_tables import append_partitions_csv, read_table_csv
from gridcast.sources.folders import create_empty_table, list_matching_paths
from gridcast.sources.schemas import SCHEMAS

# Maps ledger column names to CSV headers.
HEADERS = {
    "logged_at": "Date",
    "season": "Year",
    "event_name": "GP",
    "model_type": "ModelType",
    "mae_before": "MAE_before",
    "mae_after": "MAE_after",
}


@dataclass(frozen=True)
class CsvLedger:
    """A ledger where each append adds one CSV file, with a header, per affected ``series_id=N``."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all rows with the ``update_ledger`` schema. A missing ledger reads as empty."""
        empty_df = create_empty_table(self.spark, SCHEMAS["update_ledger"])
        if not list_matching_paths(self.spark, self.path, "series_id=*"):
            return empty_df
        df = read_table_csv(
            self.spark, self.path, empty_df.withColumnsRenamed(HEADERS).schema
        )
        return df.toDF(*empty_df.columns)

    def append(self, entries: DataFrame) -> None:
        """Append entries that have the ``update_ledger`` columns."""
        df = entries.select(*StructType.fromDDL(SCHEMAS["update_ledger"]).names)
        append_partitions_csv(df.withColumnsRenamed(HEADERS), self.path, ["series_id"])

    def start(self, seed_df: DataFrame) -> None:
        """Initialise the ledger from ``seed_df`` unless it is already initialised."""
        if not list_matching_paths(self.spark, self.path, "_SUCCESS"):
            self.append(seed_df)
