"""Storage for the latest forecast run of each race."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.keys import RACE_KEY
from gridcast.operators.cleaning import nullify_non_finite
from gridcast.operators.forecasts import select_latest_run
from gridcast.session import truncate_lineage
from gridcast.sources.keyed_table import KeyedTable

_SCHEMA = """
    series_id bigint, season int, round_no int, driver string, run_id bigint,
    issued_at timestamp, predicted_position double"""


def _open_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, RACE_KEY, StructType.fromDDL(_SCHEMA))


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions from the latest stored run of each race."""
    return _open_table(spark, folder).read()


def upsert_latest_runs(forecasts: DataFrame, folder: str) -> None:
    """Upsert each race that is new or has a newer run in ``forecasts``, replacing all its rows."""
    table = _open_table(forecasts.sparkSession, folder)
    incoming = nullify_non_finite(select_latest_run(forecasts), ["predicted_position"])
    incoming = truncate_lineage(incoming.select(*table.schema.names))
    stored_runs = (
        table.rows_for(incoming, RACE_KEY)
        .groupBy(*RACE_KEY)
        .agg(F.max("run_id").alias("stored"))
    )
    is_newer = F.col("stored").isNull() | (F.col("run_id") > F.col("stored"))
    table.upsert(incoming.join(stored_runs, RACE_KEY, "left").filter(is_newer))
