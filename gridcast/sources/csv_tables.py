"""CSV I/O for job outputs. Overwrites are idempotent and replace only their own target."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.functions.documents import split_csv_lines, once
from gridcast.functions.names import folder_label
from gridcast.functions.times import export_value
from gridcast.keys import RACE_KEY
from gridcast.operators.skew import repartition_for_compute
from gridcast.sources import mounted_tables

log = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Empty fields always read as null. A custom nullValue preserves a quoted "" as an empty string.
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\0",
}


def format_for_export(df: DataFrame) -> DataFrame:
    """Convert durations to seconds and timestamps to UTC strings."""
    return df.select(
        *[export_value(df[f.name], f.dataType).alias(f.name) for f in df.schema]
    )


def read_table_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files that share a schema. If none is given, inferring it costs an extra pass."""
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return reader.schema(read_schema).csv(path).select(*read_schema.names)


def read_race_tables(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_race_tables`, listing mounted folders on the executors."""
    root = mounted_tables.mounted_path(spark, path)
    if root is None:
        return read_table_csv(spark, path, schema)
    data_schema = StructType(
        [field for field in schema if field.name not in RACE_KEY]
    ).toNullable()
    header = _to_csv_line([*map(F.lit, data_schema.names)])
    error_msg = f"{path} holds another layout."
    data_lines = F.slice("lines", 2, F.size("lines"))
    validated = F.when(F.get("lines", 0) != header, F.raise_error(error_msg)).otherwise(
        data_lines
    )
    parsed = F.from_csv("line", data_schema.toDDL(), {**_DIALECT, "nullValue": "\0"})
    return (
        mounted_tables.read_tables(spark, root, RACE_KEY)
        .withColumns(
            {name: F.col(name).cast(schema[name].dataType) for name in RACE_KEY}
        )
        .select(*RACE_KEY, once(split_csv_lines("text")).alias("lines"))
        .select(*RACE_KEY, F.explode(validated).alias("line"))
        .select(*RACE_KEY, F.inline(F.array(parsed)))
        .select(*schema.names)
    )


def _to_csv_line(columns: Sequence[Column]) -> Column:
    return F.to_csv(F.struct(*columns), {**_DIALECT, "header": False})


def write_table_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write the CSV table ``name`` to a report folder, overwriting any previous version."""
    format_for_export(df).write.options(**_DIALECT).csv(
        f"{folder}/{name}", mode="overwrite"
    )


def write_partitions_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str] = (),
    file_by: Sequence[Column | str] = (),
    dynamic_overwrite: bool = True,
) -> None:
    """Write sorted, partitioned CSV. ``dynamic_overwrite`` keeps partitions absent from ``df``.

    Each partition is a single file, unless ``file_by`` splits a large one across several tasks.
    """
    export_df = format_for_export(df)
    # Empty strings and nulls map to the same partition folder, so normalise both to null.
    string_keys = [
        name
        for name, dtype in export_df.dtypes
        if name in partition_by and dtype == "string"
    ]
    export_df = export_df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in string_keys}
    )
    export_df = repartition_for_compute(export_df, [*partition_by, *file_by])
    export_df = export_df.sortWithinPartitions(*partition_by, *order_by)
    if dynamic_overwrite and (
        root := mounted_tables.mounted_path(df.sparkSession, path)
    ):
        data_cols = [name for name in export_df.columns if name not in partition_by]
        header = _to_csv_line([*map(F.lit, data_cols)])
        line = _to_csv_line([export_df[name] for name in data_cols])
        if mounted_tables.write_tables(
            export_df, root, partition_by, header, line, bool(file_by)
        ):
            return
    mode = "dynamic" if dynamic_overwrite else "static"
    writer = export_df.write.options(**_DIALECT, partitionOverwriteMode=mode)
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")


def append_partitions_csv(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Append one CSV file to each partition present in ``df`` and write a ``_SUCCESS`` marker."""
    writer = repartition_for_compute(format_for_export(df), partition_by).write.options(
        **_DIALECT
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.partitionBy(*partition_by).csv(path, mode="append")


def write_race_tables(
    df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> None:
    """Write one sorted CSV file per race."""
    write_partitions_csv(df, path, RACE_KEY, order_by)


def write_training_set(df: DataFrame, path: str) -> None:
    """Write CSV partitioned by series and event, with all seasons in each partition."""
    labelled_df = df.withColumn("event", folder_label(F.col("event_name")))
    round_bucket = F.floor(F.col("round_no") / 1000)
    order_by = ["season", "round_no", "driver"]
    write_partitions_csv(
        labelled_df, path, ["series_id", "event"], order_by, [round_bucket]
    )


def report_skipped(skipped_df: DataFrame, folder: str, name: str) -> None:
    """Write a job's skipped inputs to CSV and log their count if there are any."""
    observation = Observation()
    write_table_csv(
        skipped_df.observe(observation, F.count("*").alias("rows")), folder, name
    )
    if observation.get["rows"]:
        log.warning(
            "Skipped %d inputs; they are listed in %s/%s.",
            observation.get["rows"],
            folder,
            name,
        )


def write_reports(stats: DataFrame, summary: DataFrame, folder: str) -> None:
    """Overwrite ``season_stats`` and ``season_summary``, unless no race was evaluated."""
    if stats.isEmpty():
        log.warning(
            "No race could be evaluated, so no report is written to %s.", folder
        )
        return
    write_table_csv(stats, folder, "season_stats")
    write_table_csv(summary, folder, "season_summary")
