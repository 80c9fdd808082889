"""Duration and timestamp conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DayTimeIntervalType, TimestampType


def millis_to_seconds(millis: Column) -> Column:
    """Convert milliseconds to seconds without rounding."""
    return millis / 1000.0


def duration_seconds(interval: Column) -> Column:
    """Convert a day-time interval to seconds, casting via decimal to keep fractional seconds."""
    return interval.cast("interval day to second").cast("decimal(20,6)").cast("double")


def utc_text(instant: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, regardless of the session time zone."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(instant)
    utc_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.substring_index(utc_timestamp.cast("string"), ".", 1)


def export_value(value: Column, data_type: DataType) -> Column:
    """Convert a value for export: durations to seconds, timestamps to UTC strings."""
    if isinstance(data_type, DayTimeIntervalType):
        return duration_seconds(value)
    if isinstance(data_type, TimestampType):
        return utc_text(value)
    return value
