"""Helpers for running streaming queries and writing their output to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridcast.sources.keyed_table import KeyedTable

Step = Callable[[DataFrame], DataFrame]

_ADAPTIVE = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: process the available data and stop, or keep running at an interval."""

    continuous: bool = False
    interval_seconds: int = 60
    files_per_batch: int | None = None


CATCH_UP = Schedule()


def run_foreach_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    schedule: Schedule,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, blocking until the query ends.

    A restart may replay the last batch with the same ID, so ``process_batch`` must be idempotent.
    """
    aqe_enabled = stream.sparkSession.conf.get(_ADAPTIVE)

    def process_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
        """Apply the caller's AQE setting, since a stateful stream disables AQE in its session."""
        conf = batch.sparkSession.conf
        stream_aqe_enabled = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, aqe_enabled)
        try:
            process_batch(batch, batch_id)
        finally:
            conf.set(_ADAPTIVE, stream_aqe_enabled)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_with_aqe
    )
    if schedule.continuous:
        writer = writer.trigger(processingTime=f"{schedule.interval_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_updates(
    updates: DataFrame, key: Sequence[str], folder: str, schedule: Schedule
) -> DataFrame:
    """Upsert new and updated rows from a stateful stream, and return the target table."""
    table = KeyedTable(updates.sparkSession, f"{folder}/table", key, updates.schema)
    run_foreach_batch(
        updates, folder, lambda batch, _: table.upsert(batch), schedule, "update"
    )
    return table.read()


def merge_batch(
    table: KeyedTable, batch: DataFrame, lookup_key: Sequence[str], combine: Step
) -> DataFrame:
    """Combine a batch with stored rows matching on ``lookup_key``, and upsert and return the result.

    ``combine`` must be insensitive to duplicate rows so that the merge is idempotent.
    """
    if not table.exists():
        return table.upsert(combine(batch))
    updates = combine(batch).persist()
    try:
        return table.upsert(
            combine(table.rows_for(updates, lookup_key).unionByName(updates))
        )
    finally:
        updates.unpersist()


def maintain_summary(
    facts: DataFrame,
    folder: str,
    schedule: Schedule,
    *,
    key: Sequence[str],
    combine: Step,
    group: Sequence[str],
    summarize: Step,
    index_by: Sequence[str],
) -> DataFrame:
    """Incrementally maintain a summary per ``group``, handling duplicate and corrected facts.

    ``combine`` reduces facts to one row per ``key``. Facts never expire, so they are kept in
    Parquet rather than the state store. Each micro-batch runs the batch operator ``summarize``
    over the facts of only the affected groups, so the final result matches a batch run. Files are
    looked up by ``index_by``, the group columns that have low cardinality within a batch.
    """
    spark = facts.sparkSession
    fact_table = KeyedTable(
        spark, f"{folder}/facts", key, facts.schema, index_by=index_by
    )
    summary_table = KeyedTable(
        spark, f"{folder}/table", group, summarize(fact_table.read()).schema
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        summary_table.upsert(summarize(merge_batch(fact_table, batch, group, combine)))

    run_foreach_batch(facts, folder, process_batch, schedule)
    return summary_table.read()
