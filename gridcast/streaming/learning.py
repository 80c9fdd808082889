"""Incremental model training, run once per event when its official results are complete."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.feature_sets import FINISH, FORECAST_FEATURES
from gridcast.keys import EDITION_KEY, ENTRANT_KEY, RACE_KEY, SEASON_KEY
from gridcast.ml import run_once
from gridcast.ml.store import ModelStore
from gridcast.operators.calendar import get_named_races, attach_event_name
from gridcast.operators.cleaning import all_finite
from gridcast.operators.forecasts import select_latest_run
from gridcast.operators.pruning import filter_by_keys
from gridcast.operators.skew import lookup_join
from gridcast.session import truncate_lineage, resolve_output_folder
from gridcast.sources.keyed_table import KeyedTable
from gridcast.sources.ledger_table import read_ledger, start_ledger
from gridcast.sources.tables import RaceTables
from gridcast.streaming.runner import CATCH_UP, Schedule, run_foreach_batch

_PROGRESS_SCHEMA = """
    series_id bigint, season int, event_name string, usable_rows bigint, awaited_drivers bigint,
    last_arrival timestamp"""


def _get_edition_races(editions: DataFrame, calendar: DataFrame) -> DataFrame:
    return truncate_lineage(
        get_named_races(calendar).join(editions, EDITION_KEY, "left_semi")
    )


def _compute_edition_progress(
    tables: RaceTables, races: DataFrame, results: DataFrame
) -> DataFrame:
    """Count the usable training rows and pending results for each edition in ``races``.

    A result is expected only for forecast drivers in that season's qualifying data, since a
    misspelt driver will never get one. Without a qualifying table, all drivers are expected.
    """
    forecasts = select_latest_run(
        filter_by_keys(tables.scan("forecasts"), races, RACE_KEY)
    ).join(races, RACE_KEY)
    entrants = forecasts
    if tables.has("quali_results"):
        entrants = filter_by_keys(tables.scan("quali_results"), races, SEASON_KEY)
    entrants = entrants.select(
        *SEASON_KEY, "driver", F.lit(True).alias("entered")
    ).distinct()
    return (
        lookup_join(forecasts, entrants, [*SEASON_KEY, "driver"])
        .join(results.withColumn("arrived", F.lit(True)), ENTRANT_KEY, "left")
        .groupBy(*EDITION_KEY)
        .agg(
            F.count_if(all_finite([*FORECAST_FEATURES, FINISH])).alias("usable_rows"),
            F.count_if(F.col("entered") & F.col("arrived").isNull()).alias(
                "awaited_drivers"
            ),
        )
        .withColumn("last_arrival", F.current_timestamp())
    )


def stream_model_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    wait_hours: float = 24.0,
    schedule: Schedule = CATCH_UP,
    output: str | None = None,
) -> DataFrame:
    """Train the stored tree and neural network models on each event's results exactly once.

    Results are stored as they arrive. An event is complete when every forecast driver entered in
    the season has a result in each of its races. An incomplete event is trained on its partial
    results by the first batch or run that finds it has had no new results for ``wait_hours``.

    Returns one row per trained event and model, where ``late_rows`` counts later arrivals that did
    not trigger retraining, and one row per event still 'waiting' for ``awaited_drivers``.
    """
    tables = RaceTables(spark, data_dir)
    folder = (
        f"{resolve_output_folder(spark, 'stream_model_updates', output)}/live_updates"
    )
    store = ModelStore(spark, f"{folder}/models")
    ledger_path = f"{folder}/ledger"
    results = tables.stream("race_results", schedule.files_per_batch).select(
        *ENTRANT_KEY, FINISH
    )
    results_table = KeyedTable(
        spark, f"{folder}/results", ENTRANT_KEY, results.schema, index_by=RACE_KEY
    )
    progress_table = KeyedTable(
        spark, f"{folder}/progress", EDITION_KEY, StructType.fromDDL(_PROGRESS_SCHEMA)
    )
    learners = [run_once.tree_learner(), run_once.net_learner()]
    start_ledger(tables.ledger, ledger_path)

    def get_pending_editions() -> DataFrame:
        trainable = progress_table.read().filter("usable_rows > 0")
        return trainable.join(read_ledger(spark, ledger_path), EDITION_KEY, "left_anti")

    def train_on_ready_editions() -> None:
        timed_out = (
            F.col("last_arrival") + timedelta(hours=wait_hours) <= F.current_timestamp()
        )
        ready = truncate_lineage(
            get_pending_editions().filter((F.col("awaited_drivers") == 0) | timed_out)
        )
        if ready.isEmpty():
            return
        calendar = tables.scan("race_calendar")
        # New models are first trained on the events in the ledger, so they need all results.
        version = store.latest_version()
        labels = (
            results_table.rows_for(_get_edition_races(ready, calendar), RACE_KEY)
            if version
            else results_table.read()
        )
        forecasts = filter_by_keys(tables.scan("forecasts"), labels, RACE_KEY)
        run_once.learn_pending(
            learners, forecasts, labels, calendar, store, ledger_path, only=ready
        )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        calendar = tables.scan("race_calendar")
        races = _get_edition_races(
            attach_event_name(results_table.upsert(batch.distinct()), calendar),
            calendar,
        )
        progress_table.upsert(
            _compute_edition_progress(
                tables, races, results_table.rows_for(races, RACE_KEY)
            )
        )
        train_on_ready_editions()

    run_foreach_batch(results, folder, process_batch, schedule)
    train_on_ready_editions()

    trained = run_once.entries_since(store, 0).join(progress_table.read(), EDITION_KEY)
    status = F.when(F.col("model_type").isNull(), "waiting").otherwise("learned")
    return (
        trained.unionByName(get_pending_editions(), allowMissingColumns=True)
        .withColumns(
            {"late_rows": F.col("usable_rows") - F.col("train_rows"), "status": status}
        )
        .drop("usable_rows", "last_arrival")
    )
