"""Streaming jobs for laps, qualifying and race results."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.feature_sets import FINISH, UPCOMING_FEATURES
from gridcast.keys import ENTRANT_KEY, RACE_KEY, SEASON_KEY, TARGET_SEASON
from gridcast.ml import fitting
from gridcast.ml.scoring import with_scores
from gridcast.ml.store import TREE, ModelStore
from gridcast.ml.trees import Trees
from gridcast.operators import evaluation, features, laps
from gridcast.operators.calendar import select_history
from gridcast.operators.forecasts import select_latest_scores
from gridcast.operators.history import compute_mean_history
from gridcast.operators.pruning import filter_by_keys, prune_by_range
from gridcast.operators.ranking import predicted_rank
from gridcast.plans.features import load_edition_entrants
from gridcast.session import truncate_lineage, resolve_output_folder
from gridcast.sources.tables import RaceTables
from gridcast.streaming.runner import CATCH_UP, Schedule, maintain_summary


def stream_lap_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = CATCH_UP,
    output: str | None = None,
) -> DataFrame:
    """Maintain a lap summary per car and session, handling late and duplicate lap files."""
    metrics = [
        "lap_count",
        "avg_lap_s",
        "best_lap_s",
        "pit_stops",
        "mean_stint",
        "max_stint",
    ]
    return maintain_summary(
        RaceTables(spark, data_dir).stream("laps", schedule.files_per_batch),
        f"{resolve_output_folder(spark, 'stream_lap_summary', output)}/lap_summary",
        schedule,
        key=laps.LAP_KEY,
        combine=laps.distinct_laps,
        group=laps.CAR_SESSION_KEY,
        summarize=lambda df: laps.lap_summary(df, laps.CAR_SESSION_KEY),
        index_by=RACE_KEY,
    ).select(*laps.CAR_SESSION_KEY, *metrics)


def stream_race_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = CATCH_UP,
    output: str | None = None,
) -> DataFrame:
    """Update each race's evaluation metrics as results arrive, and return the season averages."""
    tables = RaceTables(spark, data_dir)

    def evaluate(results: DataFrame) -> DataFrame:
        scores = select_latest_scores(
            filter_by_keys(tables.scan("forecasts"), results, RACE_KEY)
        )
        return evaluation.race_report(
            evaluation.match_predictions(scores, results), clamp=False
        )

    reports = maintain_summary(
        tables.stream("race_results", schedule.files_per_batch).select(
            *ENTRANT_KEY, FINISH
        ),
        f"{resolve_output_folder(spark, 'stream_race_evaluation', output)}/race_evaluation",
        schedule,
        key=ENTRANT_KEY,
        combine=lambda results: results.distinct(),
        group=RACE_KEY,
        summarize=evaluate,
        index_by=RACE_KEY,
    )
    return evaluation.season_means(reports).select(
        *SEASON_KEY, "races", *evaluation.METRICS
    )


def _load_or_build_model_and_history(
    tables: RaceTables, store: ModelStore
) -> tuple[Trees, DataFrame]:
    """Load the pooled model and its driver history, building and saving both on first use."""
    entrants = load_edition_entrants(tables)
    if not store.latest_version():
        entrants = truncate_lineage(entrants)
        train_df = features.build_history_training_features(
            entrants, tables.tiers
        ).dropna(subset=[FINISH])
        train_df = truncate_lineage(train_df.fillna(0, UPCOMING_FEATURES))
        model = fitting.fit_gbt(
            train_df,
            UPCOMING_FEATURES,
            settings=fitting.LIVE_GBT_PARAMS,
            allow_constant=True,
        )
        store.save({TREE: model}, attachment=compute_mean_history(entrants))
    history = store.attachments(
        store.latest_version(), compute_mean_history(entrants).schema
    )
    return store.load()[TREE], history


def stream_score_qualifying(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = TARGET_SEASON,
    schedule: Schedule = CATCH_UP,
    output: str | None = None,
) -> DataFrame:
    """Score and rank a season's race entrants with one stored model as qualifying data arrives."""
    tables = RaceTables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, 'stream_score_qualifying', output)}/live_predictions"
    model, history = _load_or_build_model_and_history(
        tables, ModelStore(spark, f"{folder}/models")
    )

    def predict(qualifying: DataFrame) -> DataFrame:
        races = prune_by_range(tables.scan("race_calendar"), qualifying, RACE_KEY)
        features_df = features.build_upcoming_features(
            races, qualifying, history, tables.tiers
        )
        scored = with_scores(features_df, {"predicted_finish": model}).select(
            *ENTRANT_KEY, "predicted_finish"
        )
        grid_positions = qualifying.select(*ENTRANT_KEY, "grid_position")
        return predicted_rank(
            grid_positions.join(scored, ENTRANT_KEY), "predicted_finish"
        )

    return maintain_summary(
        select_history(
            tables.stream("quali_results", schedule.files_per_batch), [season]
        ),
        folder,
        schedule,
        key=ENTRANT_KEY,
        combine=lambda qualifying: qualifying.distinct(),
        group=RACE_KEY,
        summarize=predict,
        index_by=RACE_KEY,
    )
