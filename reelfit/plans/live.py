"""Streaming jobs that process all available input and return the resulting table.

Rerunning a job with the same ``output_dir`` processes only the files added since the last run.
Jobs that use a model fit it on the first run and reuse it on later runs.
"""

from pyspark.sql import DataFrame, SparkSession

from reelfit.operators.effects import DEFAULT_PENALTY, EffectModel
from reelfit.operators.exports import ExportStore
from reelfit.operators.features import build_catalogue_lookup
from reelfit.operators.loading import EXPORT_MEMBERS, Members
from reelfit.operators.model_store import load_model, save_model
from reelfit.operators.recommend import Suggester
from reelfit.plans.inputs import InputTables, resolve_output_folder
from reelfit.sources.folders import Folder
from reelfit.sources.store import StoredTable
from reelfit.sources.tables import read_table
from reelfit.streaming import feed, scoring
from reelfit.streaming.ingest import ingest_archives, ingest_lines
from reelfit.streaming.runtime import Sink, read_stream


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest rating lines exactly once, enrich them with title and genres, and quarantine invalid lines."""
    lines = read_stream(spark, data_dir, "rating_lines")
    catalogue = build_catalogue_lookup(read_table(spark, data_dir, "movies"))
    return ingest_lines(lines, catalogue, _create_sink(spark, output_dir)).finish()


def stream_load_archives(
    spark: SparkSession,
    zip_dir: str,
    output_dir: str | None = None,
    members: Members = EXPORT_MEMBERS,
) -> DataFrame:
    """Sync the stored ratings and catalogue with a folder of zip files, loading each distinct export once.

    Invalid lines and unreadable archives are quarantined, as are empty and hidden files, which the stream skips.
    """
    folder = Folder(spark, zip_dir)
    sink = _create_sink(spark, output_dir)
    export_store = ExportStore(spark, sink.folder, members)
    loaded_df = ingest_archives(folder, export_store, sink).finish()
    export_store.report(folder.passed_over())
    return loaded_df


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current rating per user and movie from the feed, handling corrections, retractions and late events."""
    return feed.track_current_ratings(
        _read_events(spark, data_dir), _create_sink(spark, output_dir)
    ).finish()


def stream_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the feed's rating, retraction and late event counts and its mean rating by event date."""
    return feed.track_daily_volume(
        _read_events(spark, data_dir), _create_sink(spark, output_dir)
    ).finish()


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain regularised movie effects over the feed's current ratings."""
    return feed.track_movie_effects(
        _read_events(spark, data_dir),
        DEFAULT_PENALTY[1],
        _create_sink(spark, output_dir),
    ).finish()


def stream_user_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the effects of new and returning users from the feed, while movie effects stay frozen."""
    sink = _create_sink(spark, output_dir)
    model = _load_frozen_model(InputTables(spark, data_dir), sink, n_effects=2)
    return scoring.track_user_effects(
        _read_events(spark, data_dir), model, sink
    ).finish()


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each rating in the feed with a frozen movie, user and genres model."""
    sink = _create_sink(spark, output_dir)
    model = _load_frozen_model(InputTables(spark, data_dir), sink, n_effects=3)
    return scoring.score_events(_read_events(spark, data_dir), model, sink).finish()


def stream_rmse_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor a frozen movie and user model's daily RMSE on the feed, and count the ratings it can't score."""
    sink = _create_sink(spark, output_dir)
    model = _load_frozen_model(InputTables(spark, data_dir), sink, n_effects=2)
    return scoring.monitor_error(_read_events(spark, data_dir), model, sink).finish()


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Recommend ten unrated movies for each incoming request, including those from new and anonymous users.

    A user's recommendations don't change as the rating log grows, until the job is run with ``refresh``.
    """
    inputs = InputTables(spark, data_dir)
    sink = _create_sink(spark, output_dir)
    suggester_dir = sink.path("suggester")
    if refresh or Suggester.load(spark, suggester_dir) is None:
        Suggester.prepare(
            inputs.model(n_effects=2), inputs.ratings, inputs.catalogue
        ).save(suggester_dir)
    suggester = Suggester.load(spark, suggester_dir)
    return scoring.serve_requests(
        read_stream(spark, data_dir, "recommendation_requests"), suggester, sink
    ).finish()


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, data_dir, "rating_feed")


def _create_sink(spark: SparkSession, output_dir: str | None) -> Sink:
    return Sink(resolve_output_folder(spark, output_dir))


def _load_frozen_model(inputs: InputTables, sink: Sink, n_effects: int) -> EffectModel:
    model_dir = sink.path("model")
    if StoredTable(inputs.spark, model_dir).current() is None:
        save_model(inputs.model(n_effects), model_dir)
    return load_model(inputs.spark, model_dir, inputs.catalogue_for(n_effects))
