"""Tables maintained from the live feed, whose events may be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, timestamp_add, when

from reelfit.functions.calendar import utc_date, utc_datetime
from reelfit.functions.ratings import is_finite
from reelfit.operators.lookup import Lookup
from reelfit.operators.upkeep import (
    RATE,
    RETRACT,
    CurrentRatings,
    effects_from_totals,
    is_event_kind,
)
from reelfit.sources.store import StoredTable
from reelfit.sources.tables import create_local_df
from reelfit.streaming.runtime import LiveTable, Sink, deduplicate_events

LATE_AFTER_HOURS = 24


def track_current_ratings(events_df: DataFrame, sink: Sink) -> LiveTable:
    """Upsert the current rating per user and movie. The stored table is the only state; duplicates have no effect."""
    ratings_table = CurrentRatings(
        events_df.sparkSession, sink.path("current_ratings")
    ).pairs
    return sink.upsert(events_df, ratings_table, CurrentRatings.changes).shown_as(
        lambda df: df.dropna(subset="rating")
    )


def track_daily_volume(events_df: DataFrame, sink: Sink) -> LiveTable:
    """Maintain counts and the mean rating per UTC event date. Late events update the date they occurred on."""
    is_late = col("received_at") > timestamp_add(
        "HOUR", lit(LATE_AFTER_HOURS), utc_datetime()
    )
    events_by_date = deduplicate_events(events_df).groupBy(
        utc_date().alias("rating_date")
    )
    volume_df = events_by_date.agg(
        count_if(is_event_kind(RATE)).alias("n_ratings"),
        count_if(is_event_kind(RETRACT)).alias("n_retractions"),
        count_if(is_late).alias("n_late"),
        avg(when(is_event_kind(RATE) & is_finite(), col("rating"))).alias(
            "mean_rating"
        ),
    )
    return sink.replace(volume_df, "daily_volume")


def track_movie_effects(events_df: DataFrame, penalty: float, sink: Sink) -> LiveTable:
    """Incrementally maintain movie effects over current ratings, subtracting those that are updated or retracted.

    The latest event for each (user, movie) pair is stored. Each micro-batch looks up only its own pairs, applies
    their deltas to the movie totals, and then upserts them. This order makes retries idempotent: a replayed
    batch either finds the stored events unchanged, or finds its batch ID already committed with the totals.
    """
    spark = events_df.sparkSession
    current_ratings = CurrentRatings(spark, sink.path("current_ratings"))
    totals_table = StoredTable(spark, sink.path("movie_totals"))

    def read_totals() -> DataFrame:
        schema = "movie_id bigint, n_ratings bigint, rating_sum double"
        return (
            totals_table.read()
            if totals_table.current()
            else create_local_df(spark, [], schema)
        )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        updates = Lookup.store(
            current_ratings.pairs.latest(changes_df), *current_ratings.KEYS
        )
        if (last_version := totals_table.current()) is None or last_version.notes[
            "batch"
        ] != batch_id:
            by_movie = (
                current_ratings.movie_changes(updates)
                .unionByName(read_totals())
                .groupBy("movie_id")
            )
            sums = (F.sum(name).alias(name) for name in ("n_ratings", "rating_sum"))
            totals_table.draft(by_movie.agg(*sums)).commit(batch=batch_id)
        current_ratings.pairs.merge(updates.frame)

    query = sink.follow(CurrentRatings.changes(events_df), process_batch)
    return LiveTable(query, lambda: effects_from_totals(read_totals(), penalty))
