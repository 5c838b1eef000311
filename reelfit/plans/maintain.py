"""Jobs that merge incoming batches into stored tables. Rerunning a job in the same folder is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from reelfit.functions.ratings import RATING_COLUMNS
from reelfit.operators.effects import DEFAULT_PENALTY
from reelfit.operators.fingerprint import Fingerprint
from reelfit.operators.upkeep import (
    CurrentRatings,
    PartitionedRatingLog,
    MovieTotals,
    CatalogueStore,
)
from reelfit.plans.inputs import resolve_output_folder
from reelfit.sources.store import StoredTable
from reelfit.sources.tables import read_table


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's new, updated and retracted ratings into the stored current rating per user and movie."""
    current_ratings = CurrentRatings(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_ratings"
    )
    current_ratings.start_from(read_table(spark, data_dir, "ratings"))
    current_ratings.apply(read_table(spark, data_dir, "rating_feed"))
    origin = when(isnull("event_id"), "log").otherwise("feed")
    return current_ratings.read().select(*RATING_COLUMNS, origin.alias("origin"))


def merge_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert an incoming catalogue file into the stored catalogue, and return the merge outcome for each movie."""
    catalogue_store = CatalogueStore(spark, resolve_output_folder(spark, output_dir))
    catalogue_store.start_from(read_table(spark, data_dir, "movies"))
    return catalogue_store.merge(read_table(spark, data_dir, "movie_lines"))


def append_feed_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's ratings to a log partitioned by year and month, and return row counts per month."""
    rating_log = PartitionedRatingLog(
        spark, f"{resolve_output_folder(spark, output_dir)}/rating_log"
    )
    rating_log.start_from(read_table(spark, data_dir, "ratings"))
    rating_log.append(read_table(spark, data_dir, "rating_feed"))
    return rating_log.monthly_counts()


def refresh_movie_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the held-out ratings to the stored per-movie totals, and return the updated regularised effects.

    The rating log is read only to initialise the totals. Batches are identified by a content
    fingerprint, so a redelivered batch is skipped.
    """
    totals = MovieTotals(
        StoredTable(spark, f"{resolve_output_folder(spark, output_dir)}/movie_totals")
    )
    if totals.table.current() is None:
        totals.apply("log", read_table(spark, data_dir, "ratings"))
    batch_df = read_table(spark, data_dir, "probe_ratings")
    totals.apply(repr(Fingerprint.of(batch_df)), batch_df)
    return totals.effects(DEFAULT_PENALTY[1])
