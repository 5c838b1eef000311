"""Jobs that profile the rating log."""

from pyspark.sql import DataFrame, SparkSession

from reelfit.operators import profile, sketches
from reelfit.operators.core import find_k_core
from reelfit.operators.lookup import count_ratings
from reelfit.plans.inputs import InputTables, resolve_output_folder
from reelfit.sources.store import StoredTable


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the log in one row: row count, distinct users and movies, missing ratings, mean and time range."""
    return profile.summarize_ratings(InputTables(spark, data_dir).ratings)


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues: missing or off-scale ratings, unknown movies, exact duplicates and re-ratings."""
    inputs = InputTables(spark, data_dir)
    return profile.count_quality_issues(inputs.ratings, inputs.table("movies"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of star ratings per year, which shows the drift captured by the year effect."""
    return profile.star_distribution(InputTables(spark, data_dir).ratings)


def movie_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by rating count."""
    return profile.rank_by_activity(InputTables(spark, data_dir).ratings, "movie_id")


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by rating count."""
    return profile.rank_by_activity(InputTables(spark, data_dir).ratings, "user_id")


def movie_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin movies by rating count, with a bin width of 1,000."""
    return _histogram(InputTables(spark, data_dir).ratings, "movie")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin users by rating count, with a bin width of 100."""
    return _histogram(InputTables(spark, data_dir).ratings, "user")


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by the UTC year in which they were made."""
    return profile.count_by_period(InputTables(spark, data_dir).ratings, "rating_year")


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by calendar month across all years."""
    return profile.count_by_period(InputTables(spark, data_dir).ratings, "rating_month")


def volume_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of rating counts per year and per month."""
    return profile.summarize_volume(
        profile.count_by_grain(InputTables(spark, data_dir).ratings)
    )


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating, user and movie counts, and the rating mean and standard deviation, for each genre."""
    inputs = InputTables(spark, data_dir)
    return profile.summarize_genres(inputs.train, inputs.catalogue)


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10-core of the user-movie graph: the largest subgraph in which every node has at least ten edges."""
    return find_k_core(InputTables(spark, data_dir).train, min_links=10)


def approx_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct users and movies per month, per year and overall."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/monthly_audience"
    )
    return sketches.rollup_distinct_counts(
        table.publish(
            sketches.build_monthly_sketches(InputTables(spark, data_dir).ratings)
        )
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating count per movie and per user."""
    counts = count_ratings(
        profile.explode_entities(InputTables(spark, data_dir).ratings),
        "entity",
        "entity_id",
    )
    return sketches.approx_percentiles(
        counts, "entity", "n_ratings", (25, 50, 75, 90, 99), count_name="n_entities"
    )


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's heavy hitters: all movies with at least 0.5% of its ratings, and none with less than 0.4%."""
    return sketches.frequent_movies_by_year(
        InputTables(spark, data_dir).ratings, share=0.0045
    )


def _histogram(ratings: DataFrame, entity: str) -> DataFrame:
    bins = profile.activity_histogram(
        ratings, profile.ENTITY_KEYS[entity], profile.BIN_WIDTHS[entity]
    )
    return bins.withColumnRenamed("n_keys", f"n_{entity}s")
