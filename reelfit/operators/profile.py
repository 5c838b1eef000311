"""Exact profiling statistics for a rating log. All rows are included unless a function states otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    sqrt,
    stddev_samp,
    var_pop,
    when,
)

from reelfit.functions.ratings import (
    RATING_COLUMNS,
    STAR_SCALE,
    is_finite,
    is_missing,
    is_off_scale,
)
from reelfit.operators.features import explode_genres, with_key_columns
from reelfit.operators.lookup import Lookup, count_ratings
from reelfit.operators.ordering import with_row_number
from reelfit.sources.scratch import checkpoint, observe_metrics

ENTITY_KEYS = {"movie": "movie_id", "user": "user_id"}
GRAIN_KEYS = {"year": "rating_year", "month": "rating_month"}

# Bin widths for the activity histogram, in number of ratings.
BIN_WIDTHS = {"movie": 1000, "user": 100}


def explode_entities(df: DataFrame) -> DataFrame:
    """Unpivot each row into two (``entity``, ``entity_id``) rows, one for its movie and one for its user."""
    return df.selectExpr(
        "stack(2, 'movie', movie_id, 'user', user_id) AS (entity, entity_id)"
    )


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct users and movies, missing ratings, mean finite rating and time span."""
    return ratings.agg(
        F.count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        count_if(is_missing()).alias("n_missing"),
        avg(when(is_finite(), col("rating"))).alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def count_quality_issues(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows affected by each of five data quality issues (``finding``). A row may have several."""
    n_rows = col("n_ratings")
    movie_counts = (
        count_ratings(ratings, *RATING_COLUMNS)
        .groupBy("movie_id")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(when(is_missing(), n_rows)).alias("n_missing"),
            F.sum(when(is_off_scale(), n_rows)).alias("n_off_scale"),
            F.count("*").alias("n_distinct"),
            count_distinct("user_id").alias("n_pairs"),
        )
    )
    flagged = movie_counts.join(
        movies.select("movie_id", lit(True).alias("listed")), "movie_id", "left"
    )
    issue_counts = {
        "missing_rating": col("n_missing"),
        "off_scale": col("n_off_scale"),
        "unknown_movie": when(isnull("listed"), col("n_rows")),
        "exact_copy": col("n_rows") - col("n_distinct"),
        "rated_again": col("n_distinct") - col("n_pairs"),
    }
    totals = flagged.agg(
        *(
            coalesce(F.sum(count), lit(0)).alias(name)
            for name, count in issue_counts.items()
        )
    )
    return totals.unpivot([], list(issue_counts), "finding", "n_rows")


def star_distribution(ratings: DataFrame) -> DataFrame:
    """Count ratings on the star scale by UTC year and value, with each value's ``share`` of that year's count."""
    on_scale = ratings.filter(col("rating").isin(*STAR_SCALE))
    counts = count_ratings(
        with_key_columns(on_scale, ["rating_year"]), "rating_year", "rating"
    )
    return counts.withColumn(
        "share",
        col("n_ratings") / F.sum("n_ratings").over(Window.partitionBy("rating_year")),
    )


def rank_by_activity(ratings: DataFrame, key: str) -> DataFrame:
    """Rank the values of ``key`` by descending ``n_ratings``, with the rank in ``place``."""
    return with_row_number(
        count_ratings(ratings, key), [desc("n_ratings"), key], "place"
    )


def activity_histogram(ratings: DataFrame, key: str, width: int) -> DataFrame:
    """Bin the values of ``key`` by rating count, returning ``bin_centre``, ``n_keys`` and its square root, ``height``.

    Bins are centred on multiples of ``width`` and include their upper edge. The first also
    includes its lower edge. Empty bins between non-empty ones are included.
    """
    bin_index = expr(f"(2 * n_ratings + {width} - 1) div {2 * width}").alias("bin")
    by_bin = count_ratings(ratings, key).groupBy(bin_index)
    bins = by_bin.agg(F.count("*").alias("n_keys"), F.min("n_ratings").alias("least"))
    bins, bounds = observe_metrics(bins, least=F.min("least"), last=F.max("bin"))
    bins = checkpoint(bins).drop("least")
    if (min_count := bounds.get["least"]) is not None:
        first_bin = (2 * min_count + width) // (2 * width)
        empty_bins = ratings.sparkSession.range(
            first_bin, bounds.get["last"] + 1
        ).select("id", lit(0))
        non_empty_bins = bins.withColumn("bin", greatest("bin", lit(first_bin)))
        bins = (
            non_empty_bins.union(empty_bins)
            .groupBy("bin")
            .agg(F.sum("n_keys").alias("n_keys"))
        )
    return bins.select(
        (col("bin") * width).alias("bin_centre"),
        "n_keys",
        sqrt("n_keys").alias("height"),
    )


def count_by_period(ratings: DataFrame, *periods: str) -> DataFrame:
    """Count ratings by ``rating_year``, by ``rating_month`` across all years, or by both."""
    return count_ratings(with_key_columns(ratings, periods), *periods)


def count_by_grain(ratings: DataFrame) -> DataFrame:
    """Count ratings by ``grain`` (year or month) and ``period`` in a single pass."""
    period_counts = count_by_period(ratings, *GRAIN_KEYS.values()).toDF(
        *GRAIN_KEYS, "n_ratings"
    )
    unpivoted = period_counts.unpivot("n_ratings", list(GRAIN_KEYS), "grain", "period")
    return unpivoted.groupBy("grain", "period").agg(
        F.sum("n_ratings").alias("n_ratings")
    )


def summarize_volume(volumes: DataFrame) -> DataFrame:
    """Summarize ``count_by_grain`` output per grain: number of periods, mean count and sample standard deviation."""
    grains = volumes.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(GRAIN_KEYS))).alias("grain")
    )
    return (
        volumes.unionByName(grains, allowMissingColumns=True)
        .groupBy("grain")
        .agg(
            F.count("n_ratings").alias("n_periods"),
            avg("n_ratings").alias("mean_count"),
            stddev_samp("n_ratings").alias("sd_count"),
        )
    )


def summarize_genres(ratings: DataFrame, catalogue: Lookup) -> DataFrame:
    """Return each genre's rating count, distinct users and movies, and rating mean and sample standard deviation.

    All metrics but the user count come from per-movie aggregates, so the only large shuffle is of genre and user.
    """
    movie_stats = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n"),
        avg("rating").alias("mean"),
        var_pop("rating").alias("variance"),
    )
    genre_mean = expr(
        "sum(n * mean) OVER (PARTITION BY genre) / sum(n) OVER (PARTITION BY genre)"
    )
    genre_stats = (
        explode_genres(movie_stats, catalogue)
        .withColumn(
            "squares", col("n") * (col("variance") + F.pow(col("mean") - genre_mean, 2))
        )
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count("*").alias("n_movies"),
            expr("sum(n * mean) / sum(n)").alias("mean_rating"),
            expr("sqrt(try_divide(sum(squares), sum(n) - 1))").alias("sd_rating"),
        )
    )
    user_counts = (
        explode_genres(ratings, catalogue)
        .groupBy("genre")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    return genre_stats.join(user_counts, "genre").select(
        "genre", "n_ratings", "n_users", "n_movies", "mean_rating", "sd_rating"
    )
