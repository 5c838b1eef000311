"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``describe``."""

from reelfit.plans.shared_sql import MOVIE_GENRES_CTE, RATED_AT_EXPR, TRAIN_CTE


def _activity_query(key: str) -> str:
    return f"""
    SELECT {key}, count(*) AS n_ratings, row_number() OVER (ORDER BY n_ratings DESC, {key}) AS place
    FROM ratings
    GROUP BY {key}"""


def histogram_query(source: str, entity: str, bin_width: int) -> str:
    """Build a query for the histogram of rating counts per movie or user in ``source``."""
    return f"""
    WITH counts AS (SELECT count(*) AS n FROM {source} GROUP BY {entity}_id),
    binned AS (
        SELECT ceil(n / {bin_width} - 0.5)::BIGINT + (n = min(n) OVER () AND n % {bin_width} = {bin_width // 2})::INT AS bin
        FROM counts
    ),
    bins AS (SELECT unnest(generate_series(min(bin), max(bin))) AS bin FROM binned)
    SELECT bins.bin * {bin_width} AS bin_centre, count(binned.bin) AS n_{entity}s, sqrt(count(binned.bin)) AS height
    FROM bins LEFT JOIN binned ON bins.bin = binned.bin
    GROUP BY bins.bin"""


def volume_query(source: str, grain: str) -> str:
    """Build a query that counts the rows of ``source`` per year or per month."""
    return f"SELECT {grain}({RATED_AT_EXPR})::INT AS rating_{grain}, count(*) AS n_ratings FROM {source} GROUP BY 1"


DATASET_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    count(*) FILTER (rating IS NULL OR isnan(rating)) AS n_missing,
    avg(rating) FILTER (isfinite(rating)) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings
"""

AUDIT_RATINGS_SQL = """
WITH distinct_rows AS (SELECT DISTINCT * FROM ratings)
SELECT 'missing_rating' AS finding, count(*) AS n_rows FROM ratings WHERE rating IS NULL OR isnan(rating)
UNION ALL
SELECT 'off_scale', count(*) FROM ratings WHERE NOT isnan(rating) AND rating * 2 NOT IN (FROM range(1, 11))
UNION ALL
SELECT 'unknown_movie', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL
SELECT 'exact_copy', (SELECT count(*) FROM ratings) - count(*) FROM distinct_rows
UNION ALL
SELECT 'rated_again', count(*) - count(DISTINCT (user_id, movie_id)) FROM distinct_rows
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT year({RATED_AT_EXPR})::INT AS rating_year, rating, count(*) AS n_ratings,
    n_ratings / sum(n_ratings) OVER (PARTITION BY rating_year) AS share
FROM ratings
WHERE rating * 2 IN (FROM range(1, 11))
GROUP BY 1, 2
"""

MOVIE_ACTIVITY_SQL = _activity_query("movie_id")

USER_ACTIVITY_SQL = _activity_query("user_id")

MOVIE_ACTIVITY_HISTOGRAM_SQL = histogram_query("ratings", "movie", 1000)

USER_ACTIVITY_HISTOGRAM_SQL = histogram_query("ratings", "user", 100)

RATINGS_BY_YEAR_SQL = volume_query("ratings", "year")

RATINGS_BY_MONTH_SQL = volume_query("ratings", "month")

VOLUME_DEVIATION_SQL = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, count(*) AS n_periods, avg(n_ratings) AS mean_count, stddev_samp(n_ratings) AS sd_count
    FROM ({volume_query("ratings", grain)})""" for grain in ("year", "month"))

GENRE_PROFILE_SQL = f"""
WITH {TRAIN_CTE}, {MOVIE_GENRES_CTE}
SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM train JOIN movie_genres USING (movie_id)
GROUP BY genre
"""
