"""DuckDB reference queries for the first-run results of the jobs in ``maintain``."""

from reelfit.plans.shared_sql import (
    PARSED_MOVIE_LINES_CTE,
    RATED_AT_EXPR,
    current_ratings_query,
)

MERGE_RATING_FEED_SQL = current_ratings_query()

MERGE_CATALOGUE_SQL = f"""
WITH {PARSED_MOVIE_LINES_CTE},
delivered AS (
    FROM listings WHERE movie_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)
SELECT d.movie_id, d.title, d.genres, CASE
    WHEN m.movie_id IS NULL THEN 'inserted'
    WHEN m.title = d.title AND m.genres = d.genres THEN 'unchanged'
    ELSE 'updated'
END AS outcome
FROM delivered d LEFT JOIN movies m ON d.movie_id = m.movie_id
UNION ALL
SELECT *, 'kept' FROM movies ANTI JOIN delivered USING (movie_id)
"""

APPEND_FEED_BY_MONTH_SQL = f"""
SELECT year({RATED_AT_EXPR})::INT AS rating_year, month({RATED_AT_EXPR})::INT AS rating_month,
    count(*) - count(event_id) AS n_before, count(event_id) AS n_added, count(*) AS n_after
FROM (SELECT DISTINCT ts, event_id FROM rating_feed WHERE event_kind = 'rate' UNION ALL SELECT ts, NULL FROM ratings)
GROUP BY 1, 2
"""

REFRESH_MOVIE_STATS_SQL = """
WITH together AS (
    FROM (SELECT *, false AS added FROM ratings UNION ALL SELECT *, true FROM probe_ratings) WHERE isfinite(rating)
)
SELECT movie_id, count(*) AS n_ratings, count(*) FILTER (added) AS n_added,
    sum(rating - (SELECT avg(rating) FROM together)) / (count(*) + 1.7) AS effect
FROM together
GROUP BY movie_id
"""
