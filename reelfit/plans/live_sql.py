"""DuckDB reference queries for the results of the jobs in ``live`` after all input is processed."""

from reelfit.plans.shared_sql import (
    EFFECTIVE_EVENTS_CTE,
    PARSED_RATING_LINES_CTES,
    RATED_AT_EXPR,
    TRAIN_CTE,
    model,
)

_STANDING = f"""{EFFECTIVE_EVENTS_CTE},
standing AS (
    SELECT user_id, movie_id, rating, ts, event_id
    FROM effective_events
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) = 1
        AND event_kind = 'rate'
)"""

_RATED = "rated AS (SELECT DISTINCT * FROM rating_feed WHERE event_kind = 'rate' AND isfinite(rating))"

STREAM_INGEST_RATINGS_SQL = f"""
WITH {PARSED_RATING_LINES_CTES}
SELECT good_lines.*, title, genres FROM good_lines LEFT JOIN movies USING (movie_id)
"""

STREAM_CURRENT_RATINGS_SQL = f"WITH {_STANDING} FROM standing"

STREAM_DAILY_VOLUME_SQL = f"""
SELECT {RATED_AT_EXPR}::DATE AS rating_date,
    count(*) FILTER (event_kind = 'rate') AS n_ratings,
    count(*) FILTER (event_kind = 'retract') AS n_retractions,
    count(*) FILTER (received_at > {RATED_AT_EXPR} + INTERVAL 24 HOURS) AS n_late,
    avg(rating) FILTER (event_kind = 'rate' AND isfinite(rating)) AS mean_rating
FROM (SELECT DISTINCT * FROM rating_feed)
GROUP BY 1
"""

STREAM_MOVIE_EFFECTS_SQL = f"""
WITH {_STANDING}
SELECT movie_id, count(*) AS n_ratings, sum(rating - (SELECT avg(rating) FROM standing)) / (count(*) + 1.7) AS effect
FROM standing
GROUP BY movie_id
"""

STREAM_USER_EFFECTS_SQL = f"""
WITH {TRAIN_CTE}, {_RATED},
together AS (FROM train UNION ALL BY NAME FROM rated),
{model(1, 4.7, score="together")}
SELECT user_id, count(event_id) AS n_events, count(*) AS n_ratings,
    sum(rating - p0 - coalesce(e1, 0)) / (count(*) + 4.7) AS effect
FROM fit
GROUP BY user_id
HAVING n_events > 0
"""

STREAM_SCORING_SQL = f"""
WITH {TRAIN_CTE},
rated AS (SELECT DISTINCT * FROM rating_feed LEFT JOIN movies USING (movie_id) WHERE event_kind = 'rate'),
{model(3, 4.7, score="rated")}
SELECT event_id, user_id, movie_id, rating, (3 - list_count([e1, e2, e3]))::INT AS n_unseen,
    p0 + coalesce(list_sum([e1, e2, e3]), 0) AS prediction
FROM fit
"""

STREAM_RMSE_MONITOR_SQL = f"""
WITH {TRAIN_CTE}, {_RATED}, {model(2, 4.7, score="rated")}
SELECT received_at::DATE AS received_date, count(p2) AS n_scored, count(*) - count(p2) AS n_cold,
    sqrt(avg((rating - p2) ** 2)) AS rmse
FROM fit
GROUP BY 1
"""

STREAM_ANSWER_REQUESTS_SQL = f"""
WITH {TRAIN_CTE},
candidates AS (
    FROM (SELECT request_id, user_id, movie_id FROM recommendation_requests, movies)
    ANTI JOIN ratings USING (user_id, movie_id)
),
{model(2, 4.7, score="candidates")}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(e1, 9) DESC, movie_id)::INT AS place,
    movie_id, p1 + coalesce(e2, 0) AS prediction
FROM fit
WHERE e1 IS NOT NULL
QUALIFY place <= 10
"""
