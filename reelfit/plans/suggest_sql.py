"""DuckDB reference queries for the jobs in ``suggest`` that have exact results.

The queries score every candidate by brute force, so they are only suitable for small tables.
"""

from reelfit.plans.shared_sql import (
    MOVIE_GENRES_CTE,
    TRAIN_CTE,
    model,
    current_ratings_query,
)

_TOP_GENRES_CTES = f"""{TRAIN_CTE}, {MOVIE_GENRES_CTE},
favourites AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre)::INT AS place,
        genre, count(*) AS n_ratings
    FROM train JOIN movie_genres USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY place <= 3
)"""

_RECOMMENDATION_CTES = f"""{_TOP_GENRES_CTES},
candidates AS (
    SELECT user_id, movie_id, genres
    FROM (
        SELECT user_id, movie_id FROM favourites JOIN movie_genres USING (genre)
        EXCEPT
        SELECT user_id, movie_id FROM ratings
    )
    JOIN movies USING (movie_id)
),
{model(3, 4.7, score="candidates")},
recommended AS MATERIALIZED (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(p3, 9) DESC, movie_id)::INT AS place,
        movie_id, p3 AS prediction
    FROM fit
    WHERE round(p3, 9) >= 4
    QUALIFY place <= 10
)"""

UNRATED_MOVIES_SQL = """
SELECT user_id, movie_id FROM recommendation_requests, movies WHERE user_id IS NOT NULL
EXCEPT
SELECT user_id, movie_id FROM ratings
"""

TOP_GENRES_SQL = f"WITH {_TOP_GENRES_CTES} FROM favourites"

RECOMMEND_MOVIES_SQL = f"WITH {_RECOMMENDATION_CTES} FROM recommended"

REFRESH_RECOMMENDATIONS_SQL = f"""
WITH {_RECOMMENDATION_CTES},
touched AS (SELECT user_id FROM rating_feed WHERE event_kind = 'retract' OR (event_kind = 'rate' AND isfinite(rating))),
own AS MATERIALIZED (FROM ({current_ratings_query()}) SEMI JOIN touched USING (user_id)),
own_effects AS (
    SELECT user_id, sum(rating - (SELECT avg(rating) FROM train) - coalesce(effect, 0)) / (count(*) + 4.7) AS effect
    FROM own LEFT JOIN fit_movie_id USING (movie_id)
    GROUP BY user_id
),
own_favourites AS (
    SELECT user_id, genre FROM own JOIN movie_genres USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) <= 3
),
rescored AS (
    SELECT user_id, movie_id, (SELECT avg(rating) FROM train) + m.effect + u.effect + g.effect AS prediction
    FROM (
        SELECT user_id, movie_id FROM own_favourites JOIN movie_genres USING (genre)
        EXCEPT
        SELECT user_id, movie_id FROM own
    )
    JOIN movies USING (movie_id) JOIN fit_movie_id m USING (movie_id)
    JOIN own_effects u USING (user_id) JOIN fit_genres g USING (genres)
),
relisted AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id)::INT AS place,
        movie_id, prediction
    FROM rescored
    WHERE round(prediction, 9) >= 4
    QUALIFY place <= 10
)
SELECT *, place AS old_place, false AS refreshed FROM recommended ANTI JOIN touched USING (user_id)
UNION ALL
SELECT relisted.*, recommended.place, true FROM relisted LEFT JOIN recommended USING (user_id, movie_id)
"""

RECOMMENDATION_HIT_RATE_SQL = f"""
WITH {_RECOMMENDATION_CTES},
liked AS (
    SELECT user_id, movie_id FROM probe_ratings
    WHERE isfinite(rating) AND rating >= 4 AND user_id IN (SELECT user_id FROM train)
    EXCEPT
    SELECT user_id, movie_id FROM ratings
),
counts AS (
    SELECT cutoff,
        (SELECT count(DISTINCT user_id) FROM liked) AS n_users,
        (SELECT count(*) FROM liked) AS n_liked,
        (SELECT count(*) FROM recommended SEMI JOIN liked USING (user_id) WHERE place <= cutoff) AS n_recommended,
        (SELECT count(*) FROM recommended JOIN liked USING (user_id, movie_id) WHERE place <= cutoff) AS n_hits
    FROM (VALUES (1), (5), (10)) cutoffs(cutoff)
)
SELECT *, n_hits / nullif(n_recommended, 0) AS hit_precision, n_hits / nullif(n_liked, 0) AS hit_recall FROM counts
"""

RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {_RECOMMENDATION_CTES}
SELECT movie_id, count(place) AS n_users, count(*) FILTER (place = 1) AS n_first, avg(place) AS mean_place,
    (SELECT count(*) FROM ratings WHERE ratings.movie_id = movies.movie_id) AS n_ratings
FROM movies LEFT JOIN recommended USING (movie_id)
GROUP BY movie_id
"""

SIMILAR_MOVIES_SQL = f"""
WITH {TRAIN_CTE}, {model(2, 4.7, score="train")},
residuals AS (SELECT user_id, movie_id, avg(rating - p2) AS resid FROM fit GROUP BY user_id, movie_id),
scaled AS (SELECT *, sqrt(sum(resid * resid) OVER (PARTITION BY movie_id)) AS norm FROM residuals QUALIFY norm > 1e-9),
neighbours AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
        sum(a.resid * b.resid) / any_value(a.norm * b.norm) AS similarity
    FROM scaled a JOIN scaled b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2
    HAVING n_common >= 5 AND round(similarity, 9) > 0
)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS place,
    neighbour_id, n_common, similarity
FROM neighbours
QUALIFY place <= 10
"""
