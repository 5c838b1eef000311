"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``fit``."""

from reelfit.plans.shared_sql import TRAIN_CTE, model

MOVIE_EFFECTS_SQL = f"""
WITH {TRAIN_CTE}
SELECT movie_id, count(*) AS n_ratings, sum(rating - (SELECT avg(rating) FROM train)) AS resid_sum,
    avg(rating - (SELECT avg(rating) FROM train)) AS effect
FROM train
GROUP BY movie_id
"""

USER_EFFECTS_SQL = f"WITH {TRAIN_CTE}, {model(2, 0, score='train')} SELECT user_id, n_ratings, effect FROM fit_user_id"

REGULARIZED_EFFECTS_SQL = f"""
WITH {TRAIN_CTE}, {model(5, 4.75, score="train")}
SELECT 'mu' AS factor, 'all' AS factor_value, count(*) AS n_ratings, avg(rating) AS effect FROM train
UNION ALL SELECT 'movie', movie_id::TEXT, n_ratings, effect FROM fit_movie_id
UNION ALL SELECT 'user', user_id::TEXT, n_ratings, effect FROM fit_user_id
UNION ALL SELECT 'genres', genres, n_ratings, effect FROM fit_genres
UNION ALL SELECT 'year', rating_year::TEXT, n_ratings, effect FROM fit_rating_year
UNION ALL SELECT 'month', rating_month::TEXT, n_ratings, effect FROM fit_rating_month
"""

EXTREME_MOVIES_SQL = f"""
WITH {TRAIN_CTE}, {model(1, "SELECT unnest([0, 1.7]::DOUBLE[]) AS penalty", score="train")},
scores AS (SELECT penalty > 0 AS regularized, *, (SELECT avg(rating) FROM train) + effect AS score FROM fit_movie_id)
SELECT regularized, side,
    row_number() OVER (PARTITION BY regularized, side ORDER BY direction * round(score, 9), movie_id)::INT AS place,
    movie_id, title, n_ratings, score
FROM scores LEFT JOIN movies USING (movie_id), (VALUES ('best', -1), ('worst', 1)) sides(side, direction)
QUALIFY place <= 10
"""
