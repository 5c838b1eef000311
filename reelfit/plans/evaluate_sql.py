"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``evaluate``."""

from reelfit.plans.shared_sql import (
    MOVIE_GENRES_CTE,
    TRAIN_CTE,
    TRAIN_TEST_CTES,
    model,
    rmse,
)

PROBE_RMSE_SQL = f"""
WITH {TRAIN_TEST_CTES}, {model(2, 4.7, score="withheld")}
SELECT 'all' AS population, count(*) AS n_rows, count(*) - count(p2) AS n_unscored, {rmse("p2")} AS rmse FROM fit
UNION ALL
SELECT 'warm', count(*), 0, {rmse("p2")} FROM fit WHERE p2 IS NOT NULL
"""

BACKTEST_BY_YEAR_SQL = f"""
WITH {TRAIN_CTE},
history AS (
    SELECT y.rating_year, user_id, movie_id, rating, avg(rating) OVER (PARTITION BY y.rating_year) AS mu
    FROM (SELECT DISTINCT rating_year FROM train) y JOIN train ON train.rating_year < y.rating_year
),
years AS (SELECT rating_year, count(*) AS n_train, avg(rating) AS mu FROM history GROUP BY rating_year),
by_movie AS (
    SELECT rating_year, movie_id, sum(rating - mu) / (count(*) + 4.7) AS movie_effect FROM history GROUP BY 1, 2
),
by_user AS (
    SELECT rating_year, user_id, sum(rating - mu - movie_effect) / (count(*) + 4.7) AS user_effect
    FROM history JOIN by_movie USING (rating_year, movie_id)
    GROUP BY 1, 2
),
scored AS (
    SELECT rating_year, n_train, mu, rating, mu + movie_effect + user_effect AS prediction
    FROM train JOIN years USING (rating_year)
    LEFT JOIN by_movie USING (rating_year, movie_id)
    LEFT JOIN by_user USING (rating_year, user_id)
)
SELECT rating_year, n_train, mu, count(prediction) AS n_test, count(*) - count(prediction) AS n_cold,
    sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM scored
GROUP BY rating_year, n_train, mu
"""

_STAGE_ERRORS_QUERY = " UNION ALL ".join(
    f"""
    SELECT {n_effects} AS n_effects,
        (SELECT {rmse(f"p{n_effects}")} FROM fitted) AS train_rmse, (SELECT {rmse(f"p{n_effects}")} FROM fit) AS test_rmse"""
    for n_effects in range(6)
)

STAGEWISE_ERRORS_SQL = f"""
WITH {TRAIN_TEST_CTES}, {model(5, 4.75)}, {model(5, 4.75, score="train", name="fitted")}
{_STAGE_ERRORS_QUERY}
"""

ERROR_BY_SUPPORT_SQL = f"""
WITH {TRAIN_TEST_CTES}, {model(2, "SELECT unnest([0, 4.7]::DOUBLE[]) AS penalty")},
supported AS (
    SELECT 'movie' AS entity, n_ratings, penalty, rating - p2 AS error
    FROM fit JOIN fit_movie_id USING (penalty, movie_id)
    UNION ALL
    SELECT 'user', n_ratings, penalty, rating - p2
    FROM fit JOIN fit_user_id USING (penalty, user_id)
)
SELECT entity, (10 ** floor(log10(n_ratings + 0.5)))::BIGINT AS band, count(*) FILTER (penalty = 0) AS n_test,
    sqrt(avg(error * error) FILTER (penalty = 0)) AS plain_rmse,
    sqrt(avg(error * error) FILTER (penalty > 0)) AS regularized_rmse
FROM supported
GROUP BY 1, 2
"""

ERROR_BY_GENRE_YEAR_SQL = f"""
WITH {TRAIN_TEST_CTES}, {MOVIE_GENRES_CTE}, {model(2, 4.7)}
SELECT genre, rating_year, count(*) AS n_test, avg(rating - p2) AS mean_error, {rmse("p2")} AS rmse
FROM fit JOIN movie_genres USING (movie_id)
GROUP BY genre, rating_year
"""

ERROR_BY_PREDICTION_SQL = f"""
WITH {TRAIN_TEST_CTES}, {model(3, 4.7)}
SELECT floor(round(p3, 9) * 2) / 2 AS predicted_from, count(*) AS n_test, avg(rating - p3) AS mean_error,
    {rmse("p3")} AS rmse
FROM fit
GROUP BY 1
"""
