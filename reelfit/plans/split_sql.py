"""DuckDB reference queries for the jobs in ``split``."""

from reelfit.plans.shared_sql import TRAIN_CTE, holdout_ctes

HOLDOUT_SPLIT_SQL = f"""
WITH {holdout_ctes("split", "ratings", seed=1, one_in=10)}
SELECT user_id, movie_id, rating, ts, if(warm, 'validation', 'development') AS subset, drawn AND NOT warm AS moved_back
FROM split
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {holdout_ctes("split", "ratings", seed=2, one_in=5)}
SELECT user_id, movie_id, rating, ts, if(warm, 'test', 'train') AS subset FROM split WHERE warm OR NOT drawn
"""

_KNOWN_FLAGS_CTES = f"""{TRAIN_CTE},
marked AS (
    SELECT *,
        user_id IN (SELECT user_id FROM train) AS user_known,
        movie_id IN (SELECT movie_id FROM train) AS movie_known
    FROM probe_ratings
)"""

WARM_PROBE_ROWS_SQL = f"""
WITH {_KNOWN_FLAGS_CTES}
SELECT user_id, movie_id, rating, ts FROM marked WHERE user_known AND movie_known
"""

COLD_PROBE_ROWS_SQL = f"""
WITH {_KNOWN_FLAGS_CTES}
SELECT user_id, movie_id, rating, ts,
    CASE WHEN movie_known THEN 'user' WHEN user_known THEN 'movie' ELSE 'both' END AS unseen
FROM marked WHERE NOT (user_known AND movie_known)
"""
