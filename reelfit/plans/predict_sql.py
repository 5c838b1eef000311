"""DuckDB reference queries for the jobs in ``predict`` that have exact results."""

from reelfit.plans.shared_sql import (
    TRAIN_CTE,
    TRAIN_TEST_CTES,
    members,
    model,
    keyed_ratings_query,
)


def _predictions_query(n_effects: int, penalty: float) -> str:
    return f"""
    WITH {TRAIN_TEST_CTES}, {model(n_effects, penalty)}
    SELECT user_id, movie_id, rating, ts, p{n_effects} AS prediction FROM fit"""


PREDICT_MOVIE_SQL = _predictions_query(1, 0)

PREDICT_MOVIE_USER_SQL = _predictions_query(2, 0)

PREDICT_REG_MOVIE_SQL = _predictions_query(1, 1.7)

PREDICT_REG_MOVIE_USER_SQL = _predictions_query(2, 4.7)

PREDICT_REG_GENRES_SQL = _predictions_query(3, 4.7)

PREDICT_REG_YEAR_SQL = _predictions_query(4, 4.75)

PREDICT_REG_MONTH_SQL = _predictions_query(5, 4.75)

PREDICT_ENSEMBLE_SQL = f"""
WITH {TRAIN_TEST_CTES}, {members(1.7, 4.7)}
SELECT *, (pred_1 + pred_2 + pred_3 + pred_4) / 4 AS prediction FROM members
"""

SCORE_SAVED_MODEL_SQL = f"""
WITH {TRAIN_CTE},
requested AS ({keyed_ratings_query("(SELECT * REPLACE (0.0 AS rating) FROM probe_ratings)")}),
{model(5, 4.75, score="requested")}
SELECT user_id, movie_id, ts, (5 - list_count([e1, e2, e3, e4, e5]))::INT AS n_unseen, p5 AS prediction,
    p0 + coalesce(list_sum([e1, e2, e3, e4, e5]), 0) AS fallback
FROM fit
"""
