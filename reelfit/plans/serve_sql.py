"""DuckDB reference queries for the jobs in ``serve`` when they run the study themselves."""

from reelfit.plans.compare_sql import MODEL_SELECTION_CTES
from reelfit.plans.shared_sql import (
    MOVIE_GENRES_CTE,
    model,
    rmse,
    current_ratings_query,
    keyed_ratings_query,
)

_CUTOFF = "TIMESTAMP '2023-03-01'"

# Per-row expressions for the selected model: its effects, and a fallback prediction (mean plus non-null effects).
_EFFECTS_EXPR = "[e1, e2, e3, e4, e5][:n_effects]"
_FALLBACK_EXPR = f"p0 + coalesce(list_sum({_EFFECTS_EXPR}), 0)"

STUDY_RECOMMENDATIONS_SQL = f"""
WITH {MODEL_SELECTION_CTES}, {MOVIE_GENRES_CTE},
favourites AS (
    SELECT user_id, genre FROM ratings JOIN movie_genres USING (movie_id) WHERE isfinite(rating)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) <= 3
),
unrated AS (
    SELECT *, 0.0::DOUBLE AS rating, (SELECT max(ts) FROM ratings) AS ts
    FROM (
        SELECT user_id, movie_id FROM favourites JOIN movie_genres USING (genre)
        EXCEPT
        SELECT user_id, movie_id FROM ratings
    )
),
candidates AS ({keyed_ratings_query("unrated")}),
{model(5, "SELECT penalty FROM chosen", score="candidates", fit="development")},
scored AS (SELECT user_id, movie_id, pred_index, {_FALLBACK_EXPR} AS prediction FROM fit, chosen WHERE e1 IS NOT NULL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id)::INT AS place,
    movie_id, pred_index, prediction
FROM scored
WHERE round(prediction, 9) >= 4
QUALIFY place <= 10
"""


def _trial_query(role: str, mean_table: str, train_table: str) -> str:
    return f"""
    SELECT '{role}' AS role, (SELECT avg(rating) FROM {mean_table}) AS mu, (SELECT count(*) FROM {train_table}) AS n_fit,
        count(*) AS n_judged, count(*) FILTER (list_count({_EFFECTS_EXPR}) < n_effects) AS n_incomplete,
        {rmse(_FALLBACK_EXPR)} AS rmse
    FROM {role}, chosen"""


RETRAIN_AND_PROMOTE_SQL = f"""
WITH {MODEL_SELECTION_CTES},
standing AS ({keyed_ratings_query(f"({current_ratings_query(f'received_at < {_CUTOFF}')})")}),
judged AS ({keyed_ratings_query(f"(SELECT DISTINCT * FROM rating_feed WHERE event_kind = 'rate' AND received_at >= {_CUTOFF})")}),
{model(5, "SELECT penalty FROM chosen", score="judged", fit="development", name="incumbent")},
{model(5, "SELECT penalty FROM chosen", score="judged", fit="standing", name="challenger", mean_of="standing")},
trial AS MATERIALIZED (
    {_trial_query("incumbent", "train", "development")} UNION ALL {_trial_query("challenger", "standing", "standing")}
),
verdict AS (
    SELECT min(round(rmse, 9)) FILTER (role = 'challenger') < min(round(rmse, 9)) FILTER (role = 'incumbent')
        AS improves
    FROM trial
)
SELECT trial.*, (role = 'challenger') = coalesce(improves, false) AS in_service FROM trial, verdict
"""
