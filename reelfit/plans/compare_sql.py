"""DuckDB SQL reference queries for the jobs in ``compare``."""

from reelfit.operators.model_store import resolve_factor_keys
from reelfit.operators.study import CANDIDATES
from reelfit.plans.describe_sql import histogram_query, volume_query
from reelfit.plans.shared_sql import (
    TUNING_CTES,
    error_curve_query,
    tuning_ctes,
    grid,
    holdout_ctes,
    members,
    model,
    rmse,
    keyed_ratings_query,
)


def _split_ctes(
    seeds: tuple[int, int] = (1, 2), one_in: tuple[int, int] = (10, 5)
) -> str:
    return f"""
{holdout_ctes("first_draw", "ratings", seeds[0], one_in[0])},
{holdout_ctes("second_draw", "(FROM first_draw WHERE NOT warm)", seeds[1], one_in[1])},
partitions AS MATERIALIZED (
    SELECT * EXCLUDE (drawn, warm), 'validation' AS subset FROM first_draw WHERE warm
    UNION ALL
    SELECT * EXCLUDE (drawn, warm), CASE WHEN warm THEN 'test' WHEN drawn THEN 'dropped' ELSE 'train' END
    FROM second_draw
),
keyed AS MATERIALIZED ({keyed_ratings_query("partitions")}),
train AS (FROM keyed WHERE subset = 'train'),
test AS (FROM keyed WHERE subset = 'test'),
development AS (FROM keyed WHERE subset <> 'validation'),
validation AS (FROM keyed WHERE subset = 'validation')"""


_SPLIT_CTES = _split_ctes()

_METHOD_VALUES = ", ".join(
    f"('{name}', '{candidate.method}')" for name, candidate in CANDIDATES.items()
)

_RANKING_CTES = f"""
{members("FROM best WHERE n_effects = 1", "FROM best WHERE n_effects = 2")},
entries AS (
    SELECT 'pred_' || n_effects AS pred_index, n_effects, penalty, rmse FROM curves WHERE n_effects <= 2 AND penalty = 0
    UNION ALL
    SELECT 'pred_' || [3, 4, 6, 7, 8][n_effects], n_effects, penalty, rmse FROM best
    UNION ALL
    SELECT 'pred_5', NULL, NULL, {rmse("(pred_1 + pred_2 + pred_3 + pred_4) / 4")} FROM members
),
leaderboard AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, pred_index)::INT AS place
    FROM entries JOIN (VALUES {_METHOD_VALUES}) labels(pred_index, method) USING (pred_index)
),
chosen AS (FROM leaderboard WHERE pred_index <> 'pred_5' ORDER BY place LIMIT 1)"""

MODEL_SELECTION_CTES = f"{_SPLIT_CTES}, {TUNING_CTES}, {_RANKING_CTES}"

_VALIDATION_CTES = f"""{model(5, "SELECT penalty FROM chosen", score="validation", fit="development")},
validated AS (
    SELECT user_id, movie_id, rating, ts, pred_index, [p1, p2, p3, p4, p5][n_effects] AS prediction FROM fit, chosen
)"""


def _study_run_query(
    run_id: int, split_ctes: str, curve_ctes: str = TUNING_CTES
) -> str:
    return f"""(
    WITH {split_ctes}, {curve_ctes}, {_RANKING_CTES}, {_VALIDATION_CTES},
    final AS (SELECT pred_index, {rmse("prediction")} AS validation_rmse FROM validated GROUP BY pred_index)
    SELECT {run_id} AS run, pred_index, penalty, rmse AS test_rmse, place, validation_rmse,
        pred_index = (SELECT pred_index FROM chosen) AS wins
    FROM leaderboard LEFT JOIN final USING (pred_index))"""


def _final_model_query(n_effects: int) -> str:
    return f"""
    WITH {_SPLIT_CTES}, {TUNING_CTES},
    chosen AS (SELECT penalty FROM best WHERE n_effects = {n_effects}),
    {model(n_effects, "FROM chosen", score="validation", fit="development")}
    SELECT (SELECT avg(rating) FROM train) AS mu, (FROM chosen) AS penalty, (SELECT count(*) FROM development) AS n_fit,
        count(*) AS n_validation, {rmse(f"p{n_effects}")} AS rmse
    FROM fit"""


def _tuned_model_query(effects: str) -> str:
    keys = resolve_factor_keys(effects)
    n_effects = len(keys)
    return f"""(
    WITH {model(n_effects, grid(5), order=keys, name="tuning")},
    chosen AS MATERIALIZED (
        FROM ({error_curve_query(n_effects, "tuning", grid(5))}) WHERE rmse IS NOT NULL ORDER BY round(rmse, 13), penalty LIMIT 1
    ),
    {model(n_effects, "SELECT penalty FROM chosen", score="validation", fit="development", order=keys)}
    SELECT '{effects}' AS effects, (SELECT penalty FROM chosen) AS penalty, (SELECT rmse FROM chosen) AS test_rmse,
        {rmse(f"p{n_effects}")} AS validation_rmse
    FROM fit)"""


STUDY_PARTITIONS_SQL = f"""
WITH {_SPLIT_CTES}
SELECT user_id, movie_id, rating, ts, title, genres, subset FROM partitions LEFT JOIN movies USING (movie_id)
"""

STUDY_ERROR_CURVES_SQL = f"WITH {_SPLIT_CTES}, {TUNING_CTES} FROM curves"

STUDY_LEADERBOARD_SQL = f"WITH {MODEL_SELECTION_CTES} SELECT pred_index, method, penalty, rmse, place FROM leaderboard"

STUDY_FINAL_FOUR_EFFECTS_SQL = _final_model_query(4)

STUDY_FINAL_FIVE_EFFECTS_SQL = _final_model_query(5)

_FOUR = "movie,user,genres,year"
_FIVE = "movie,user,genres,year,month"
_USERS_FIRST = "user,movie"

STUDY_TUNE_MODEL_SQL = f"""
WITH {_SPLIT_CTES},
calls(call_no, effects) AS (VALUES (1, '{_FOUR}'), (2, '{_FIVE}'), (3, '{_USERS_FIRST}'), (4, '{_FOUR}')),
tuned AS ({_tuned_model_query(_FOUR)} UNION ALL {_tuned_model_query(_FIVE)} UNION ALL {_tuned_model_query(_USERS_FIRST)})
SELECT *, call_no > min(call_no) OVER (PARTITION BY effects) AS reused,
    41 * count(DISTINCT effects) OVER (ORDER BY call_no) AS n_stored
FROM calls JOIN tuned USING (effects)
"""

STUDY_VALIDATION_PREDICTIONS_SQL = (
    f"WITH {MODEL_SELECTION_CTES}, {_VALIDATION_CTES} FROM validated"
)

_CANDIDATE_PREDICTION_COLUMNS = ", ".join(
    f"max(p{candidate.n_effects}) FILTER (pred_index = '{name}') AS {name}"
    for name, candidate in CANDIDATES.items()
    if candidate.n_effects
)

STUDY_TEST_PREDICTIONS_SQL = f"""
WITH {MODEL_SELECTION_CTES}, {model(5, "SELECT DISTINCT penalty FROM leaderboard WHERE penalty IS NOT NULL")},
wide AS (SELECT user_id, movie_id, ts, {_CANDIDATE_PREDICTION_COLUMNS} FROM fit JOIN leaderboard USING (penalty) GROUP BY ALL)
SELECT user_id, movie_id, rating, ts, pred_1, pred_2, pred_3, pred_4, (pred_1 + pred_2 + pred_3 + pred_4) / 4 AS pred_5,
    pred_6, pred_7, pred_8
FROM test JOIN wide USING (user_id, movie_id, ts)
"""

_WIDE_GRID = "SELECT i::INT AS penalty_index, i / 2 AS penalty FROM range(41) steps(i)"

STUDY_STABILITY_SQL = f"""
SELECT * EXCLUDE wins, (sum(wins::INT) OVER (PARTITION BY pred_index))::INT AS n_wins
FROM (
    {_study_run_query(1, _SPLIT_CTES)}
    UNION ALL {_study_run_query(2, _split_ctes(seeds=(3, 4)))}
    UNION ALL {_study_run_query(3, _split_ctes(seeds=(5, 6), one_in=(5, 4)), tuning_ctes(_WIDE_GRID))}
)
"""

STUDY_REPORT_TABLES_SQL = f"""
WITH {_SPLIT_CTES}, years AS ({volume_query("train", "year")}), months AS ({volume_query("train", "month")})
SELECT 'year' AS section, rating_year::BIGINT AS bucket, n_ratings::DOUBLE AS figure FROM years
UNION ALL SELECT 'month', * FROM months
UNION ALL SELECT 'year_sd', 0, stddev_samp(n_ratings) FROM years
UNION ALL SELECT 'month_sd', 0, stddev_samp(n_ratings) FROM months
UNION ALL SELECT 'movie_histogram', bin_centre, n_movies FROM ({histogram_query("train", "movie", 1000)})
UNION ALL SELECT 'user_histogram', bin_centre, n_users FROM ({histogram_query("train", "user", 100)})
"""
