"""DuckDB reference queries for the jobs in ``tune`` that have exact results. Each penalty is fitted separately."""

from reelfit.plans.shared_sql import (
    TUNING_CTES,
    TRAIN_TEST_CTES,
    error_curve_query,
    grid,
    model,
    rmse,
)


def _sweep_query(n_effects: int) -> str:
    return f"WITH {TRAIN_TEST_CTES}, {model(n_effects, grid(n_effects))} {error_curve_query(n_effects)}"


SWEEP_MOVIE_SQL = _sweep_query(1)

SWEEP_MOVIE_USER_SQL = _sweep_query(2)

SWEEP_GENRES_SQL = _sweep_query(3)

SWEEP_YEAR_SQL = _sweep_query(4)

SWEEP_MONTH_SQL = _sweep_query(5)

BEST_PENALTIES_SQL = f"WITH {TRAIN_TEST_CTES}, {TUNING_CTES} FROM best"

SWEEP_SEPARATE_PENALTIES_SQL = f"""
WITH {TRAIN_TEST_CTES},
whole AS (SELECT range::INT AS penalty FROM range(11)),
pairs AS (SELECT a.penalty, b.penalty AS user_penalty FROM whole a, whole b),
{model(1, "FROM whole", score="train", name="fitted")},
{model(1, "FROM whole")},
users AS (SELECT penalty, user_id, count(*) AS n, sum(rating - p1) AS resid_sum FROM fitted GROUP BY penalty, user_id),
errors AS (
    SELECT penalty, user_penalty, {rmse("p1 + resid_sum / (n + user_penalty)")} AS rmse
    FROM fit JOIN users USING (penalty, user_id) JOIN pairs USING (penalty)
    GROUP BY penalty, user_penalty
)
SELECT penalty AS movie_penalty, user_penalty, rmse FROM pairs LEFT JOIN errors USING (penalty, user_penalty)
"""

_FOLD_CURVES_QUERY = " UNION ALL ".join(f"""(
    WITH train AS (FROM folded WHERE fold <> {fold}),
    test AS (
        FROM folded
        WHERE fold = {fold} AND movie_id IN (SELECT movie_id FROM train) AND user_id IN (SELECT user_id FROM train)
    ),
    {model(2, grid(2))}
    {error_curve_query(2)})""" for fold in range(5))

CROSS_VALIDATE_PENALTY_SQL = f"""
WITH folded AS (SELECT *, ((user_id::HUGEINT + movie_id) % 5 + 5) % 5 AS fold FROM ratings WHERE isfinite(rating))
SELECT penalty_index, penalty, count(rmse)::INT AS n_folds, avg(rmse) AS mean_rmse, max(rmse) AS worst_rmse
FROM ({_FOLD_CURVES_QUERY})
GROUP BY penalty_index, penalty
"""
