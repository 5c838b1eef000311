"""Tune regularization penalties by holdout error.

Held-out rows with no movie or user effect are excluded. Excluding rows that lack any other effect
would change the evaluation set being compared, so such rows make the error null instead.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import explode

from reelfit.functions.vectors import double, array_of_exprs
from reelfit.operators.curves import Grid, select_best_penalty, refine_penalty
from reelfit.operators.effects import KEYS, MOVIE_AND_USER_KEYS, fit_penalty_path
from reelfit.operators.grid_fit import GridFitter
from reelfit.operators.lookup import Lookup
from reelfit.sources.tables import create_local_df

FINE_GRID = Grid(highest=10, n_steps=100)
COARSE_GRID = Grid(highest=10, n_steps=40)

# Penalty grid for each standard model, keyed by its number of effects.
STANDARD_GRIDS = {
    1: FINE_GRID,
    2: FINE_GRID,
    3: FINE_GRID,
    4: COARSE_GRID,
    5: COARSE_GRID,
}

CURVE_SCHEMA = "n_effects int, penalty_index int, penalty double, rmse double"


class CurvePoint(NamedTuple):
    """A model's test error at one penalty in its grid."""

    n_effects: int
    penalty_index: int
    penalty: float
    rmse: float | None


def optimize_penalty(
    train: DataFrame,
    test: DataFrame,
    keys: Sequence[str],
    initial_grid: Grid,
    catalogue: Lookup | None = None,
) -> tuple[int, float | None, float | None]:
    """Return the number of rows evaluated, the best continuous penalty in the range of ``initial_grid``, and its error."""
    fitter, n_test = GridFitter(train, test, keys, catalogue), 0

    def evaluate(penalties: list[float]) -> list[float | None]:
        nonlocal n_test
        n_test, errors = fitter.fit(penalties).errors([len(keys)])
        return [errors[len(keys), penalty] for penalty in penalties]

    best = refine_penalty(evaluate, initial_grid)
    return n_test, *best


def sweep_penalties(
    train: DataFrame,
    test: DataFrame,
    grids: Mapping[int, Grid],
    catalogue: Lookup | None = None,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Return the test ``rmse`` at every penalty in each model's grid. ``grids`` is keyed by ``n_effects``."""
    points = compute_error_curves(
        GridFitter(train, test, keys[: max(grids)], catalogue), grids
    )
    return create_local_df(train.sparkSession, points, CURVE_SCHEMA)


def compute_error_curves(
    fitter: GridFitter, grids: Mapping[int, Grid]
) -> list[CurvePoint]:
    """Compute the rows of ``sweep_penalties``. The models share their leading effects and use the same test rows."""
    _, errors = fitter.fit(
        sorted({penalty for grid in grids.values() for penalty in grid.penalties})
    ).errors(grids)
    return [
        CurvePoint(n_effects, index, penalty, errors[n_effects, penalty])
        for n_effects, grid in grids.items()
        for index, penalty in enumerate(grid.penalties)
    ]


def select_best_penalties(
    curves: Iterable[Row | CurvePoint],
) -> dict[int, tuple[float | None, float | None]]:
    """Return the best penalty and its error for each ``n_effects`` in a sweep. Both are None if the curve is null."""
    points: dict[int, list] = {}
    for row in curves:
        points.setdefault(row.n_effects, []).append((row.penalty, row.rmse))
    return {
        n_effects: select_best_penalty(curve)
        for n_effects, curve in sorted(points.items())
    }


def sweep_two_penalties(
    train: DataFrame, test: DataFrame, penalties: Sequence[float]
) -> DataFrame:
    """Return the movie and user model's test ``rmse`` for every pair of ``movie_penalty`` and ``user_penalty``.

    A user's residual sum depends only on the movie penalty, so one fit per movie penalty is
    enough. The user penalty only changes the denominator applied to that sum.
    """
    penalty_path = fit_penalty_path(train, MOVIE_AND_USER_KEYS, penalties)
    user_sums = array_of_exprs(
        f"effects[{index}] * (n_ratings + {double(penalty)})"
        for index, penalty in enumerate(penalties)
    )
    joined_df = penalty_path.tables["user_id"].attach(
        test, "n_ratings", user_sums.alias("user_sums")
    )
    joined_df = (
        penalty_path.tables["movie_id"]
        .attach(joined_df, "effects")
        .dropna(subset=["user_sums", "effects"])
    )
    mse_array = array_of_exprs(
        f"avg(pow(rating - {double(penalty_path.mu)} - effects[{index}] - user_sums[{index}] / (n_ratings + user_penalty), 2))"
        for index in range(len(penalties))
    )
    by_user_penalty = joined_df.withColumn(
        "user_penalty", explode(array_of_exprs(map(double, penalties)))
    ).groupBy("user_penalty")
    mse = dict(by_user_penalty.agg(mse_array).collect())
    points = [
        (
            movie_penalty,
            user_penalty,
            math.sqrt(mse[user_penalty][index]) if mse else None,
        )
        for index, movie_penalty in enumerate(penalties)
        for user_penalty in penalties
    ]
    return create_local_df(
        train.sparkSession,
        points,
        "movie_penalty double, user_penalty double, rmse double",
    )
