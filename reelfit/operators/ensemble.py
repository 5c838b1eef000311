"""Ensemble of the unregularized and regularized movie and movie-and-user models."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from reelfit.functions.vectors import array_of_exprs
from reelfit.operators.effects import (
    DEFAULT_PENALTY,
    MOVIE_AND_USER_KEYS,
    fit_penalty_path,
    is_warm,
)
from reelfit.sources.tables import create_local_df

MEMBER_COLUMNS = ("pred_1", "pred_2", "pred_3", "pred_4")

# Directions in which ensemble members differ by less than this, relative to their error, are floating-point noise.
_NOISE_TOLERANCE = 1e-13


def ensemble_mean() -> Column:
    """Return the unweighted mean of the four members' prediction columns."""
    return expr(f"({' + '.join(MEMBER_COLUMNS)}) / {len(MEMBER_COLUMNS)}")


def ensemble_predictions(
    train: DataFrame,
    df: DataFrame,
    movie_penalty: float = DEFAULT_PENALTY[1],
    movie_user_penalty: float = DEFAULT_PENALTY[2],
) -> DataFrame:
    """Score the warm rows of ``df`` with all four members from a single fit, and add their mean as ``prediction``."""
    member_params = [(0.0, 1), (0.0, 2), (movie_penalty, 1), (movie_user_penalty, 2)]
    path = fit_penalty_path(
        train, MOVIE_AND_USER_KEYS, sorted({penalty for penalty, _ in member_params})
    )
    predictions = {
        name: expr(path.prediction_sql(*params))
        for name, params in zip(MEMBER_COLUMNS, member_params, strict=True)
    }
    scored_df = path.attach(df).filter(is_warm()).withColumns(predictions)
    return scored_df.select(
        *df.columns, *MEMBER_COLUMNS, ensemble_mean().alias("prediction")
    )


def fit_ensemble_weights(scored_df: DataFrame) -> DataFrame:
    """Fit member weights that sum to 1 and minimize the ensemble's RMSE on ``scored_df``.

    The constraint determines the last weight, which reduces this to a least-squares fit of the last member's
    residual on the other members' differences from it. The 4x4 second-moment matrix is computed in one pass.
    """
    *other_cols, last_col = MEMBER_COLUMNS
    terms = [f"({name} - {last_col})" for name in (*other_cols, "rating")]
    moment_exprs = array_of_exprs(
        f"avg({left} * {right})" for left in terms for right in terms
    )
    rmse_exprs = array_of_exprs(
        f"sqrt(avg(pow(rating - {name}, 2)))" for name in MEMBER_COLUMNS
    )
    n_rows, flat_moments, member_rmses = scored_df.agg(
        count("*"), moment_exprs, rmse_exprs
    ).first()
    rows = []
    if n_rows:
        moments = np.reshape(flat_moments, (len(terms), len(terms)))
        damped_gram = moments[:-1, :-1] + _NOISE_TOLERANCE * moments.trace() * np.eye(
            len(other_cols)
        )
        weights = np.linalg.lstsq(damped_gram, moments[:-1, -1], rcond=None)[0]
        residual_coeffs = np.append(-weights, 1.0)
        blend_rmse = float(
            np.sqrt(max(residual_coeffs @ moments @ residual_coeffs, 0.0))
        )
        all_weights = [*weights.tolist(), 1.0 - float(weights.sum())]
        rows = [
            (*member, blend_rmse)
            for member in zip(MEMBER_COLUMNS, all_weights, member_rmses, strict=True)
        ]
    schema = "pred_index string, weight double, member_rmse double, blend_rmse double"
    return create_local_df(scored_df.sparkSession, rows, schema)
