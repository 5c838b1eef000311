"""Reference pandas implementations of the models, used to verify the Spark ones."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from reelfit.sources.tables import table_path

MOVIE_USER_KEYS = ("movie_id", "user_id")


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table, adding ``rating_year`` and ``rating_month`` if it has a ``ts`` column."""
    df = pd.read_parquet(table_path(data_dir, name))
    if "ts" in df:
        timestamps = pd.to_datetime(df.ts, unit="s")
        df = df.assign(rating_year=timestamps.dt.year, rating_month=timestamps.dt.month)
    return df


def load_train_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the finite training ratings, and the finite probe ratings whose movie and user appear in them."""
    tables = read(data_dir, "ratings"), read(data_dir, "probe_ratings")
    train, probe = (df[np.isfinite(df.rating)] for df in tables)
    return (
        train,
        probe[probe.movie_id.isin(train.movie_id) & probe.user_id.isin(train.user_id)],
    )


def predict(
    train: pd.DataFrame,
    test: pd.DataFrame,
    penalty: float,
    keys: Sequence[str] = MOVIE_USER_KEYS,
) -> pd.Series:
    """Fit one effect per key on ``train`` and return predictions for ``test``."""
    residuals = train.rating - train.rating.mean()
    prediction = pd.Series(train.rating.mean(), test.index)
    for key in keys:
        groups = residuals.groupby(train[key])
        effects = groups.sum() / (groups.size() + penalty)
        residuals = residuals - train[key].map(effects)
        prediction += test[key].map(effects)
    return prediction


def rmse(actual, predicted) -> float:
    """Return the root mean squared error."""
    return float(
        np.sqrt(np.mean(np.square(np.asarray(actual) - np.asarray(predicted))))
    )


def held_out_rmse(
    train: pd.DataFrame,
    test: pd.DataFrame,
    penalty: float,
    keys: Sequence[str] = MOVIE_USER_KEYS,
) -> float:
    """Fit on ``train`` and return the RMSE on ``test``."""
    return rmse(test.rating, predict(train, test, penalty, keys))
