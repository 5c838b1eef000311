"""Evaluate the movie and user model with k-fold cross-validation and yearly backtests."""

import math
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    create_map,
    explode,
    lit,
    map_keys,
    pmod,
    struct,
)

from reelfit.functions.calendar import utc_year
from reelfit.functions.metrics import rmse
from reelfit.operators.curves import Grid
from reelfit.operators.effects import MOVIE_AND_USER_KEYS
from reelfit.operators.grid_fit import GridFitter
from reelfit.operators.layout import BucketLayout
from reelfit.operators.lookup import Lookup
from reelfit.operators.tuning import CurvePoint, compute_error_curves
from reelfit.session import run_concurrently
from reelfit.sources.scratch import checkpoint
from reelfit.sources.tables import create_local_df


def cross_validate(ratings: DataFrame, grid: Grid, n_folds: int = 5) -> DataFrame:
    """Compute the mean and worst RMSE across folds per penalty. All folds share one copy of the data, bucketed by user.

    Folds are assigned by user and movie ID, so duplicate ratings never leak between train and test.
    """
    spark = ratings.sparkSession
    fold = (pmod("user_id", lit(n_folds)) + pmod("movie_id", lit(n_folds))) % n_folds
    df = ratings.select("user_id", "movie_id", "rating", fold.alias("fold"))
    layout = BucketLayout.for_rows(spark, "user_id", df.count())
    bucketed_df = layout.store(
        layout.salted(df, like=df), "folds", partition_by=["fold"]
    )

    def evaluate_fold(test_fold: int) -> list[CurvePoint]:
        train = bucketed_df.filter(col("fold") != test_fold)
        test = bucketed_df.filter(col("fold") == test_fold)
        return compute_error_curves(
            GridFitter(train, test, MOVIE_AND_USER_KEYS, layout=layout),
            {len(MOVIE_AND_USER_KEYS): grid},
        )

    curves = run_concurrently(spark, evaluate_fold, range(n_folds))
    points = []
    for index, penalty in enumerate(grid.penalties):
        errors = [
            curve[index].rmse for curve in curves if curve[index].rmse is not None
        ]
        points.append(
            (
                index,
                penalty,
                len(errors),
                *((fmean(errors), max(errors)) if errors else (None, None)),
            )
        )
    schema = "penalty_index int, penalty double, n_folds int, mean_rmse double, worst_rmse double"
    return create_local_df(spark, points, schema)


def backtest(ratings: DataFrame, penalty: float) -> DataFrame:
    """Run an expanding-window backtest: compute RMSE for each year after the first, training on earlier years only.

    All models are fitted in shared passes. A user's effect is fitted only for years in which that user has test rows.
    """
    df = ratings.select("user_id", "movie_id", "rating", utc_year().alias("year"))
    count_agg = count("*").alias("n_ratings")
    sum_agg = F.sum("rating").alias("rating_sum")
    rollup_aggs = [F.sum(name).alias(name) for name in ("n_ratings", "rating_sum")]
    movie_totals_df = checkpoint(df.groupBy("year", "movie_id").agg(count_agg, sum_agg))
    yearly_totals = sorted(movie_totals_df.groupBy("year").agg(*rollup_aggs).collect())
    n_train, mu = {}, {}
    for index, current in enumerate(yearly_totals[1:], start=1):
        n_train[current.year] = sum(prior.n_ratings for prior in yearly_totals[:index])
        mu[current.year] = (
            math.fsum(prior.rating_sum for prior in yearly_totals[:index])
            / n_train[current.year]
        )

    mu_by_year = create_map(
        *(lit(part) for entry in mu.items() for part in entry)
    ).cast("map<int, double>")
    train_totals_df = (
        _explode_test_years(movie_totals_df, map_keys(mu_by_year))
        .groupBy("test_year", "movie_id")
        .agg(*rollup_aggs)
    )
    train_mean = mu_by_year[col("test_year")]
    score = train_mean + (col("rating_sum") - col("n_ratings") * train_mean) / (
        col("n_ratings") + penalty
    )
    movie_scores = Lookup.store(
        train_totals_df.withColumn("score", score), "test_year", "movie_id"
    )

    active_years = Lookup.store(
        df.groupBy("user_id").agg(count_agg, collect_set("year").alias("years")),
        "user_id",
    )
    train = movie_scores.attach(
        _explode_test_years(active_years.attach(df, "years"), col("years")), "score"
    )
    effect = F.sum(col("rating") - col("score")) / (count("*") + penalty)
    by_user = train.groupBy("test_year", "user_id")
    user_effects = Lookup.store(
        by_user.agg(count_agg, effect.alias("effect")), "test_year", "user_id"
    )

    # A key can be hot in one year and rare before it, so measure skew on the test rows instead of using training counts.
    test = df.withColumnRenamed("year", "test_year")
    warm_df = (
        movie_scores.weighed_by(test)
        .attach(user_effects.weighed_by(test).attach(test, "effect"), "score")
        .dropna()
    )
    metrics_df = warm_df.groupBy("test_year").agg(
        struct(count("*"), rmse(col("score") + col("effect")))
    )
    metrics_by_year = dict(metrics_df.collect())
    results = []
    for year, n_rows, _ in yearly_totals[1:]:
        n_test, error = metrics_by_year.get(year, (0, None))
        results.append((year, n_train[year], mu[year], n_test, n_rows - n_test, error))
    schema = "rating_year int, n_train bigint, mu double, n_test bigint, n_cold bigint, rmse double"
    return create_local_df(ratings.sparkSession, results, schema)


def _explode_test_years(df: DataFrame, test_years: Column) -> DataFrame:
    """Explode each row into one row per later year in ``test_years``, for which it is training data."""
    return df.withColumn("test_year", explode(test_years)).filter("year < test_year")
