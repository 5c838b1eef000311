"""Fit movie and user effects that jointly minimise the penalised squared error, independent of key order."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, try_divide

from reelfit.operators.effects import MOVIE_AND_USER_KEYS, EffectModel, fit_effects
from reelfit.operators.layout import SALT, BucketLayout, is_hot_key
from reelfit.operators.lookup import Lookup
from reelfit.sources.scratch import observe_metrics

log = logging.getLogger(__name__)


class ConvergenceError(ArithmeticError):
    """Raised when the fit stops before the effects have converged."""


@dataclass(frozen=True)
class JointFit:
    """A fitted model, its iteration count, and the largest change another refit would make to any effect."""

    model: EffectModel
    n_iterations: int
    largest_move: float


def fit_jointly(
    train: DataFrame,
    penalty: float,
    tolerance: float = 1e-3,
    max_iterations: int | None = None,
) -> JointFit:
    """Alternately refit movie and user effects until every effect would change by less than ``tolerance``.

    Plain alternation converges slowly in one direction: raising all movie effects while lowering all user
    effects. Each iteration also takes the optimal step in that direction, roughly halving the iteration count.
    Raises ``ConvergenceError`` if ``max_iterations`` is set and the fit hasn't converged by then.

    The rows are shuffled once, into buckets by user. Each iteration computes the user effects on demand.
    """
    initial_model = fit_effects(train, MOVIE_AND_USER_KEYS[:1], penalty)
    layout = BucketLayout.for_rows(
        train.sparkSession, "user_id", initial_model.n_ratings
    )
    df = train[[*MOVIE_AND_USER_KEYS, "rating"]]
    bucketed_df = layout.store(layout.salted(df, like=df), "by-user")
    df = bucketed_df.withColumn("resid", col("rating") - lit(initial_model.mu))
    user_fitter = _UserEffectFitter(
        df, layout, penalty, has_hot=bucketed_df.filter(is_hot_key()).count() > 0
    )

    movie_effects = initial_model.tables["movie_id"]
    n_iterations = 1
    next_effects, max_delta = _refit_movies(
        user_fitter.rows_with_effects(movie_effects), movie_effects, penalty
    )
    while max_delta >= tolerance and n_iterations != max_iterations:
        movie_effects = next_effects
        next_effects, max_delta = _refit_movies(
            user_fitter.rows_with_effects(movie_effects), movie_effects, penalty
        )
        n_iterations += 1
    if not max_delta < tolerance:
        raise ConvergenceError(
            f"after {n_iterations} iterations, an effect would still move by {max_delta:.2g}"
        )
    log.info(
        "effects settled after %d iterations; the largest move left is %.2g",
        n_iterations,
        max_delta,
    )
    model = EffectModel(
        initial_model.mu,
        penalty,
        {"movie_id": movie_effects, "user_id": user_fitter.table(movie_effects)},
    )
    return JointFit(model, n_iterations, max_delta)


@dataclass(frozen=True)
class _UserEffectFitter:
    """Fits user effects on ``rows``, which are bucketed by ``layout``, holding the given movie effects fixed."""

    rows: DataFrame
    layout: BucketLayout
    penalty: float
    has_hot: bool

    def rows_with_effects(self, movie_effects: Lookup) -> DataFrame:
        """Return the rows joined with their user's ``n_ratings`` and ``effect``."""
        non_hot_df, hot_df = self._effects(movie_effects)
        joined_df = self.layout.extended(
            self.rows.filter(~is_hot_key()), non_hot_df, are_narrow=True
        )
        if not self.has_hot:
            return joined_df
        hot_df = broadcast(hot_df.withColumnRenamed("user_id", "_key"))
        return joined_df.unionByName(
            self.rows.filter(is_hot_key())
            .join(hot_df, expr("user_id <=> _key"))
            .drop("_key")
        )

    def table(self, movie_effects: Lookup) -> Lookup:
        """Materialize a lookup table of every user's ``n_ratings`` and ``effect``."""
        non_hot_df, hot_df = self._effects(movie_effects)
        return Lookup.store(non_hot_df.drop(SALT).union(hot_df), "user_id")

    def _effects(self, movie_effects: Lookup) -> tuple[DataFrame, DataFrame]:
        effect = F.sum(col("resid") - col("effect")) / (count("*") + self.penalty)
        agg_exprs = count("*").alias("n_ratings"), effect.alias("effect")
        non_hot_df, hot_df = (
            movie_effects.attach(self.rows.filter(condition), "effect")
            for condition in (~is_hot_key(), is_hot_key())
        )
        return non_hot_df.groupBy("user_id", SALT).agg(*agg_exprs), hot_df.groupBy(
            "user_id"
        ).agg(*agg_exprs)


def _refit_movies(
    ratings_with_user_effects: DataFrame, prev_effects: Lookup, penalty: float
) -> tuple[Lookup, float]:
    """Return the next movie effects and the largest absolute change from the refit alone, excluding the shift.

    A movie's ``stiffness`` is its contribution to the curvature of the loss when all movie effects rise
    together and the user effects are refitted.
    """
    weight = col("n_ratings") + penalty
    refitted_df = ratings_with_user_effects.groupBy("movie_id").agg(
        (F.sum(col("resid") - col("effect")) / (count("*") + penalty)).alias(
            "refitted"
        ),
        (F.sum(penalty / weight) + penalty).alias("stiffness"),
    )
    delta = col("refitted") - col("effect")
    movies_df, observation = observe_metrics(
        prev_effects.attach(refitted_df, "n_ratings", "effect"),
        largest_move=F.max(F.abs(delta)),
        shift=try_divide(
            F.sum(delta * (weight - col("stiffness"))), F.sum("stiffness")
        ),
    )
    table = Lookup.store(
        movies_df.select("movie_id", "n_ratings", "refitted"), "movie_id"
    )
    metrics = {name: value or 0.0 for name, value in observation.get.items()}
    return (
        table.with_column("effect", col("refitted") + metrics["shift"]),
        metrics["largest_move"],
    )
