"""Model-agnostic evaluation of recommendation tables with ``user_id``, ``place`` and ``movie_id`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
)

from reelfit.functions.ratings import MIN_LIKED_RATING, is_finite
from reelfit.operators.lookup import count_ratings
from reelfit.operators.spread import ROWS_PER_TASK, PartitionPlan


def compute_hit_rate(
    recommendations: DataFrame,
    ratings: DataFrame,
    holdout: DataFrame,
    cutoffs: Sequence[int] = (1, 5, 10),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute precision and recall at each ``cutoff``, treating liked movies in ``holdout`` as relevant.

    Movies a user already has in ``ratings`` could not have been recommended, so they are not relevant.
    Only users with at least one relevant movie and a finite rating in ``ratings`` are evaluated.
    """
    liked = holdout.filter(is_finite() & (col("rating") >= MIN_LIKED_RATING))
    interactions = ratings.select(
        "user_id", "movie_id", is_finite().alias("trained")
    ).unionByName(
        liked.select("user_id", "movie_id", lit(True).alias("liked")),
        allowMissingColumns=True,
    )
    plan = PartitionPlan.of(interactions, rows_per_task)
    ranks = recommendations.select("user_id", "movie_id", "place")
    interactions = plan.thinned(
        interactions, lambda hot_rows: hot_rows.distinct()
    ).unionByName(ranks, allowMissingColumns=True)
    # Most users have no liked holdout movie and cannot be evaluated, so drop their pairs early to save memory.
    users_with_likes = plan.thinned(
        liked.select("user_id"), lambda hot_rows: hot_rows.distinct()
    )
    users_with_likes = (
        plan.gathered(users_with_likes).distinct().withColumn("likes", lit(True))
    )
    interactions = plan.gathered(interactions).join(
        users_with_likes.hint("shuffle_hash"), "user_id", "left"
    )
    by_pair = interactions.filter("likes OR user_id IS NULL").groupBy(
        "user_id", "movie_id"
    )
    pairs = by_pair.agg(
        bool_or("trained").alias("trained"),
        (bool_or("liked") & (count("trained") == 0)).alias("liked"),
        F.min("place").alias("place"),
    )
    predicates = {"n_liked": "liked"}
    for cutoff in cutoffs:
        predicates |= {
            f"n_recommended_{cutoff}": f"place <= {cutoff}",
            f"n_hits_{cutoff}": f"liked AND place <= {cutoff}",
        }
    user_counts = pairs.groupBy("user_id").agg(
        bool_or("trained").alias("trained"),
        *(
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in predicates.items()
        ),
    )
    totals = user_counts.filter("trained AND n_liked > 0").selectExpr(
        "count(*) AS n_users",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in predicates),
    )
    stack_args = ", ".join(
        f"{cutoff}, n_recommended_{cutoff}, n_hits_{cutoff}" for cutoff in cutoffs
    )
    return totals.selectExpr(
        "*", f"stack({len(cutoffs)}, {stack_args}) AS (cutoff, n_recommended, n_hits)"
    ).select(
        "cutoff",
        "n_users",
        "n_liked",
        "n_recommended",
        "n_hits",
        try_divide("n_hits", "n_recommended").alias("hit_precision"),
        try_divide("n_hits", "n_liked").alias("hit_recall"),
    )


def compute_exposure(
    recommendations: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each catalogue movie's recommendation count, top-rank count, mean rank and rating count."""
    exposure = recommendations.groupBy("movie_id").agg(
        count("*").alias("n_users"),
        count_if(col("place") == 1).alias("n_first"),
        avg("place").alias("mean_place"),
    )
    return (
        movies.select("movie_id")
        .join(exposure, "movie_id", "left")
        .join(count_ratings(ratings, "movie_id"), "movie_id", "left")
        .fillna(0, ["n_users", "n_first", "n_ratings"])
    )
