"""Apply a fitted model to streams. The model itself is never updated.

Model tables are joined per micro-batch, so skew handling also covers users and movies that are hot in only one batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, try_divide

from reelfit.operators.effects import MOVIE_AND_USER_KEYS, EffectModel
from reelfit.operators.features import filter_finite_ratings
from reelfit.operators.recommend import Suggester
from reelfit.operators.upkeep import RATE, is_event_kind
from reelfit.operators.upserts import UpsertTable
from reelfit.sources.store import StoredTable
from reelfit.streaming.runtime import LiveTable, Sink, deduplicate_events


def score_events(events: DataFrame, model: EffectModel, sink: Sink) -> LiveTable:
    """Append each ``rate`` event with a ``prediction`` from the known effects; ``n_unseen`` counts the missing ones."""
    score_columns = {"n_unseen": model.n_unseen(), "prediction": model.fallback()}

    def score_batch(batch: DataFrame) -> DataFrame:
        scored_df = model.weighed_by(batch).attach(batch).withColumns(score_columns)
        return scored_df.select(
            "event_id", "user_id", "movie_id", "rating", *score_columns
        )

    return sink.append(
        deduplicate_events(events.filter(is_event_kind(RATE))), "scored", score_batch
    )


def monitor_error(events: DataFrame, model: EffectModel, sink: Sink) -> LiveTable:
    """Track the model's RMSE and the counts of scored and cold-start ratings per arrival date."""

    def compute_error_terms(batch: DataFrame) -> DataFrame:
        return (
            model.weighed_by(batch)
            .predict(batch)
            .selectExpr(
                "date(received_at) AS received_date",
                "bigint(prediction IS NOT NULL) AS n_scored",
                "bigint(prediction IS NULL) AS n_cold",
                "pow(rating - prediction, 2) AS squared_error",
            )
        )

    daily_errors = sink.accumulate(
        _valid_rating_events(events),
        "daily_errors",
        "received_date",
        compute_error_terms,
    )
    rmse = sqrt(try_divide("squared_error", "n_scored"))
    return daily_errors.shown_as(
        lambda df: df.withColumn("rmse", rmse).drop("squared_error")
    )


def track_user_effects(events: DataFrame, model: EffectModel, sink: Sink) -> LiveTable:
    """Upsert the effects of users with new ratings, from their new and training ratings. Movie effects stay frozen."""
    if model.keys != MOVIE_AND_USER_KEYS:
        raise ValueError(
            f"user effects can be updated only in a model of {MOVIE_AND_USER_KEYS}"
        )
    table = UpsertTable(
        StoredTable(events.sparkSession, sink.path("user_effects")),
        ["user_id"],
        ["n_events"],
    )
    residual = col("rating") - lit(model.mu) - coalesce("effect", lit(0.0))
    by_user = (
        model.tables["movie_id"]
        .attach(_valid_rating_events(events), "effect")
        .groupBy("user_id")
    )
    running_totals = by_user.agg(
        count("*").alias("n_events"), F.sum(residual).alias("event_sum")
    )

    def compute_user_effects(updates: DataFrame) -> DataFrame:
        trained_sum = (col("effect") * (col("n_ratings") + model.penalty)).alias(
            "trained_sum"
        )
        joined = (
            model.tables["user_id"]
            .attach(updates, "n_ratings", trained_sum)
            .fillna(0, ["n_ratings", "trained_sum"])
        )
        n_ratings = col("n_ratings") + col("n_events")
        effect = (col("trained_sum") + col("event_sum")) / (n_ratings + model.penalty)
        return joined.select(
            "user_id", "n_events", n_ratings.alias("n_ratings"), effect.alias("effect")
        )

    return sink.upsert(running_totals, table, compute_user_effects)


def serve_requests(requests: DataFrame, suggester: Suggester, sink: Sink) -> LiveTable:
    """Append the response to each request exactly once."""
    return sink.append(requests, "answers", suggester.answer)


def _valid_rating_events(events: DataFrame) -> DataFrame:
    return deduplicate_events(filter_finite_ratings(events.filter(is_event_kind(RATE))))
