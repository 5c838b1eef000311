"""Jobs that fit and report effects on the full rating log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelfit.functions.ratings import is_finite
from reelfit.operators.diagnostics import rank_top_and_bottom_movies
from reelfit.operators.effects import DEFAULT_PENALTY
from reelfit.operators.joint import fit_jointly
from reelfit.operators.loading import quarantine_rejects
from reelfit.operators.model_store import save_model
from reelfit.operators.profile import ENTITY_KEYS
from reelfit.plans.inputs import InputTables, resolve_output_folder


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's count, residual sum and unregularized effect. The first two give its effect at any penalty."""
    movies = (
        InputTables(spark, data_dir).model(n_effects=1, penalty=0).tables["movie_id"]
    )
    return movies.frame.select("movie_id", "n_ratings", "resid_sum", "effect")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unregularized effect: the mean deviation of their ratings from the movie averages."""
    return InputTables(spark, data_dir).model(n_effects=2, penalty=0).effects("user_id")


def regularized_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float | None = None,
) -> DataFrame:
    """Fit and save the five-effect model, and quarantine the rows without a finite rating."""
    inputs = InputTables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    quarantine_rejects(inputs.ratings.filter(~is_finite()), output_path)
    return save_model(
        inputs.model(n_effects=5, penalty=penalty), f"{output_path}/model"
    )


def converged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternately refit movie and user effects until convergence, and log how long it took."""
    model = fit_jointly(InputTables(spark, data_dir).train, DEFAULT_PENALTY[2]).model
    movies, users = (
        model.effects(key).select(
            lit(entity).alias("entity"),
            col(key).alias("entity_id"),
            "n_ratings",
            "effect",
        )
        for entity, key in ENTITY_KEYS.items()
    )
    return movies.unionByName(users)


def extreme_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top and bottom ten movies with and without regularization, to reveal scores based on few ratings."""
    inputs = InputTables(spark, data_dir)
    return rank_top_and_bottom_movies(
        inputs.train, inputs.catalogue, DEFAULT_PENALTY[1]
    )
