"""Jobs that fit a model on the rating log and predict held-out ratings.

The ``predict_`` jobs score the held-out rows whose movie and user were seen in training. They write
the predictions, log the RMSE and record it in the table's metadata (``notes``). Jobs that
accept a ``penalty`` fall back to the model's default if none is given.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reelfit.functions.metrics import rmse
from reelfit.operators.cold_start import predict_unrated
from reelfit.operators.ensemble import ensemble_predictions
from reelfit.operators.factors import fit_factors
from reelfit.operators.features import build_catalogue_lookup
from reelfit.operators.liking import fit_like_probability_model, is_liked
from reelfit.operators.model_store import load_model, save_model
from reelfit.plans.inputs import InputTables, resolve_output_folder
from reelfit.sources.scratch import observe_metrics
from reelfit.sources.store import StoredTable

log = logging.getLogger(__name__)


def predict_movie(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from the mean and an unregularised movie effect."""
    return _write_predictions(
        InputTables(spark, data_dir).scored(n_effects=1, penalty=0), output_dir
    )


def predict_movie_user(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from the mean and unregularised movie and user effects."""
    return _write_predictions(
        InputTables(spark, data_dir).scored(n_effects=2, penalty=0), output_dir
    )


def predict_reg_movie(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float | None = None,
) -> DataFrame:
    """Predict from the mean and a regularised movie effect."""
    return _write_predictions(
        InputTables(spark, data_dir).scored(n_effects=1, penalty=penalty), output_dir
    )


def predict_reg_movie_user(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float | None = None,
) -> DataFrame:
    """Predict from the mean and regularised movie and user effects."""
    return _write_predictions(
        InputTables(spark, data_dir).scored(n_effects=2, penalty=penalty), output_dir
    )


def predict_reg_genres(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float | None = None,
) -> DataFrame:
    """Predict from the mean and regularised movie, user and genres effects."""
    return _write_predictions(
        InputTables(spark, data_dir).scored(n_effects=3, penalty=penalty), output_dir
    )


def predict_reg_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float | None = None,
) -> DataFrame:
    """Predict from the mean and regularised movie, user, genres and year effects."""
    return _write_predictions(
        InputTables(spark, data_dir).scored(n_effects=4, penalty=penalty), output_dir
    )


def predict_reg_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float | None = None,
) -> DataFrame:
    """Predict from the mean and regularised movie, user, genres, year and month effects."""
    return _write_predictions(
        InputTables(spark, data_dir).scored(n_effects=5, penalty=penalty), output_dir
    )


def predict_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average the predictions of the two unregularised models and the first two regularised models."""
    inputs = InputTables(spark, data_dir)
    return _write_predictions(
        ensemble_predictions(inputs.train, inputs.withheld), output_dir
    )


def score_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every held-out row with a saved model, without requiring the rating log.

    ``prediction`` is null for rows with unseen keys; ``fallback`` uses whichever effects are available.
    If ``model_dir`` is omitted, the five-effect model is fitted and saved first.
    """
    inputs = InputTables(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    if model_dir is None:
        model_dir = f"{output_folder}/model"
        save_model(inputs.model(n_effects=5, penalty=penalty), model_dir)

    model = load_model(spark, model_dir, build_catalogue_lookup(inputs.table("movies")))
    score_columns = {
        "n_unseen": model.n_unseen(),
        "prediction": model.prediction(),
        "fallback": model.fallback(),
    }
    scored_df = model.attach(inputs.table("probe_ratings")).withColumns(score_columns)
    return StoredTable(spark, f"{output_folder}/scored").publish(
        scored_df.select("user_id", "movie_id", "ts", *score_columns)
    )


def factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from latent user and movie factors, including the movie and user model's prediction as ``baseline``."""
    inputs = InputTables(spark, data_dir)
    baseline_model = inputs.model(n_effects=2)
    test_df = baseline_model.predict_warm(inputs.withheld).withColumnRenamed(
        "prediction", "baseline"
    )
    return fit_factors(inputs.train, baseline_model).predict(test_df)


def liked_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out rating is at least 4, alongside the actual ``liked`` label."""
    inputs = InputTables(spark, data_dir)
    return fit_like_probability_model(inputs.train).predict_warm(
        inputs.withheld.withColumn("liked", is_liked())
    )


def cold_movie_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for cold-start movies (in the catalogue but never rated) from their genres."""
    inputs = InputTables(spark, data_dir)
    return predict_unrated(inputs.model(n_effects=1), inputs.table("movies"))


def _write_predictions(scored_df: DataFrame, output_dir: str | None) -> DataFrame:
    spark = scored_df.sparkSession
    scored_df, metrics = observe_metrics(scored_df, n_rows=count("*"), rmse=rmse())
    version = (
        StoredTable(spark, f"{resolve_output_folder(spark, output_dir)}/predictions")
        .draft(scored_df)
        .commit(**metrics.get)
    )
    log.info(
        "root mean squared error %(rmse)s over %(n_rows)d withheld rows", version.notes
    )
    return version.read()
