"""Jobs for model evaluation and error analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from reelfit.functions.metrics import round_score
from reelfit.operators import diagnostics
from reelfit.operators.bootstrap import bootstrap_comparison
from reelfit.operators.effects import DEFAULT_PENALTY
from reelfit.operators.features import explode_genres, with_key_columns
from reelfit.operators.folds import backtest
from reelfit.operators.sketches import approx_percentiles
from reelfit.plans.inputs import InputTables


def probe_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie and user model's RMSE on the holdout set, and count the rows it can't score."""
    inputs = InputTables(spark, data_dir)
    return diagnostics.errors_by_coverage(
        inputs.model(n_effects=2).predict(inputs.withheld)
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the movie and user model on each year of the log, training on all earlier years."""
    return backtest(InputTables(spark, data_dir).train, DEFAULT_PENALTY[2])


def stagewise_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout RMSE as each effect is added. A gap between their gains indicates overfitting."""
    inputs = InputTables(spark, data_dir)
    return diagnostics.errors_by_stage(
        inputs.model(n_effects=5), inputs.train, inputs.withheld
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with and without regularization, bucketed by training rating count per movie or user."""
    inputs = InputTables(spark, data_dir)
    return diagnostics.errors_by_support(
        inputs.train, inputs.withheld, DEFAULT_PENALTY[2]
    )


def error_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie and user model's mean error and RMSE by genre and year."""
    inputs = InputTables(spark, data_dir)
    scored = with_key_columns(inputs.scored(n_effects=2), ["rating_year"])
    return diagnostics.errors_by_group(
        explode_genres(scored, inputs.catalogue), "genre", "rating_year"
    )


def error_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the recommendation model's calibration: error per half-star prediction bucket, including out-of-range ones."""
    scored = InputTables(spark, data_dir).scored(n_effects=3)
    prediction_bucket = floor(round_score("prediction") * 2) / 2
    return diagnostics.errors_by_group(
        scored.withColumn("predicted_from", prediction_bucket), "predicted_from"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the movie and user model's p50, p90 and p99 absolute errors per year."""
    scored = with_key_columns(
        InputTables(spark, data_dir).scored(n_effects=2), ["rating_year"]
    )
    errors = scored.withColumn("abs_error", F.abs(col("rating") - col("prediction")))
    return approx_percentiles(
        errors, "rating_year", "abs_error", (50, 90, 99), count_name="n_test"
    )


def bootstrap_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the four- and five-effect models' RMSE and the gain from the month effect."""
    inputs = InputTables(spark, data_dir)
    model = inputs.model(n_effects=5)
    predictions = {"four": model.prediction(4), "five": model.prediction(5)}
    scored = (
        model.attach(inputs.withheld).withColumns(predictions).dropna(subset="five")
    )
    return bootstrap_comparison(scored, list(predictions))
