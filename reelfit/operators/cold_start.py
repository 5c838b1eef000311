"""Cold-start rating predictions for unrated movies, based on the genres of rated movies."""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    avg,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
)

from reelfit.functions.genres import split_genres
from reelfit.operators.effects import EffectModel
from reelfit.sources.scratch import checkpoint, observe_metrics

# Constant feature added to every movie; it cannot collide with a genre. Its coefficient is the intercept.
_INTERCEPT_KEY = ""

_NO_LIMIT = 2**31 - 1


def predict_unrated(
    model: EffectModel, movies: DataFrame, ridge: float = 1.0
) -> DataFrame:
    """Return a ``prediction`` for each of ``movies`` that has no effect in ``model``.

    Fits a ridge regression of the rated movies' effects on their genres, with L2 strength ``ridge``.
    The penalty is applied by adding one pseudo-observation per genre that shrinks its coefficient
    toward zero. Unlike MLlib's built-in regularization, this doesn't depend on the scale of the effects.
    """
    features_df = movies.select(
        "movie_id", array_append(split_genres(), _INTERCEPT_KEY).alias("names")
    )
    features_df, observation = observe_metrics(
        model.tables["movie_id"].attach(features_df, "effect"), mean=avg("effect")
    )
    features_df = checkpoint(features_df)
    rated_df = features_df.filter(isnotnull("effect"))
    unrated_df = features_df.filter(isnull("effect"))
    mean_effect = observation.get["mean"]
    if mean_effect is None:
        return unrated_df.select(
            "movie_id", lit(None).cast("double").alias("prediction")
        )

    train_df = rated_df.select(
        "names", (col("effect") - mean_effect).alias("label"), lit(1.0).alias("weight")
    )
    genres_df = rated_df.select(
        explode(array_remove("names", _INTERCEPT_KEY)).alias("name")
    ).distinct()
    penalty_df = genres_df.select(array("name"), lit(0.0), lit(float(ridge)))
    vectorizer = CountVectorizer(
        inputCol="names", outputCol="features", vocabSize=_NO_LIMIT
    ).fit(rated_df)
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, tol=1e-12, maxIter=1000
    )
    regression_model = regression.fit(vectorizer.transform(train_df.union(penalty_df)))
    predictions_df = regression_model.transform(vectorizer.transform(unrated_df))
    return predictions_df.select(
        "movie_id", (col("prediction") + (model.mu + mean_effect)).alias("prediction")
    )
