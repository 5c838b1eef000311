"""Estimate the probability that a user likes a movie by logistic regression on the movie and user effects."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest, least, lit, struct

from reelfit.functions.ratings import MIN_LIKED_RATING
from reelfit.operators.effects import (
    DEFAULT_PENALTY,
    MOVIE_AND_USER_KEYS,
    EffectModel,
    effect_column_name,
    fit_effects,
    is_warm,
)
from reelfit.sources.scratch import materialize
from reelfit.sources.tables import create_local_df

# Probabilities are clipped so that they are never exactly 0 or 1.
MIN_PROBABILITY = 1e-6


def is_liked() -> Column:
    """Whether a row's finite rating is high enough to recommend the movie."""
    return col("rating") >= MIN_LIKED_RATING


@dataclass(frozen=True)
class LikeProbabilityModel:
    """A logistic model whose log odds of a like are ``intercept`` plus the weighted movie and user effects."""

    effects: EffectModel
    intercept: float
    weights: tuple[float, ...]

    def predict_warm(self, df: DataFrame) -> DataFrame:
        """Return the rows whose movie and user were seen in training, with a ``probability`` column added."""
        terms = (
            weight * col(effect_column_name(key))
            for key, weight in zip(MOVIE_AND_USER_KEYS, self.weights, strict=True)
        )
        unclipped = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        probability = least(
            greatest(unclipped, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
        )
        return (
            self.effects.attach(df)
            .filter(is_warm())
            .select(*df.columns, probability.alias("probability"))
        )


def fit_like_probability_model(
    train: DataFrame, penalty: float = DEFAULT_PENALTY[2]
) -> LikeProbabilityModel:
    """Fit the like-probability model. All ratings in ``train`` must be finite.

    The features are leave-one-out effects that exclude each row's own rating. Otherwise, target leakage would
    make the regression overweight the effects of rarely rated movies. The regression is trained on all rows.
    """
    if penalty <= 0:
        raise ValueError(
            "leaving a row out of its own effects needs a positive penalty"
        )
    effect_model = fit_effects(train, MOVIE_AND_USER_KEYS, penalty)
    df = train
    for key in reversed(MOVIE_AND_USER_KEYS):
        df = effect_model.tables[key].attach(
            df, struct("effect", "n_ratings").alias(effect_column_name(key))
        )

    resid = col("rating") - lit(effect_model.mu)
    features = []
    for key in MOVIE_AND_USER_KEYS:
        effect = col(f"{effect_column_name(key)}.effect")
        weight = col(f"{effect_column_name(key)}.n_ratings") + penalty
        features.append(((effect * weight - resid) / (weight - 1)).alias(key))
        resid -= effect
    labeled_df = df.select(*features, is_liked().cast("double").alias("label"))

    # One pseudo-observation per class keeps the fit finite if the training data has only one class or is empty.
    prior_df = create_local_df(
        train.sparkSession,
        [(0.0, 0.0, 0.0), (0.0, 0.0, 1.0)],
        labeled_df.schema.simpleString(),
    )
    examples_df = materialize(labeled_df.union(prior_df), "examples")
    examples_df = examples_df.withColumn(
        "features", array_to_vector(array(*MOVIE_AND_USER_KEYS))
    )
    lr_model = LogisticRegression(regParam=1e-6, tol=1e-5).fit(examples_df)
    return LikeProbabilityModel(
        effect_model,
        lr_model.intercept,
        tuple(lr_model.coefficients.toArray().tolist()),
    )
