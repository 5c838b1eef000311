"""The additive model as an MLlib estimator, for use with MLlib pipelines, evaluators and tuners."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelfit.operators.effects import MOVIE_AND_USER_KEYS, EffectModel, fit_effects
from reelfit.operators.model_store import load_model, save_model


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.instance.effects, f"{path}/effects")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> "AdditiveEffectsModel":
        model = super().load(path)
        model.effects = load_model(self.sparkSession, f"{path}/effects")
        return model


class AdditiveEffectsModel(Model, HasPredictionCol, MLReadable, MLWritable):
    """Adds a prediction column, which is null for rows with a key value not seen during training."""

    def __init__(
        self, effects: EffectModel | None = None, predictionCol: str = "prediction"
    ):
        super().__init__()
        self.effects = effects
        self._set(predictionCol=predictionCol)

    def write(self) -> _ModelWriter:
        """Return a writer that saves the effect tables alongside the MLlib metadata."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        """Return a reader for models saved with ``write``."""
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = self.effects.prediction().alias(self.getPredictionCol())
        return self.effects.attach(dataset).select(*dataset.columns, prediction)


class AdditiveEffects(
    Estimator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits a global mean and then one regularized effect per key, in order; see ``operators.effects``."""

    keys = Param(
        Params._dummy(),
        "keys",
        "the columns that get an effect, in order",
        TypeConverters.toListString,
    )
    penalty = Param(
        Params._dummy(),
        "penalty",
        "what is added to each value's row count",
        TypeConverters.toFloat,
    )
    mu = Param(
        Params._dummy(),
        "mu",
        "a mean to use in place of the training mean",
        TypeConverters.toFloat,
    )

    def __init__(
        self,
        *,
        keys: Sequence[str] = MOVIE_AND_USER_KEYS,
        penalty: float = 0.0,
        mu: float | None = None,
        labelCol: str = "rating",
        predictionCol: str = "prediction",
    ):
        super().__init__()
        self._set(
            keys=list(keys),
            penalty=penalty,
            labelCol=labelCol,
            predictionCol=predictionCol,
        )
        if mu is not None:
            self._set(mu=mu)

    def _fit(self, dataset: DataFrame) -> AdditiveEffectsModel:
        train_df = dataset.withColumn("rating", col(self.getLabelCol()).cast("double"))
        mu = self.getOrDefault(self.mu) if self.isSet(self.mu) else None
        effects = fit_effects(
            train_df,
            self.getOrDefault(self.keys),
            self.getOrDefault(self.penalty),
            mu=mu,
        )
        return AdditiveEffectsModel(effects, self.getPredictionCol())
