"""Input table access and output path resolution for jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelfit.operators.effects import DEFAULT_PENALTY, KEYS, EffectModel, fit_effects
from reelfit.operators.features import build_catalogue_lookup, filter_finite_ratings
from reelfit.operators.lookup import Lookup
from reelfit.operators.splits import filter_warm_rows
from reelfit.sources.scratch import new_scratch_path
from reelfit.sources.tables import read_table


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the session's shared scratch directory."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, "output")


@dataclass(frozen=True)
class InputTables:
    """The input tables in ``data_dir``. Models are trained on ``ratings`` and evaluated on ``probe_ratings``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table by name, without transformations."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def ratings(self) -> DataFrame:
        """The full rating log."""
        return self.table("ratings")

    @cached_property
    def train(self) -> DataFrame:
        """The training set: log rows with a finite rating."""
        return filter_finite_ratings(self.ratings)

    @cached_property
    def withheld(self) -> DataFrame:
        """The holdout set: ``probe_ratings`` rows with a finite rating."""
        return filter_finite_ratings(self.table("probe_ratings"))

    @cached_property
    def catalogue(self) -> Lookup:
        """The movie lookup table, prepared for joining to ratings."""
        return build_catalogue_lookup(self.table("movies")).weighed_by(self.ratings)

    def catalogue_for(self, n_effects: int) -> Lookup | None:
        """Return the catalogue if the standard model with ``n_effects`` effects uses genres, otherwise None."""
        return self.catalogue if "genres" in KEYS[:n_effects] else None

    def model(self, n_effects: int, penalty: float | None = None) -> EffectModel:
        """Fit a standard model on the training set, using its default penalty unless one is given."""
        penalty = DEFAULT_PENALTY[n_effects] if penalty is None else penalty
        return fit_effects(
            self.train, KEYS[:n_effects], penalty, self.catalogue_for(n_effects)
        )

    def withheld_for(self, n_effects: int) -> DataFrame:
        """Return the holdout rows for evaluating a standard model.

        All models are evaluated on rows whose movie and user appear in the training set. Models detect cold-start
        rows from their own effect tables, but the movie-only model has no user effects, so unseen users are dropped here.
        """
        return (
            self.withheld
            if "user_id" in KEYS[:n_effects]
            else filter_warm_rows(self.withheld, self.train, ["user_id"])
        )

    def scored(self, n_effects: int, penalty: float | None = None) -> DataFrame:
        """Return the holdout rows whose movie and user are known, with a standard model's ``prediction``."""
        return self.model(n_effects, penalty).predict_warm(self.withheld_for(n_effects))
