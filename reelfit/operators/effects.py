"""Additive rating models: a global mean plus one effect for each key in an ordered list.

Effects are fitted sequentially, once each. The effect of a key value is the mean residual of its
rows after subtracting the global mean and earlier effects, shrunk toward zero by a penalty::

    effect = sum(rating - mu - earlier effects) / (rows + penalty)

The result therefore depends on key order; see ``operators.joint`` for an order-independent fit.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from reelfit.functions.ratings import is_finite
from reelfit.functions.vectors import double, array_of_exprs
from reelfit.operators.features import with_key_columns
from reelfit.operators.lookup import Lookup
from reelfit.sources.scratch import checkpoint, observe_metrics

# Fitting order for the standard models. A three-effect model uses the first three keys.
KEYS = ("movie_id", "user_id", "genres", "rating_year", "rating_month")
MOVIE_AND_USER_KEYS = KEYS[:2]

# Default penalty for each standard model, keyed by number of effects, for jobs that don't tune one.
DEFAULT_PENALTY = {1: 1.7, 2: 4.7, 3: 4.7, 4: 4.75, 5: 4.75}

# Keys whose combined cardinality is bounded by the catalogue and the calendar, regardless of rating volume.
COARSE_KEYS = frozenset(KEYS[2:])


class MissingRatingError(ValueError):
    """Raised when the training data contains a null, NaN or infinite rating."""


def effect_column_name(key: str) -> str:
    """Return the name of the column that holds a key's effect after joining."""
    return f"{key}_effect"


def is_warm(keys: Sequence[str] = MOVIE_AND_USER_KEYS) -> Column:
    """Return a predicate for rows with non-null movie and user effects, checking only those in ``keys``."""
    return F.expr(
        " AND ".join(
            f"{effect_column_name(key)} IS NOT NULL"
            for key in keys
            if key in MOVIE_AND_USER_KEYS
        )
        or "true"
    )


@dataclass(frozen=True)
class EffectModel:
    """A fitted model. ``tables`` maps each key, in fitting order, to its values' ``n_ratings`` and ``effect``.

    Predictions are neither clipped nor rounded. ``mu`` is None if there were no training rows.
    """

    mu: float | None
    penalty: float
    tables: Mapping[str, Lookup]
    catalogue: Lookup | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        """The keys, in fitting order."""
        return tuple(self.tables)

    @property
    def n_ratings(self) -> int:
        """The number of training rows."""
        return self.tables[self.keys[0]].size.n_ratings

    def effects(self, key: str) -> DataFrame:
        """Return the effect table for ``key``."""
        return self.tables[key].frame.select(key, "n_ratings", "effect")

    def in_month(self, year: int | None, month: int | None) -> Self:
        """Return a model for the given year and month, with any matching calendar effects added to the mean."""
        mu, tables = self.mu, dict(self.tables)
        for key, value in (("rating_year", year), ("rating_month", month)):
            if key in tables and (
                row := tables.pop(key).frame.filter(col(key) == value).first()
            ):
                mu += row.effect
        return replace(self, mu=mu, tables=tables)

    def weighed_by(self, df: DataFrame) -> Self:
        """Return a copy that handles join skew using the hot keys in ``df`` rather than in the training data."""
        catalogue = self.catalogue and self.catalogue.weighed_by(df)
        tables = {
            key: table.weighed_by(with_key_columns(df, [key], catalogue))
            for key, table in self.tables.items()
        }
        return replace(self, tables=tables, catalogue=catalogue)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add one effect column per key, null for values unseen in training."""
        return _attach_effects(df, self.tables, "effect", self.catalogue)

    def prediction(self, n_effects: int | None = None) -> Column:
        """Sum the mean and the first ``n_effects`` attached effects (default: all). Null if any is missing."""
        return F.expr(
            " + ".join(
                [
                    double(self.mu),
                    *(f"`{effect_column_name(key)}`" for key in self.keys[:n_effects]),
                ]
            )
        )

    def fallback(self) -> Column:
        """Sum the mean and the attached effects, treating missing effects as zero."""
        return F.expr(
            " + ".join(
                [
                    double(self.mu),
                    *(f"coalesce(`{effect_column_name(key)}`, 0)" for key in self.keys),
                ]
            )
        )

    def n_unseen(self) -> Column:
        """Count how many of each row's attached effects are null."""
        return F.expr(
            " + ".join(f"int(`{effect_column_name(key)}` IS NULL)" for key in self.keys)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to every row; it is null if any of the row's key values was unseen in training."""
        return self.attach(df).select(
            *df.columns, self.prediction().alias("prediction")
        )

    def predict_warm(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, but drop cold-start rows that lack a movie or user effect."""
        return (
            self.attach(df)
            .filter(is_warm(self.keys))
            .select(*df.columns, self.prediction().alias("prediction"))
        )


@dataclass(frozen=True)
class PenaltyPath:
    """A regularization path over the same keys. Each table's ``effects`` array has one element per penalty.

    Earlier effects don't depend on later keys, so this also contains the model for every prefix of the keys.
    """

    mu: float | None
    penalties: tuple[float, ...]
    tables: Mapping[str, Lookup]
    catalogue: Lookup | None = None

    def attach(self, df: DataFrame) -> DataFrame:
        """Add one array of effects per key, null for values unseen in training."""
        return _attach_effects(df, self.tables, "effects", self.catalogue)

    def prediction_sql(self, penalty: float, n_effects: int | None = None) -> str:
        """Build SQL for the prediction at ``penalty`` from the first ``n_effects`` attached effects (default: all)."""
        index = self.penalties.index(penalty)
        effects = (
            f"`{effect_column_name(key)}`[{index}]"
            for key in list(self.tables)[:n_effects]
        )
        return f"({' + '.join([double(self.mu), *effects])})"

    def at(self, penalty: float) -> EffectModel:
        """Return the model for one of the fitted penalties."""
        effect = col("effects")[self.penalties.index(penalty)]
        tables = {
            key: table.with_column("effect", effect, n_numbers=0)
            for key, table in self.tables.items()
        }
        return EffectModel(self.mu, penalty, tables, self.catalogue)


def fit_effects(
    train: DataFrame,
    keys: Sequence[str],
    penalty: float,
    catalogue: Lookup | None = None,
    mu: float | None = None,
) -> EffectModel:
    """Fit one effect per key, in order. A penalty of 0 gives unregularized mean residuals.

    Each key must be a column of ``train`` or ``catalogue``, or ``rating_year`` or ``rating_month``.
    Null is treated as a regular key value. If given, ``mu`` overrides the mean training rating.
    """
    return fit_penalty_path(train, keys, [penalty], catalogue, mu).at(penalty)


def fit_penalty_path(
    train: DataFrame,
    keys: Sequence[str],
    penalties: Sequence[float],
    catalogue: Lookup | None = None,
    mu: float | None = None,
) -> PenaltyPath:
    """Fit effects for a few penalties in shared passes over ``train``. Use ``operators.grid_fit`` for large grids.

    Each key takes one pass until only coarse keys remain; those share a final pass that pre-aggregates
    by all of them, so the five standard effects take three passes. Map-side partial aggregation
    before the shuffle means that hot keys cause no skew.
    """
    validate_keys(keys)
    validate_penalties(penalties)
    n_penalties = len(penalties)
    mu, first_sums = aggregate_first_key(
        with_key_columns(train, keys[:1], catalogue), keys[0], mu
    )
    first_effects = {
        keys[0]: first_sums.with_column(
            "effects",
            _shrink_effects(["resid_sum"] * n_penalties, penalties),
            n_penalties,
        )
    }
    remaining_effects = fit_residuals(
        train,
        [f"rating - {double(mu)}"] * n_penalties,
        keys[1:],
        penalties,
        catalogue,
        first_effects,
    )
    return PenaltyPath(
        mu, tuple(penalties), first_effects | remaining_effects, catalogue
    )


def fit_residuals(
    train: DataFrame,
    targets: list[str],
    keys: Sequence[str],
    penalties: Sequence[float],
    catalogue: Lookup | None = None,
    fitted_effects: Mapping[str, Lookup] | None = None,
) -> dict[str, Lookup]:
    """Fit an ``effects`` table per key to one SQL target per penalty, after subtracting ``fitted_effects``."""
    residuals = _Residuals(train, "1", targets, catalogue, dict(fitted_effects or {}))
    tables = {}
    for stage, key in enumerate(keys):
        remaining_keys = keys[stage:]
        if (
            residuals.rows is train
            and len(remaining_keys) > 1
            and COARSE_KEYS.issuperset(remaining_keys)
        ):
            residuals = residuals.rolled_up(remaining_keys)
        effects = _shrink_effects(
            [f"resid_sums[{index}]" for index in range(len(penalties))], penalties
        )
        effects_df = residuals.summed_by([key]).select(
            key, "n_ratings", effects.alias("effects")
        )
        tables[key] = residuals.to_subtract[key] = Lookup.store(effects_df, key)
    return tables


def validate_keys(keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``keys`` is empty or contains duplicates."""
    if not keys or len(set(keys)) < len(keys):
        raise ValueError(f"a model needs one or more distinct keys, not {keys!r}")


def validate_penalties(penalties: Sequence[float]) -> None:
    """Raise ``ValueError`` if ``penalties`` is empty or contains a negative or non-finite value."""
    if not penalties or not all(0 <= penalty < math.inf for penalty in penalties):
        raise ValueError(
            f"penalties must be finite and not negative, unlike {penalties!r}"
        )


@dataclass
class _Residuals:
    """Rows that each represent ``count`` ratings, with one residual sum per penalty. Both are SQL expressions."""

    rows: DataFrame
    count: str
    sums: list[str]
    catalogue: Lookup | None
    to_subtract: dict[str, Lookup] = field(default_factory=dict)

    def summed_by(self, keys: Sequence[str]) -> DataFrame:
        df = _attach_effects(self.rows, self.to_subtract, "effects", self.catalogue)
        residual_exprs = [
            " - ".join(
                [
                    total,
                    *(
                        f"{self.count} * `{effect_column_name(key)}`[{index}]"
                        for key in self.to_subtract
                    ),
                ]
            )
            for index, total in enumerate(self.sums)
        ]
        grouped = with_key_columns(df, keys, self.catalogue).groupBy(*keys)
        return grouped.agg(
            F.expr(f"sum({self.count})").alias("n_ratings"),
            array_of_exprs(f"sum({expr})" for expr in residual_exprs).alias(
                "resid_sums"
            ),
        )

    def rolled_up(self, keys: Sequence[str]) -> "_Residuals":
        sums = [f"resid_sums[{index}]" for index in range(len(self.sums))]
        return _Residuals(checkpoint(self.summed_by(keys)), "n_ratings", sums, None)


def aggregate_first_key(
    train: DataFrame, key: str, mu: float | None
) -> tuple[float | None, Lookup]:
    """Compute the global mean and the first key's ``resid_sum``, and check for missing ratings, in a single pass."""
    totals_df = train.groupBy(key).agg(
        F.count("*").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        count_if(~is_finite()).alias("n_missing"),
    )
    totals_df, observation = observe_metrics(
        totals_df, rating_sum=F.sum("rating_sum"), n_missing=F.sum("n_missing")
    )
    table = Lookup.store(totals_df.drop("n_missing"), key)
    metrics = observation.get
    if metrics["n_missing"]:
        raise MissingRatingError(
            f"{metrics['n_missing']} training rows have no finite rating"
        )
    if mu is None and table.size.n_ratings:
        mu = metrics["rating_sum"] / table.size.n_ratings
    return mu, table.with_column(
        "resid_sum", F.expr(f"rating_sum - n_ratings * {double(mu)}")
    )


def _shrink_effects(sums: Sequence[str], penalties: Sequence[float]) -> Column:
    return array_of_exprs(
        f"{total} / (n_ratings + {double(penalty)})"
        for total, penalty in zip(sums, penalties, strict=True)
    )


def _attach_effects(
    df: DataFrame, tables: Mapping[str, Lookup], column: str, catalogue: Lookup | None
) -> DataFrame:
    """Join the effect tables largest first, so that any shuffle happens while the rows are still narrow."""
    for key in sorted(tables, key=lambda key: -tables[key].size.n_bytes):
        df = tables[key].attach(
            with_key_columns(df, [key], catalogue),
            col(column).alias(effect_column_name(key)),
        )
    return df
