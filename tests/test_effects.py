"""Tests for fitting, scoring and persisting additive models, with expected values derived from exact fractions."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import count

from reelfit.functions.metrics import rmse
from reelfit.ml import AdditiveEffects
from reelfit.operators.curves import Grid
from reelfit.operators.effects import (
    KEYS,
    MissingRatingError,
    fit_effects,
    fit_penalty_path,
)
from reelfit.operators.ensemble import ensemble_predictions
from reelfit.operators.features import build_catalogue_lookup
from reelfit.operators.grid_fit import GridFitter
from reelfit.operators.model_store import load_model, save_model
from reelfit.operators.tuning import select_best_penalties, sweep_penalties
from reelfit.sources.tables import RATING_SCHEMA, SCHEMAS, create_local_df

# In UTC: the last second of 1999, and the first second of January 2000, February 2000 and January 2001.
END_OF_1999 = 946684799
JANUARY_2000 = 946684800
FEBRUARY_2000 = 949363200
JANUARY_2001 = 978307200

MOVIES = [
    (10, "A", "Action|Comedy"),
    (20, "B", "Action|Comedy"),
    (30, "C", "Drama"),
    (40, "D", "Comedy"),
]
TRAIN = [
    (1, 10, 5.0, END_OF_1999),
    (1, 20, 4.0, JANUARY_2000),
    (1, 30, 3.0, FEBRUARY_2000),
    (2, 10, 4.5, JANUARY_2000),
    (2, 30, 2.0, JANUARY_2001),
    (3, 20, 3.5, FEBRUARY_2000),
    (3, 30, 1.0, END_OF_1999),
    (3, 40, 5.0, JANUARY_2001),
]
TEST = [
    (1, 40, 4.5, JANUARY_2000),
    (2, 20, 3.5, FEBRUARY_2000),
    (3, 10, 4.0, JANUARY_2001),
]


@pytest.fixture(scope="module")
def train(spark):
    return create_local_df(spark, TRAIN, RATING_SCHEMA)


@pytest.fixture(scope="module")
def held_out(spark):
    return create_local_df(spark, TEST, RATING_SCHEMA)


@pytest.fixture(scope="module")
def path(spark, train):
    return fit_penalty_path(
        train,
        KEYS,
        [0, 1, 4],
        build_catalogue_lookup(create_local_df(spark, MOVIES, SCHEMAS["movies"])),
    )


def collect_predictions(scored_df):
    return [row.prediction for row in sorted(scored_df.collect())]


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        ("movie_id", {10: 5 / 6, 20: 1 / 6, 30: -9 / 8, 40: 3 / 4}),
        ("user_id", {1: 13 / 32, 2: -5 / 72, 3: -19 / 96}),
        (
            "genres",
            {"Action|Comedy": 131 / 1440, "Comedy": 91 / 192, "Drama": -91 / 288},
        ),
        ("rating_year", {1999: -83 / 360, 2000: 73 / 800, 2001: 31 / 192}),
        ("rating_month", {1: -191 / 24000, 2: 39 / 400, 12: -83 / 1080}),
    ],
)
def test_effects_at_penalty_one(path, key, expected):
    assert dict(path.at(1).effects(key).drop("n_ratings").collect()) == pytest.approx(
        expected, abs=1e-12
    )


def test_rmse_after_each_effect(path, train, held_out):
    n_test, errors = (
        GridFitter(train, held_out, KEYS, path.catalogue)
        .fit([0, 1])
        .errors(range(1, 6))
    )
    assert n_test == 3
    unregularized, regularized = (
        [errors[n_effects, penalty] for n_effects in range(1, 6)] for penalty in (0, 1)
    )
    assert unregularized[:2] == pytest.approx([0.540062, 0.612845], abs=1e-6)
    assert regularized == pytest.approx(
        [0.259094, 0.131914, 0.401593, 0.499672, 0.514938], abs=1e-6
    )


def test_predictions_are_not_clipped(train, held_out):
    assert collect_predictions(
        fit_effects(train, KEYS[:2], 0).predict(held_out)
    ) == pytest.approx([5.5, 3.625, 13 / 3])


def test_movie_effects_shrink_as_penalty_increases(path):
    for (effects,) in path.tables["movie_id"].frame.select("effects").collect():
        assert abs(effects[0]) > abs(effects[1]) > abs(effects[2])


def test_key_order_affects_predictions(train, held_out):
    user_first_predictions = collect_predictions(
        fit_effects(train, ["user_id", "movie_id"], 0).predict(held_out)
    )
    assert user_first_predictions == pytest.approx([35 / 6, 41 / 12, 103 / 24])


def test_explicit_mu_overrides_training_mean(train):
    model = fit_effects(train, ["movie_id"], 1, mu=3.0)
    assert model.mu == 3.0
    assert model.effects("movie_id").filter("movie_id = 40").first().effect == 1.0


def test_ensemble_averages_member_predictions(train, held_out):
    scored_df = ensemble_predictions(
        train, held_out, movie_penalty=1, movie_user_penalty=1
    )
    assert collect_predictions(scored_df) == pytest.approx(
        [4.8515625, 3.659722, 4.388021], abs=1e-6
    )


def test_sweep_on_tiny_dataset_matches_separate_fits(train, held_out):
    curve_df = sweep_penalties(train, held_out, {2: Grid(highest=4, n_steps=8)}).filter(
        "penalty IN (0, 0.5, 1, 2, 4)"
    )
    errors = [row.rmse for row in sorted(curve_df.collect())]
    assert errors == pytest.approx(
        [0.612845, 0.302952, 0.131914, 0.106500, 0.290801], abs=1e-6
    )
    assert select_best_penalties(curve_df.collect())[2][0] == 2


def test_unseen_year_yields_null_rmse_instead_of_understating_it(spark, train, path):
    test_df = create_local_df(spark, [*TEST, (1, 10, 4.0, 0)], RATING_SCHEMA)
    scored_df = path.at(1).predict_warm(test_df)
    assert tuple(scored_df.agg(count("*"), count("prediction"), rmse()).first()) == (
        4,
        3,
        None,
    )
    for penalties in ([1], [1, 2]):
        _, errors = (
            GridFitter(train, test_df, KEYS, path.catalogue)
            .fit(penalties)
            .errors([3, 4, 5])
        )
        assert [errors[n_effects, 1] is None for n_effects in (3, 4, 5)] == [
            False,
            True,
            True,
        ]


@pytest.mark.parametrize("rating", [None, math.nan, math.inf])
def test_fit_rejects_missing_rating(spark, rating):
    with pytest.raises(MissingRatingError, match="1 training rows"):
        fit_effects(
            create_local_df(spark, [*TRAIN, (1, 10, rating, 0)], RATING_SCHEMA),
            KEYS[:2],
            1,
        )


@pytest.mark.parametrize(
    ("keys", "penalty"),
    [
        ([], 1),
        (["user_id", "user_id"], 1),
        (["user_id"], -1),
        (["user_id"], math.nan),
        (["genres"], 1),
    ],
)
def test_fit_rejects_invalid_parameters(train, keys, penalty):
    with pytest.raises(ValueError):
        fit_effects(train, keys, penalty)


def test_save_load_round_trip_preserves_predictions(spark, train, held_out, tmp_path):
    catalogue = build_catalogue_lookup(
        create_local_df(
            spark,
            [(10, "A", ""), (20, "B", None), (30, "C", "null")],
            SCHEMAS["movies"],
        )
    )
    model = fit_effects(train, ["genres", "user_id", "rating_month"], 1, catalogue)
    save_model(model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path), catalogue)
    assert (loaded.mu, loaded.penalty, loaded.keys, loaded.n_ratings) == (
        3.5,
        1,
        model.keys,
        8,
    )
    assert dict(loaded.effects("genres").drop("effect").collect()) == {
        "": 2,
        None: 3,
        "null": 3,
    }
    assert collect_predictions(loaded.predict(held_out)) == collect_predictions(
        model.predict(held_out)
    )


def test_estimator_works_in_mllib_pipeline(train, held_out, tmp_path):
    estimator = AdditiveEffects(labelCol="stars")
    fitted = Pipeline(stages=[estimator]).fit(
        train.withColumnRenamed("rating", "stars"), {estimator.penalty: 1.0}
    )
    error = RegressionEvaluator(labelCol="rating").evaluate(fitted.transform(held_out))
    assert error == pytest.approx(0.131914, abs=1e-6)

    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert collect_predictions(loaded.transform(held_out)) == collect_predictions(
        fitted.transform(held_out)
    )
