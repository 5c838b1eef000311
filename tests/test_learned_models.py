"""Check models without a closed-form solution against their defining equations or their holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from reelfit.operators.joint import ConvergenceError, fit_jointly
from reelfit.plans import describe, evaluate, fit, ingest, predict, split, suggest
from reelfit.plans.inputs import InputTables
from tests import brute_force
from tests.compare import assert_same_rows
from tests.samples import make_edge_case_tables, write_tables


@pytest.mark.parametrize("data_dir", ["small_dir", "awkward_dir"], indirect=True)
@pytest.mark.concurrent
def test_converged_effects_are_a_fixed_point(spark, data_dir):
    train, _ = brute_force.load_train_test(data_dir)
    fitted = (
        fit.converged_effects(spark, data_dir)
        .toPandas()
        .set_index(["entity", "entity_id"])
        .sort_index()
    )
    for entity, other in [("movie", "user"), ("user", "movie")]:
        residuals = (
            train.rating
            - train.rating.mean()
            - train[f"{other}_id"].map(fitted.effect[other])
        )
        groups = residuals.groupby(train[f"{entity}_id"])
        assert fitted.n_ratings[entity].to_dict() == groups.size().to_dict()
        np.testing.assert_allclose(
            fitted.effect[entity],
            groups.sum() / (groups.size() + 4.7),
            rtol=0,
            atol=1e-3,
        )


def test_joint_fit_raises_when_not_converged(spark, awkward_dir):
    with pytest.raises(ConvergenceError):
        fit_jointly(InputTables(spark, awkward_dir).train, 4.7, max_iterations=1)


@pytest.mark.concurrent
def test_bootstrap_intervals_match_row_resampling(spark, medium_dir):
    genres = brute_force.read(medium_dir, "movies").set_index("movie_id").genres
    splits = brute_force.load_train_test(medium_dir)
    train, test = (
        df.assign(genres=df.movie_id.map(genres).fillna("|none|")) for df in splits
    )
    keys = ["movie_id", "user_id", "genres", "rating_year", "rating_month"]
    sq_errors = np.column_stack(
        [
            (test.rating - brute_force.predict(train, test, 4.75, keys[:n])) ** 2
            for n in (4, 5)
        ]
    )

    def compute_metrics(sample):
        rmse_four, rmse_five = np.sqrt(sample.mean(axis=0))
        return {"four": rmse_four, "five": rmse_five, "gain": rmse_four - rmse_five}

    rng = np.random.default_rng(5)
    bounds = pd.DataFrame(
        compute_metrics(rng.choice(sq_errors, len(sq_errors))) for _ in range(1000)
    ).quantile([0.025, 0.975])
    rows = evaluate.bootstrap_rmse(spark, medium_dir).collect()
    assert {row.measure: row.estimate for row in rows} == pytest.approx(
        compute_metrics(sq_errors), abs=1e-12
    )
    for row in rows:
        low, high = bounds[row.measure]
        assert [row.ci_low, row.ci_high] == pytest.approx(
            [low, high], abs=(high - low) / 10
        )


@pytest.mark.concurrent
def test_bootstrap_intervals_are_independent_of_file_layout(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    write_tables(tmp_path, movies=tables["movies"])
    for part in range(5):
        shards = {
            name: tables[name][part::5][::-1] for name in ("ratings", "probe_ratings")
        }
        data_dir = write_tables(tmp_path, **shards)
    assert_same_rows(
        *(
            evaluate.bootstrap_rmse(spark, directory).toArrow()
            for directory in (data_dir, awkward_dir)
        )
    )


@pytest.mark.concurrent
def test_factor_model_outperforms_additive_baseline(spark, medium_dir):
    train, test = brute_force.load_train_test(medium_dir)
    scored = predict.factor_predictions(spark, medium_dir).toPandas()
    assert len(scored) == len(test)
    np.testing.assert_allclose(scored.baseline, brute_force.predict(train, scored, 4.7))
    assert brute_force.rmse(scored.rating, scored.prediction) < 0.98 * brute_force.rmse(
        scored.rating, scored.baseline
    )


@pytest.mark.concurrent
def test_liked_probabilities_are_informative_and_calibrated(spark, medium_dir):
    train, test = brute_force.load_train_test(medium_dir)
    scored = predict.liked_probability(spark, medium_dir).toPandas()

    def log_loss(probability):
        return -np.log(np.where(scored.liked, probability, 1 - probability)).mean()

    assert len(scored) == len(test)
    assert scored.liked.equals(scored.rating >= 4)
    assert log_loss(scored.probability) < 0.9 * log_loss((train.rating >= 4).mean())
    assert scored.probability.mean() == pytest.approx(scored.liked.mean(), abs=0.03)


@pytest.mark.concurrent
def test_liked_probability_is_below_one_when_all_training_labels_are_positive(
    spark, tmp_path
):
    ratings = [(user, movie, 5.0, 0) for user in range(4) for movie in range(4)]
    data_dir = write_tables(
        tmp_path,
        ratings=ratings,
        probe_ratings=[(1, 1, 1.0, 0), (1, 1, 5.0, 0), (1, 9, 5.0, 0)],
    )
    disliked, liked = sorted(predict.liked_probability(spark, data_dir).collect())
    assert 0.5 < disliked.probability == liked.probability < 1


@pytest.mark.parametrize("data_dir", ["small_dir", "awkward_dir"], indirect=True)
@pytest.mark.concurrent
def test_cold_start_predictions_match_ridge_regression(spark, data_dir):
    train, _ = brute_force.load_train_test(data_dir)
    movies = brute_force.read(data_dir, "movies")
    targets = brute_force.predict(train, movies, 1.7, ["movie_id"])
    rated = targets.notna().to_numpy()
    features = np.column_stack(
        [np.ones(len(movies)), movies.genres.fillna("").str.get_dummies("|")]
    )
    penalty = np.diag([0.0] + [1.0] * (features.shape[1] - 1))
    weights = np.linalg.solve(
        features[rated].T @ features[rated] + penalty,
        features[rated].T @ targets[rated],
    )
    expected = dict(
        zip(movies.movie_id[~rated], features[~rated] @ weights, strict=True)
    )
    assert dict(
        predict.cold_movie_predictions(spark, data_dir).collect()
    ) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(("rated_movie", "expected"), [(1, 3 + 1 / 2.7), (7, None)])
@pytest.mark.concurrent
def test_cold_start_predictions_with_one_or_no_rated_catalog_movies(
    spark, tmp_path, rated_movie, expected
):
    ratings = [(1, rated_movie, 4.0, 0), (1, 8, 2.0, 0)]
    data_dir = write_tables(
        tmp_path, ratings=ratings, movies=[(1, "Rated", None), (2, "Cold", "Drama")]
    )
    assert dict(predict.cold_movie_predictions(spark, data_dir).collect())[
        2
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (ingest.audit_archives, []),
        (split.stratified_sample, []),
        (describe.dense_core, []),
        (describe.approx_audience, []),
        (describe.approx_activity_quantiles, []),
        (describe.approx_popular_movies, []),
        (fit.converged_effects, []),
        (predict.factor_predictions, []),
        (predict.liked_probability, []),
        (predict.cold_movie_predictions, []),
        (evaluate.approx_error_quantiles, []),
        (
            evaluate.bootstrap_rmse,
            [(measure, None, None, None) for measure in ("four", "five", "gain")],
        ),
        (suggest.factor_recommendations, []),
    ],
)
@pytest.mark.concurrent
def test_jobs_without_reference_sql_handle_empty_tables(
    spark, empty_dir, job, expected
):
    assert job(spark, empty_dir).collect() == expected
