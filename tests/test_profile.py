"""Test histogram bin edges, the k-core against a reference implementation, and sketches against exact counts."""

from collections import Counter

import numpy as np
import pytest

from reelfit.operators.core import find_k_core
from reelfit.operators.profile import (
    activity_histogram,
    count_by_grain,
    summarize_volume,
)
from reelfit.plans import describe, evaluate
from reelfit.sources.tables import create_local_df
from tests import brute_force

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([1, 50, 51, 150, 151], {0: 2, 100: 2, 200: 1}),
        ([50, 50, 150, 420], {100: 3, 200: 0, 300: 0, 400: 1}),
        ([150], {200: 1}),
    ],
)
def test_bins_are_right_closed_and_first_bin_includes_lower_edge(
    spark, counts, expected
):
    df = create_local_df(
        spark,
        [(user,) for user, count in enumerate(counts) for _ in range(count)],
        "user_id int",
    )
    assert (
        dict(activity_histogram(df, "user_id", 100).drop("height").collect())
        == expected
    )


def test_stddev_is_null_for_single_year(spark):
    ratings_df = create_local_df(spark, zip([0, 1, 2, 40 * 86_400]), "ts bigint")
    summary_df = summarize_volume(count_by_grain(ratings_df))
    assert sorted(summary_df.collect()) == [
        ("month", 2, 2.0, 2**0.5),
        ("year", 1, 4.0, None),
    ]


def reference_k_core(edges, min_degree):
    edges = {(("user", user), ("movie", movie)) for user, movie in edges}
    while True:
        degrees = Counter(node for edge in edges for node in edge)
        remaining_edges = {
            edge for edge in edges if all(degrees[node] >= min_degree for node in edge)
        }
        if remaining_edges == edges:
            return sorted((*node, degree) for node, degree in degrees.items())
        edges = remaining_edges


def test_dense_core_matches_reference_k_core(spark, small_dir):
    train, _ = brute_force.load_train_test(small_dir)
    expected = reference_k_core(zip(train.user_id, train.movie_id, strict=True), 10)
    assert sorted(describe.dense_core(spark, small_dir).collect()) == expected != []


def test_k_core_iteratively_prunes_dangling_chain(shuffling_spark):
    cycle = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 2)]
    chain = [(user, movie) for user in range(3, 6) for movie in (user - 1, user)]
    edges_df = create_local_df(
        shuffling_spark, cycle + chain, "user_id bigint, movie_id bigint"
    )
    assert (
        sorted(find_k_core(edges_df, 2).collect())
        == reference_k_core(cycle + chain, 2)
        == reference_k_core(cycle, 2)
    )


def assert_is_percentile(value, pct, values):
    values = np.asarray(values)
    assert np.isclose(values, value, rtol=0, atol=1e-9).any()
    assert 100 * np.mean(values < value - 1e-9) <= pct + 0.1
    assert 100 * np.mean(values <= value + 1e-9) >= pct - 0.1


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
def test_approx_audience_is_within_tolerance(spark, data_dir):
    ratings = brute_force.read(data_dir, "ratings")
    periods = {
        f"{year}-{month:02}": group
        for (year, month), group in ratings.groupby(["rating_year", "rating_month"])
    }
    periods |= {str(year): group for year, group in ratings.groupby("rating_year")} | {
        "all": ratings
    }
    estimates = describe.approx_audience(spark, data_dir).collect()
    assert sorted(row.time_span for row in estimates) == sorted(periods)
    for period, n_ratings, n_users, n_movies in estimates:
        group = periods[period]
        assert n_ratings == len(group)
        assert [n_users, n_movies] == pytest.approx(
            [group.user_id.nunique(), group.movie_id.nunique()], rel=0.05, abs=2
        )


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
def test_approx_activity_quantiles_are_within_tolerance(spark, data_dir):
    ratings = brute_force.read(data_dir, "ratings")
    estimates = describe.approx_activity_quantiles(spark, data_dir).collect()
    assert len(estimates) == 10
    for entity, pct, n_entities, n_ratings in estimates:
        counts = ratings[f"{entity}_id"].value_counts()
        assert n_entities == len(counts)
        assert_is_percentile(n_ratings, pct, counts)


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
def test_approx_error_quantiles_are_within_tolerance(spark, data_dir):
    train, test = brute_force.load_train_test(data_dir)
    errors = (
        (test.rating - brute_force.predict(train, test, 4.7))
        .abs()
        .groupby(test.rating_year)
    )
    estimates = evaluate.approx_error_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * errors.ngroups
    for year, pct, n_test, abs_error in estimates:
        assert n_test == len(errors.get_group(year))
        assert_is_percentile(abs_error, pct, errors.get_group(year))


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
def test_approx_popular_movies_are_within_tolerance(spark, data_dir):
    ratings = brute_force.read(data_dir, "ratings")
    counts = ratings.value_counts(["rating_year", "movie_id"])
    totals = ratings.value_counts("rating_year")
    shares = counts / totals
    estimates = describe.approx_popular_movies(spark, data_dir).collect()
    assert (
        set(shares[shares >= 0.005].index)
        <= {row[:2] for row in estimates}
        <= set(shares[shares >= 0.004].index)
    )
    for year, movie, estimate, year_ratings in estimates:
        assert year_ratings == totals[year]
        assert abs(estimate - counts[year, movie]) <= 0.001 * year_ratings
