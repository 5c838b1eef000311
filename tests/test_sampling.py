"""Test that stratified samples are exact in size, reproducible and unbiased, and holdouts have no unseen keys."""

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from reelfit.operators.sampling import (
    draw,
    number_duplicates,
    exact_quantiles,
    sample_rows,
)
from reelfit.operators.splits import (
    Holdout,
    nested_split,
    tuning_split,
    validation_split,
)
from reelfit.plans.inputs import InputTables
from reelfit.plans.split import stratified_sample
from reelfit.sources.tables import RATING_SCHEMA, create_local_df
from tests import brute_force

pytestmark = pytest.mark.concurrent

QUARTILE_PROBS = [Fraction(quarter, 4) for quarter in range(5)]


def assign_strata(ratings):
    edges = np.unique(np.quantile(ratings, np.linspace(0, 1, 5)))
    return np.maximum(np.searchsorted(edges, ratings), 1)


def reference_stratified_sample(rows, fraction, seed):
    def sort_key(row):
        user, movie, rating, ts = row
        return hashlib.md5(f"{seed}:{user}:{movie}:{ts}".encode()).hexdigest(), rating

    rows = sorted(rows, key=sort_key)
    strata = assign_strata([rating for _, _, rating, _ in rows]).tolist()
    remaining = {
        stratum: math.ceil(size * Fraction(str(fraction)))
        for stratum, size in Counter(strata).items()
    }
    for row, stratum in zip(rows, strata, strict=True):
        remaining[stratum] -= 1
        yield *row, stratum, remaining[stratum] >= 0


RATING_LOGS = {
    "one row": [(1, 1, 3.0, 0)],
    "only copies": [(1, 1, 3.0, 0)] * 25,
    "an empty stratum": [(1, 1, 1.0, 0), (2, 2, 5.0, 0)],
    "one hash with many ratings": [(1, 1, i / 7, 0) for i in range(40)] * 2,
    "continuous ratings": [
        (ts % 97, -ts, random.Random(ts).gauss(3, 1), ts) for ts in range(12_000)
    ],
}


@pytest.mark.parametrize("log", RATING_LOGS)
def test_draw_matches_sort_based_reference(spark, log):
    flagged_df = draw(
        create_local_df(spark, RATING_LOGS[log], RATING_SCHEMA), share=0.15, seed=3
    )
    actual = flagged_df.select(
        "user_id", "movie_id", "rating", "ts", "stratum", "drawn"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_stratified_sample(RATING_LOGS[log], 0.15, 3)
    )


def test_quantiles_are_interpolated(spark):
    assert exact_quantiles(
        create_local_df(spark, zip([4.0, 1.0, 2.0, 10.0]), "x double"),
        "x",
        QUARTILE_PROBS,
    ) == [1, 1.75, 3, 5.5, 10]


@pytest.mark.parametrize("share", [0, -0.1, 1.5])
def test_rejects_out_of_range_sample_fraction(spark, share):
    with pytest.raises(ValueError):
        draw(create_local_df(spark, [], RATING_SCHEMA), share, seed=1)


def test_duplicates_are_numbered_consecutively_across_chunks(spark):
    sizes = {"one": 1, "a full run": 4, "one more": 5, None: 13}
    df = create_local_df(
        spark,
        [(name,) for name, size in sizes.items() for _ in range(size)],
        "name string",
    )
    expected = Counter(
        (name, i + 1) for name, size in sizes.items() for i in range(size)
    )
    assert (
        Counter(map(tuple, number_duplicates(df, run_length=4).collect())) == expected
    )


def test_sample_is_exact_unbiased_for_duplicates_and_independent_of_partitioning(
    spark, awkward_dir
):
    train, _ = brute_force.load_train_test(awkward_dir)
    columns = ["user_id", "movie_id", "rating", "ts"]
    sample = stratified_sample(spark, awkward_dir).toPandas()
    assert sorted(sample[columns].itertuples(index=False)) == sorted(
        train[columns].itertuples(index=False)
    )
    assert sample.stratum.tolist() == assign_strata(sample.rating).tolist()
    for _, stratum in sample.groupby("stratum"):
        assert stratum.sampled.sum() == math.ceil(len(stratum) / 10)
    assert 0.07 < sample[sample.duplicated(columns, keep=False)].sampled.mean() < 0.13

    repartitioned_df = (
        InputTables(spark, awkward_dir).train.repartition(5).sortWithinPartitions("ts")
    )
    assert sorted(sample_rows(repartitioned_df, 0.1, seed=1).collect()) == sorted(
        sample.itertuples(index=False)
    )
    assert sorted(sample_rows(repartitioned_df, 0.1, seed=2).collect()) != sorted(
        sample.itertuples(index=False)
    )


def test_holdout_rows_of_single_rating_users_are_moved_back_or_dropped(spark):
    ratings_df = create_local_df(
        spark, [(user, 1, 3.0, 0) for user in range(10)], RATING_SCHEMA
    )
    holdout = Holdout(share=0.5, seed=1)
    outer_counts = Counter(
        (row.subset, row.moved_back)
        for row in validation_split(ratings_df, holdout).collect()
    )
    assert outer_counts == {("development", True): 5, ("development", False): 5}
    assert Counter(
        row.subset for row in tuning_split(ratings_df, holdout).collect()
    ) == {"train": 5, "dropped": 5}


@pytest.mark.parametrize("n_different", [1, 150])
def test_nested_split_materializes_once_and_matches_sequential_splits(
    spark, n_different
):
    rows = [(ts * ts % 101, ts % 37, 1.0 + ts % 5, ts) for ts in range(n_different)] + [
        (0, 0, 1.0, 0)
    ] * 24
    ratings_df = create_local_df(spark, rows, RATING_SCHEMA)
    nested_df = nested_split(ratings_df)
    outer_df = validation_split(ratings_df).drop("moved_back")
    expected_df = tuning_split(outer_df.filter("subset = 'development'")).union(
        outer_df.filter("subset = 'validation'")
    )
    assert Counter(nested_df.collect()) == Counter(expected_df.collect())
    assert len(set(re.findall(r"/lots-\w+/", " ".join(nested_df.inputFiles())))) == 1
