"""Tests that a grid fit matches separate fits at each penalty and avoids reshuffling its bucketed rows."""

import random
import re

import pandas as pd
import pytest
from pyspark.sql.functions import count, first, spark_partition_id, xxhash64

from reelfit.operators.curves import Grid
from reelfit.operators.effects import KEYS, MOVIE_AND_USER_KEYS, fit_effects
from reelfit.operators.grid_fit import GridFitter
from reelfit.operators.layout import SALT, BucketLayout
from reelfit.operators.tuning import sweep_penalties
from reelfit.plans.inputs import InputTables
from reelfit.session import BROADCAST_CONF_KEY
from reelfit.sources.bucketed import BucketSpec
from reelfit.sources.tables import create_local_df
from tests import brute_force
from tests.compare import assert_same_rows
from tests.plans import get_query_plan

pytestmark = pytest.mark.concurrent

SCHEMA = "movie_id bigint, user_id bigint, genres string, rating_year int, rating_month int, rating double"


def make_skewed_rows(seed, n_rows, hot_user):
    """Generate rows of which about a third belong to ``hot_user``. User ids and genres may be null."""
    rng = random.Random(seed)
    user_ids = [None, *range(1, 40), *[hot_user] * 20]
    column_values = (
        range(25),
        user_ids,
        ["a", "b", "", None],
        range(2020, 2023),
        range(1, 13),
        [0.5, 2.0, 3.5, 5.0],
    )
    return [tuple(map(rng.choice, column_values)) for _ in range(n_rows)]


# User 2 is a hot key only in the test set, and user 99 is absent from the training set.
TRAIN = make_skewed_rows(1, 1500, hot_user=1)
TEST = [*make_skewed_rows(2, 900, hot_user=2), (1, 99, "a", 2020, 1, 3.0)]


def reference_rmse(keys, penalty):
    train_pdf, test_pdf = (
        pd.DataFrame(rows, columns=[*KEYS, "rating"]).fillna(-1)
        for rows in (TRAIN, TEST[:-1])
    )
    return brute_force.held_out_rmse(train_pdf, test_pdf, penalty, keys)


@pytest.mark.parametrize(
    ("session", "keys"),
    [
        ("spark", KEYS),
        ("shuffling_spark", KEYS),
        ("spark", ("user_id", "movie_id", "rating_month", "genres", "rating_year")),
        ("shuffling_spark", ("rating_year", "genres", "user_id", "movie_id")),
    ],
    indirect=["session"],
)
def test_sweep_matches_separate_fits_for_any_key_order(session, keys):
    grids = dict.fromkeys(range(1, len(keys) + 1), Grid(6, 3))
    points = sweep_penalties(
        create_local_df(session, TRAIN, SCHEMA),
        create_local_df(session, TEST, SCHEMA),
        grids,
        keys=keys,
    ).collect()
    expected = [
        reference_rmse(keys[: point.n_effects], point.penalty) for point in points
    ]
    assert len(points) == 4 * len(keys) and [
        point.rmse for point in points
    ] == pytest.approx(expected, abs=1e-12)


def test_large_grid_with_partial_last_block(spark):
    grid = Grid(10, 129)
    points = sweep_penalties(
        create_local_df(spark, TRAIN, SCHEMA),
        create_local_df(spark, TEST, SCHEMA),
        {3: grid},
    ).collect()
    expected = [reference_rmse(KEYS[:3], penalty) for penalty in grid.penalties]
    assert [point.rmse for point in points] == pytest.approx(expected, abs=1e-12)


def test_model_from_grid_matches_single_fit(spark):
    train_df = create_local_df(spark, TRAIN, SCHEMA)
    fitter = GridFitter(train_df, create_local_df(spark, [], SCHEMA), KEYS, mu=3.0)
    fitter.fit([0, 1.5, 4])
    model = fitter.fit([4, 1.5]).at(1.5)
    expected = fit_effects(train_df, KEYS, 1.5, mu=3.0)
    assert (model.mu, model.penalty, model.keys, model.n_ratings) == (
        3.0,
        1.5,
        KEYS,
        len(TRAIN),
    )
    for key in KEYS:
        assert_same_rows(model.effects(key).toArrow(), expected.effects(key).toArrow())


def test_no_shuffle_between_user_effects_and_scoring(shuffling_spark, small_dir):
    inputs = InputTables(shuffling_spark, small_dir)
    unskewed_df = inputs.train.withColumn("user_id", xxhash64("ts") % 1000)
    fitter = GridFitter(unskewed_df, unskewed_df, MOVIE_AND_USER_KEYS)
    plan = get_query_plan(fitter.fit([0, 1]).predict(plain=(2, 0), shrunk=(2, 1)))
    assert (
        "HashAggregate" in plan
        and "ShuffledHashJoin" in plan
        and not re.search("Exchange|Sort", plan)
    )


def test_only_hot_user_is_salted_across_buckets(spark):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS user_id", "id AS ts"
    )
    layout = BucketLayout("user_id", 90_000, n_buckets=16)
    bucketed_df = layout.store(
        layout.salted(skewed_df, like=skewed_df), "hot"
    ).withColumn("bucket", spark_partition_id())
    counts_pdf = (
        bucketed_df.groupBy("user_id", SALT)
        .agg(count("*").alias("n"), first("bucket").alias("bucket"))
        .toPandas()
    )
    assert (
        counts_pdf.n.sum() == 90_000
        and counts_pdf.groupby("bucket").n.sum().max() < 90_000 / 8
    )
    assert (
        set(counts_pdf.user_id[counts_pdf.user_id.duplicated()])
        == set(counts_pdf.user_id[counts_pdf[SALT] > 0])
        == {-1}
    )


def test_bucketing_is_preserved_after_catalog_entry_is_dropped(spark, tmp_path):
    bucket_spec = BucketSpec(["id"], 3)
    table_dir = str(tmp_path / "it's 100% here")
    df = spark.range(50)
    bucket_spec.write(df, table_dir)
    counts_df = (
        bucket_spec.read(spark.newSession(), table_dir, df.schema).groupBy("id").count()
    )
    assert len(counts_df.collect()) == 50 and "Exchange" not in get_query_plan(
        counts_df
    )
    assert not spark.catalog.tableExists(
        re.search(r"reelfit_\w+", get_query_plan(counts_df))[0]
    )


def test_per_user_lists_yield_rmse_for_all_penalties(spark):
    train_rows = [(i % 5, i % 30, "a", 2020, 1, 1.0 + i % 4) for i in range(120)]
    # An unseen genres value, an unknown user and an unknown movie.
    test_rows = [
        (1, 2, "b", 2020, 1, 4.0),
        (1, 99, "a", 2020, 1, 3.0),
        (99, 2, "a", 2020, 1, 3.0),
    ]
    fitter = GridFitter(
        create_local_df(spark, train_rows, SCHEMA),
        create_local_df(spark, test_rows, SCHEMA),
        KEYS[:3],
    )
    penalties = Grid(10, 20).penalties
    n_test, errors = fitter.fit(penalties).errors([2, 3])
    train_test_pdfs = [
        pd.DataFrame(rows, columns=[*KEYS, "rating"])
        for rows in (train_rows, test_rows[:1])
    ]
    assert (n_test, fitter.train_lists.count()) == (1, 30)
    for penalty in penalties:
        assert errors[2, penalty] == pytest.approx(
            brute_force.held_out_rmse(*train_test_pdfs, penalty, KEYS[:2]), abs=1e-12
        )
        assert errors[3, penalty] is None


def test_scoring_uses_user_effects_as_hash_join_build_side(spark):
    fitter = GridFitter(
        create_local_df(spark, TRAIN, SCHEMA),
        create_local_df(spark, TEST, SCHEMA),
        MOVIE_AND_USER_KEYS,
    )
    build_sides = re.findall(
        "ShuffledHashJoin .*LeftOuter, (Build[A-Za-z]+)",
        get_query_plan(fitter.fit([1]).predict(own=(2, 1))),
    )
    assert build_sides == ["BuildRight"]


def test_single_fit_computes_user_effects_once(spark):
    ratings_df = create_local_df(
        spark, [(row[0], i % 300, *row[2:]) for i, row in enumerate(TRAIN)], SCHEMA
    )
    scored_df = (
        GridFitter(ratings_df, ratings_df, KEYS)
        .fit([1.5])
        .predict(prediction=(5, 1.5))
        .select(*ratings_df.columns, "prediction")
    )
    assert "Aggregate" not in get_query_plan(scored_df)
    assert_same_rows(
        scored_df.toArrow(),
        fit_effects(ratings_df, KEYS, 1.5).predict(ratings_df).toArrow(),
    )


def test_bucketed_rows_omit_columns_available_via_broadcast_join(spark, small_dir):
    inputs = InputTables(spark, small_dir)
    fitter = GridFitter(inputs.train, inputs.withheld, KEYS, inputs.catalogue)
    bucket_file = next(
        path for path in fitter.train.inputFiles() if "/laid-out-" in path
    )
    assert set(spark.read.parquet(bucket_file).columns) == {*inputs.train.columns, SALT}


def test_grid_too_large_to_broadcast_is_evaluated_in_batches(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_CONF_KEY, "2500")
    fitter = GridFitter(
        create_local_df(session, TRAIN, SCHEMA),
        create_local_df(session, TEST, SCHEMA),
        KEYS,
    )
    fit = fitter.fit(Grid(10, 40).penalties)
    as_lists_calls = []
    original_as_lists = fitter.as_lists
    fitter.as_lists = lambda df, name: as_lists_calls.append(name) or original_as_lists(
        df, name
    )
    n_test, errors = fit.errors([5])
    assert (
        not fit.later["rating_month"].broadcastable
        and as_lists_calls.count("test") > 1
        and n_test == len(TEST) - 1
    )
    assert errors == pytest.approx(
        {(5, penalty): reference_rmse(KEYS, penalty) for penalty in fit.penalties},
        abs=1e-12,
    )
