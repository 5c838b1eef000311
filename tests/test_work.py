"""Tests that jobs stay within their scan and shuffle budgets, and that hot keys do not skew streaming tasks."""

from functools import partial
from statistics import median

import pytest

from reelfit.operators.curves import Grid
from reelfit.operators.tuning import sweep_penalties
from reelfit.operators.upkeep import CurrentRatings
from reelfit.plans import live, split
from reelfit.plans.inputs import InputTables
from reelfit.session import BROADCAST_CONF_KEY
from tests import brute_force
from tests.samples import EPOCH, write_tables
from tests.work import measure

N_EVENTS, N_FILES, N_PAIRS = 4000, 4, 2_000_000
N_RATINGS = 20_000
# Tolerance, in keys, for run-to-run variation in the samples used to detect hot keys.
SAMPLING_NOISE = 50


def run_job(job, data_dir, spark, _):
    job(spark, data_dir).write.format("noop").mode("append").save()


def without_broadcasts(scenario, spark, folder):
    spark.conf.set(BROADCAST_CONF_KEY, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scenario(spark, folder)


def run_sweep(n_effects, n_penalties, data_dir, spark, _):
    inputs = InputTables(spark, data_dir)
    sweep_penalties(
        inputs.train,
        inputs.withheld,
        {n_effects: Grid(10, n_penalties - 1)},
        inputs.catalogue_for(n_effects),
    )


def store_many_pairs(spark, folder):
    ratings = spark.range(N_PAIRS).selectExpr(
        "id DIV 3 AS user_id", "id % 3 AS movie_id", "4.0D AS rating", "0L AS ts"
    )
    CurrentRatings(spark, str(folder.parent / "stream/current_ratings")).start_from(
        ratings
    )


def change_a_few_pairs(spark, folder):
    events = [
        (user_id, "rate", user_id, 1, 2.0, 1, EPOCH) for user_id in (5, N_PAIRS // 4)
    ]
    live.stream_movie_effects(
        spark, write_tables(folder, rating_feed=events), str(folder.parent / "stream")
    )


def run_stream(job, name, row_of, spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    ratings = [(i, i, 3.0 + i % 3, 0) for i in range(N_EVENTS + 1000)]
    data_dir = write_tables(
        folder,
        ratings=ratings,
        movies=[(movie_id, "Film", "Drama") for movie_id in range(2)],
    )
    for file_index in range(N_FILES):
        write_tables(
            folder, **{name: [row_of(i) for i in range(file_index, N_EVENTS, N_FILES)]}
        )
    job(spark, data_dir)


def by_one_user(number):
    return number, "rate", 1, 1, 4.0, number, EPOCH


def one_event_again(_):
    return by_one_user(7)


def request_by_one_user(number):
    return number, 1, EPOCH


def line_on_one_movie(number):
    return "a.dat", number + 1, f"{number}::1::4::0"


SKEW_SCENARIOS = {
    "scoring a hot user": (live.stream_scoring, "rating_feed", by_one_user),
    "monitoring a hot user": (live.stream_rmse_monitor, "rating_feed", by_one_user),
    "corrections of one pair": (live.stream_movie_effects, "rating_feed", by_one_user),
    "copies of one event": (live.stream_daily_volume, "rating_feed", one_event_again),
    "requests of a hot user": (
        live.stream_answer_requests,
        "recommendation_requests",
        request_by_one_user,
    ),
    "lines on a hot movie": (
        live.stream_ingest_ratings,
        "rating_lines",
        line_on_one_movie,
    ),
}


@pytest.mark.concurrent
def test_larger_penalty_grid_does_not_rescan_or_reshuffle_ratings(medium_dir, tmp_path):
    sweeps = {
        f"{depth} by {n}": partial(run_sweep, depth, n, medium_dir)
        for depth in (2, 5)
        for n in (24, 101)
    }
    metrics = measure(
        {name: partial(without_broadcasts, sweep) for name, sweep in sweeps.items()},
        tmp_path,
    )
    ratings = brute_force.read(medium_dir, "ratings")
    n_genres = brute_force.read(medium_dir, "movies").genres.nunique()
    # Each of the five extra penalty blocks shuffles only the partial aggregates of four tasks:
    # the error sums, plus two sums per key value of the later effects.
    for depth, max_scans, max_shuffles, n_sums in (
        (2, 5.5, 2.6, 1),
        (5, 10.5, 6.1, 2 * (n_genres + 250)),
    ):
        small_grid = metrics[f"{depth} by 24"]
        large_grid = metrics[f"{depth} by 101"]
        assert (
            large_grid.rows_scanned
            == small_grid.rows_scanned
            <= max_scans * len(ratings)
        )
        assert (
            large_grid.rows_shuffled - small_grid.rows_shuffled
            <= 5 * 4 * n_sums + SAMPLING_NOISE
        )
        assert large_grid.rows_shuffled <= max_shuffles * len(ratings)


@pytest.mark.concurrent
def test_small_batch_scans_and_shuffles_fraction_of_stored_ratings(tmp_path):
    batch_metrics = measure(
        {"before": store_many_pairs, "batch": change_a_few_pairs}, tmp_path
    )["batch"]
    assert batch_metrics.rows_scanned < N_PAIRS / 5 and batch_metrics.rows_shuffled < 50


@pytest.mark.concurrent
def test_stream_only_hot_key_does_not_cause_task_skew(tmp_path):
    scenarios = {
        name: partial(without_broadcasts, partial(run_stream, *args))
        for name, args in SKEW_SCENARIOS.items()
    }
    for name, metrics in measure(scenarios, tmp_path).items():
        assert (
            max(
                max(task_rows) - median(task_rows)
                for task_rows in metrics.shuffled.values()
            )
            < N_EVENTS / 4
        ), name
