"""Test that recommendation refreshes are independent of feed batching and only recompute affected users."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

from reelfit.operators.refresh import RecommendationStore
from reelfit.plans import suggest, suggest_sql
from reelfit.plans.inputs import InputTables
from reelfit.sources.tables import SCHEMAS, create_local_df
from tests.compare import assert_same_rows, run_sql
from tests.faults import fail_before_append_commit
from tests.samples import EPOCH, write_tables

MOVIES = [(movie, f"Film {movie}", "Drama") for movie in range(1, 5)]
# All ratings are 5.0, so each user's recommendations are just the movies they haven't rated.
RATINGS = [(user, user, 5.0, 0) for user in range(1, 5)]


def init_store(spark, data_dir, store_dir):
    inputs = InputTables(spark, data_dir)
    store = RecommendationStore(str(store_dir), inputs.catalogue)
    store.start_from(inputs.ratings, lambda: inputs.model(3))
    return store


def make_rating_feed(spark, *events):
    rows = [(event_id, *event, 1, EPOCH) for event_id, event in enumerate(events)]
    return create_local_df(spark, rows, SCHEMAS["rating_feed"])


def read_recommendation_lists(store):
    recommendations = {}
    for row in sorted(store.read().collect()):
        recommendations.setdefault((row.user_id, row.refreshed), []).append(
            (row.movie_id, row.old_place)
        )
    return recommendations


@pytest.mark.concurrent
def test_out_of_order_and_replayed_batches_match_single_batch(
    spark, awkward_dir, tmp_path
):
    store = init_store(spark, awkward_dir, tmp_path)
    events_df = InputTables(spark, awkward_dir).table("rating_feed")
    for remainder in (1, 0, 1):
        store.apply(events_df.filter(f"event_id % 2 = {remainder}"))
    assert_same_rows(
        store.read().toArrow(),
        run_sql(suggest_sql.REFRESH_RECOMMENDATIONS_SQL, awkward_dir),
    )


@pytest.mark.concurrent
def test_refresh_upserts_and_deletes_only_affected_users(spark, tmp_path):
    store = init_store(
        spark,
        write_tables(tmp_path / "in", ratings=RATINGS, movies=MOVIES),
        tmp_path / "out",
    )
    ignored_events = ("rate", 4, 1, None), ("view", 4, 1, 5.0)
    store.apply(make_rating_feed(spark, *ignored_events))
    events = (
        ("rate", 1, 2, 5.0),
        ("retract", 2, 2, None),
        ("retract", 3, 1, None),
        ("rate", 9, 4, 5.0),
    )
    store.apply(make_rating_feed(spark, *events))
    assert read_recommendation_lists(store) == {
        (1, True): [(3, 2), (4, 3)],
        (3, True): [(1, 1), (2, 2), (4, 3)],
        (4, False): [(1, 1), (2, 2), (3, 3)],
        (9, True): [(1, None), (2, None), (3, None)],
    }
    written = pq.read_table(tmp_path / "out/lists/version=2")
    assert sorted(written["user_id"].to_pylist()) == [1, 2, 3, 9]
    assert [path.name for path in (tmp_path / "out/model").iterdir()] == ["version=1"]


def test_failed_refresh_keeps_previous_recommendations_and_retry_does_not_refit(
    spark, tmp_path
):
    events = [(1, "rate", 1, 2, 5.0, 1, EPOCH)]
    data_dir = write_tables(
        tmp_path / "in", ratings=RATINGS, movies=MOVIES, rating_feed=events
    )
    store = init_store(spark, data_dir, tmp_path / "out")
    before = read_recommendation_lists(store)
    with fail_before_append_commit(tmp_path / "out/lists"):
        suggest.refresh_recommendations(spark, data_dir, str(tmp_path / "out"))
    assert read_recommendation_lists(store) == before

    fail_if_called = mock.Mock(side_effect=AssertionError)
    store.start_from(fail_if_called, fail_if_called)
    suggest.refresh_recommendations(spark, data_dir, str(tmp_path / "out"))
    del before[1, False]
    assert read_recommendation_lists(store) == {(1, True): [(3, 2), (4, 3)], **before}
