"""Tests that streaming jobs match their batch results regardless of micro-batch boundaries and restarts."""

import json
import shutil

import pytest

from reelfit.operators.upkeep import CurrentRatings
from reelfit.plans import live, live_sql
from reelfit.streaming.feed import track_daily_volume, track_movie_effects
from reelfit.streaming.runtime import STATE_DEFAULTS, Sink, read_stream
from tests.compare import assert_same_rows, run_sql
from tests.faults import fail_before_commit
from tests.samples import EPOCH, RATING_LINES, make_edge_case_tables, write_tables

TABLES = make_edge_case_tables()

STREAMED_TABLES = {
    "stream_ingest_ratings": "rating_lines",
    "stream_current_ratings": "rating_feed",
    "stream_daily_volume": "rating_feed",
    "stream_movie_effects": "rating_feed",
    "stream_user_effects": "rating_feed",
    "stream_scoring": "rating_feed",
    "stream_rmse_monitor": "rating_feed",
    "stream_answer_requests": "recommendation_requests",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
@pytest.mark.concurrent
def test_job_recovers_from_failure_between_write_and_commit(spark, tmp_path, name):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    job = getattr(live, name)
    source_table = STREAMED_TABLES[name]
    rows = TABLES[source_table]
    data_dir = write_tables(tmp_path / "in", **{**TABLES, source_table: rows[1::2]})
    job(spark, data_dir, str(tmp_path / "out"))

    # Delete the checkpoint's commit log so that Spark replays the completed micro-batch.
    shutil.rmtree(tmp_path / "out/progress/commits")
    write_tables(tmp_path / "in", **{source_table: rows[::2]})
    expected = run_sql(getattr(live_sql, f"{name.upper()}_SQL"), data_dir)
    assert_same_rows(job(spark, data_dir, str(tmp_path / "out")).toArrow(), expected)


def test_movie_effects_recover_from_failure_between_state_and_totals_commits(
    spark, tmp_path
):
    for start in range(2):
        data_dir = write_tables(
            tmp_path / "in", rating_feed=TABLES["rating_feed"][start::2]
        )
    events = read_stream(spark, data_dir, "rating_feed", files_per_batch=1)
    sink = Sink(str(tmp_path / "out"))
    with fail_before_commit(tmp_path / "out/movie_totals", number=2):
        track_movie_effects(events, 1.7, sink).finish()
    expected = run_sql(live_sql.STREAM_MOVIE_EFFECTS_SQL, data_dir)
    assert_same_rows(
        track_movie_effects(events, 1.7, sink).finish().toArrow(), expected
    )


def test_results_are_readable_while_query_is_active(spark, awkward_dir, tmp_path):
    spark = spark.newSession()
    table = track_daily_volume(
        read_stream(spark, awkward_dir, "rating_feed"),
        Sink(str(tmp_path), interval="1 second"),
    )
    try:
        table.query.processAllAvailable()
        assert_same_rows(
            table.read().toArrow(),
            run_sql(live_sql.STREAM_DAILY_VOLUME_SQL, awkward_dir),
        )
        assert table.query.isActive
        assert any(
            "rocksdb" in metric
            for metric in table.query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        table.query.stop()
    assert all(spark.conf.get(conf_key, None) is None for conf_key in STATE_DEFAULTS)


@pytest.mark.concurrent
def test_model_is_not_refitted_when_ratings_are_appended(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **{**TABLES, "rating_feed": []})
    output_dir = str(tmp_path / "out")
    live.stream_rmse_monitor(spark, data_dir, output_dir)
    write_tables(tmp_path / "in", rating_feed=TABLES["rating_feed"])
    expected = run_sql(live_sql.STREAM_RMSE_MONITOR_SQL, data_dir)
    write_tables(tmp_path / "in", ratings=TABLES["probe_ratings"])
    assert_same_rows(
        live.stream_rmse_monitor(spark, data_dir, output_dir).toArrow(), expected
    )


@pytest.mark.concurrent
def test_invalid_lines_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    live.stream_ingest_ratings(spark, awkward_dir, str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path / "lines")).filter(
        "outcome = 'quarantined' AND file_name = 'a.dat'"
    )
    rows = sorted(quarantined.select("line_no", "raw_line", "reason").collect())
    assert [row.raw_line for row in rows] == list(RATING_LINES[6:])
    assert all(row.reason for row in rows)


@pytest.mark.parametrize("name", STREAMED_TABLES)
@pytest.mark.concurrent
def test_job_returns_empty_table_when_source_has_no_files(
    spark, tmp_path, empty_dir, name
):
    source_table = STREAMED_TABLES[name]
    data_dir = write_tables(
        tmp_path, ratings=TABLES["ratings"], movies=TABLES["movies"]
    )
    (tmp_path / f"{source_table}.parquet").mkdir()
    expected = run_sql(getattr(live_sql, f"{name.upper()}_SQL"), empty_dir)
    assert_same_rows(getattr(live, name)(spark, data_dir).toArrow(), expected)


@pytest.mark.concurrent
def test_user_recommendations_change_only_on_refresh(spark, tmp_path):
    def request_top_movie(request_id, **options):
        data_dir = write_tables(
            tmp_path / "in", recommendation_requests=[(request_id, 1, EPOCH)]
        )
        recommendations = live.stream_answer_requests(
            spark, data_dir, str(tmp_path / "out"), **options
        )
        return (
            recommendations.filter(f"request_id = {request_id} AND place = 1")
            .first()
            .movie_id
        )

    write_tables(tmp_path / "in", ratings=TABLES["ratings"], movies=TABLES["movies"])
    initial_movie_id = request_top_movie(1)
    write_tables(tmp_path / "in", ratings=[(1, initial_movie_id, 3.0, 0)])
    assert (
        request_top_movie(2) == initial_movie_id != request_top_movie(3, refresh=True)
    )


@pytest.mark.concurrent
def test_movie_effects_batch_writes_only_affected_user_movie_pairs(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    for batch_id in range(40):
        user_ids = [0, *range(10 * batch_id + 1, 10 * batch_id + 10)]
        rating = 1.0 + batch_id % 5
        events = [
            (10 * batch_id + i, "rate", user_id, i % 3, rating, 0, EPOCH)
            for i, user_id in enumerate(user_ids)
        ]
        data_dir = write_tables(tmp_path / "in", rating_feed=events)
    events = read_stream(spark, data_dir, "rating_feed", files_per_batch=1)
    table = track_movie_effects(events, 1.7, Sink(str(tmp_path / "out")))
    assert_same_rows(
        table.finish().toArrow(), run_sql(live_sql.STREAM_MOVIE_EFFECTS_SQL, data_dir)
    )
    current_ratings = CurrentRatings(spark, str(tmp_path / "out/current_ratings"))
    manifests = (tmp_path / "out/current_ratings").glob("*/_manifest.json")
    part_sizes = sorted(
        json.loads(manifest.read_text())["notes"]["sizes"][-1] for manifest in manifests
    )
    assert (
        len(table.query.recentProgress),
        current_ratings.read().count(),
        part_sizes[:40],
    ) == (40, 361, [10] * 40)
    assert sum(part_sizes) <= 2 * 400
