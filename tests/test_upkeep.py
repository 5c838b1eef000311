"""Tests that incremental loads produce the same stored tables after partial, duplicate or retried batches."""

import pytest

from reelfit.plans import maintain, maintain_sql
from reelfit.sources.store import StoredTable
from tests.compare import assert_same_rows, run_sql
from tests.faults import fail_before_append_commit
from tests.samples import make_edge_case_tables, write_tables

TABLES = make_edge_case_tables()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (maintain.merge_rating_feed, maintain_sql.MERGE_RATING_FEED_SQL),
        (maintain.append_feed_by_month, maintain_sql.APPEND_FEED_BY_MONTH_SQL),
    ],
    ids=["merge", "append"],
)
def test_incremental_feed_load_recovers_from_failure_before_commit(
    spark, tmp_path, job, sql
):
    feed = TABLES["rating_feed"]
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path, ratings=TABLES["ratings"], rating_feed=feed[200:])
    job(spark, data_dir, output_dir)
    (table_dir,) = (tmp_path / "out").iterdir()
    version_before = StoredTable(spark, str(table_dir)).require()

    write_tables(tmp_path, rating_feed=feed[:200])
    with fail_before_append_commit(table_dir):
        job(spark, data_dir, output_dir)
    assert StoredTable(spark, str(table_dir)).require() == version_before
    assert_same_rows(job(spark, data_dir, output_dir).toArrow(), run_sql(sql, data_dir))


@pytest.mark.concurrent
def test_append_does_not_rewrite_other_month_partitions(spark, tmp_path):
    january_ts = 1_672_531_200
    march_ts = 1_677_628_800
    data_dir = write_tables(
        tmp_path,
        ratings=[(1, 1, 3.0, january_ts), (1, 2, 3.0, march_ts)],
        rating_feed=[],
    )
    output_dir = tmp_path / "out"
    maintain.append_feed_by_month(spark, data_dir, str(output_dir))
    before = {file: file.stat().st_mtime_ns for file in output_dir.rglob("*.parquet")}

    write_tables(tmp_path, rating_feed=[(1, "rate", 2, 2, None, march_ts, 0)])
    maintain.append_feed_by_month(spark, data_dir, str(output_dir))
    after = {file: file.stat().st_mtime_ns for file in output_dir.rglob("*.parquet")}
    assert before.items() <= after.items()
    assert [file.parts[-3:-1] for file in after.keys() - before.keys()] == [
        ("rating_year=2023", "rating_month=3")
    ]


@pytest.mark.concurrent
def test_catalogue_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = maintain.merge_catalogue(spark, awkward_dir, str(tmp_path))
    stored_version = StoredTable(spark, str(tmp_path / "movies")).require()
    assert_same_rows(
        stored_version.read().toArrow(), first_result.drop("outcome").toArrow()
    )

    second_result = maintain.merge_catalogue(spark, awkward_dir, str(tmp_path))
    assert {row.outcome for row in second_result.collect()} == {"unchanged", "kept"}
    assert stored_version.table.require() == stored_version
    quarantined = StoredTable(spark, str(tmp_path / "quarantine")).read()
    assert sorted(row.line_no for row in quarantined.collect()) == [10, 11, 12]


@pytest.mark.concurrent
def test_movie_totals_apply_batch_once_without_rereading_ratings(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    ratings_only_dir = write_tables(
        tmp_path / "log", ratings=TABLES["ratings"], probe_ratings=[]
    )
    maintain.refresh_movie_stats(spark, ratings_only_dir, output_dir)
    batch_only_dir = write_tables(
        tmp_path / "batch", probe_ratings=TABLES["probe_ratings"]
    )
    expected = run_sql(maintain_sql.REFRESH_MOVIE_STATS_SQL, awkward_dir)
    for _ in range(2):
        assert_same_rows(
            maintain.refresh_movie_stats(spark, batch_only_dir, output_dir).toArrow(),
            expected,
        )
