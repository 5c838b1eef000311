"""Test that query plans prune columns, stay in the JVM, and avoid cross joins and single-partition exchanges."""

import re

import pytest
from reelfit.plans import describe, evaluate, ingest, split, suggest
from tests.plans import get_query_plan

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [
        (ingest.enrich_ratings, 0),
        (ingest.read_movies, 0),
        (split.holdout_split, 0),
        (split.warm_probe_rows, 0),
        (describe.user_activity, 0),
        (evaluate.error_by_genre_year, 1),
        (suggest.top_genres, 2),
        (suggest.unrated_movies, 2),
    ],
)
def test_final_plan_avoids_expensive_operators_and_extra_shuffles(
    spark, awkward_dir, job, most_shuffles
):
    plan = get_query_plan(job(spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|Python|InArrow", plan
    )
    assert len(re.findall(r"\bExchange ", plan)) <= most_shuffles


def test_scans_prune_columns_and_push_down_filters(spark, awkward_dir):
    assert "ReadSchema: struct<ts:bigint>" in get_query_plan(
        describe.volume_deviation(spark, awkward_dir)
    )
    scoring_plan = get_query_plan(evaluate.probe_rmse(spark, awkward_dir))
    assert (
        "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>"
        in scoring_plan
    )
    assert "PushedFilters: [IsNotNull(rating)]" in scoring_plan


def test_salted_join_preserves_column_pruning(shuffling_spark, awkward_dir):
    scoring_plan = get_query_plan(evaluate.probe_rmse(shuffling_spark, awkward_dir))
    assert (
        "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>"
        in scoring_plan
    )
