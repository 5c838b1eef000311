"""Test that the partition count scales with input size and that hot users' rows are reduced before the shuffle."""

import pytest

from reelfit.operators.spread import PartitionPlan

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("n_rows", [40_000, 160_000])
def test_partition_size_stays_bounded_as_input_grows(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "if(id % 4 = 0, NULL, id DIV 8) AS user_id", "id % 7 AS movie_id"
    )
    partition_plan = PartitionPlan.of(df, rows_per_task=4000)
    partitioned_df = partition_plan.gathered(
        partition_plan.thinned(df, lambda hot_df: hot_df.distinct())
    )
    sizes = [
        size
        for _, size in partitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == n_rows * 3 // 4 + 7 and max(sizes) < 4000
