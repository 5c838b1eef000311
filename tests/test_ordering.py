"""Test that global row numbers are exact, regardless of how they are computed."""

import random

import pytest
from pyspark.sql.functions import col, desc

from reelfit.operators.ordering import SortedRowCounts, latest_per_key, with_row_number
from reelfit.sources.tables import create_local_df


@pytest.fixture(scope="module")
def many_tasks(spark):
    """Return a session with AQE partition coalescing disabled, so sorts produce multiple range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_row_numbers_are_consecutive_across_range_partitions(many_tasks):
    df = many_tasks.range(1000).withColumn("size", col("id") % 3)
    numbered_rows = with_row_number(df, [desc("size"), "id"], "place").collect()
    expected = sorted(range(1000), key=lambda i: (-(i % 3), i))
    assert {row.place: row.id for row in numbered_rows} == dict(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize("local_rows", [5, 1000])
def test_sorted_row_counts_returns_row_and_duplicate_number_at_each_position(
    many_tasks, local_rows
):
    values = sorted(random.Random(1).choices(range(200), k=300) + [50] * 200)
    row_counts = SortedRowCounts(
        create_local_df(many_tasks, zip(reversed(values)), "value int"), local_rows
    )
    positions = [500, 1, 2, 130, 131, 131, 377]
    assert len(row_counts) == 500
    assert [
        (result.row.value, result.copy_no) for result in row_counts.at(positions)
    ] == [
        (values[position - 1], position - values.index(values[position - 1]))
        for position in positions
    ]


def test_latest_per_key_treats_null_as_earliest(spark):
    versions = [(1, 5, None, "a"), (1, 5, 0, "b"), (1, 4, 9, "c")]
    df = create_local_df(spark, versions, "key int, ts int, event int, tag string")
    assert [
        row.tag for row in latest_per_key(df, ["key"], ["ts", "event"]).collect()
    ] == ["b"]
