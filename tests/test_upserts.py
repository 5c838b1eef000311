"""Tests that an upsert table too large for one task is read in parallel and still returns the latest row per key."""

import pytest

from reelfit.operators.lookup import Lookup
from reelfit.operators.upserts import UpsertTable
from reelfit.sources.store import StoredTable

pytestmark = pytest.mark.concurrent


def test_large_table_is_deduplicated_across_multiple_partitions(
    shuffling_spark, tmp_path
):
    table = UpsertTable(
        StoredTable(shuffling_spark, str(tmp_path)),
        ["id"],
        ["edition"],
        rows_per_task=10,
    )
    table.merge(shuffling_spark.range(200).selectExpr("id", "1 AS edition"))
    table.merge(shuffling_spark.range(150, 250).selectExpr("id", "2 AS edition"))
    even_keys = Lookup.store(shuffling_spark.range(0, 300, 2), "id")
    for df, step in ((table.read(), 1), (table.read(among=even_keys), 2)):
        assert sorted(df.collect()) == [
            (key, 1 + (key >= 150)) for key in range(0, 250, step)
        ]
        assert df.rdd.getNumPartitions() >= 30
