"""Test that broadcast and shuffle lookups return the same rows, and that shuffle joins spread out hot keys."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    lit,
    rand,
    repeat,
    spark_partition_id,
    when,
)

from reelfit.operators.lookup import Lookup, count_ratings
from reelfit.session import BROADCAST_CONF_KEY, get_broadcast_threshold
from reelfit.sources.tables import create_local_df
from tests.plans import get_query_plan

MISSING_VALUE = -1


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"], indirect=True)
@pytest.mark.parametrize("entries", [{"a": 1, "": 2, "b": None}, {"a": 1, None: 3}, {}])
def test_lookup_is_a_null_safe_left_join(session, entries):
    keys = ["a", "a", "a", "", None, None, "b", "absent"]
    lookup = Lookup.measure(
        create_local_df(session, entries.items(), "key string, value int"), "key"
    )
    joined_df = lookup.attach(
        create_local_df(session, zip(keys), "key string"), "value"
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (key, entries.get(key)) for key in keys
    )


@pytest.mark.parametrize(
    ("threshold", "limit"), [(None, 64 * 2**20), ("-1", 2**20), ("200MB", 200 * 2**20)]
)
def test_broadcast_threshold_is_derived_from_session_config(spark, threshold, limit):
    session = spark.newSession()
    if threshold:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert get_broadcast_threshold(session) == limit


def test_strings_and_arrays_count_toward_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_CONF_KEY, "10000")
    keys_df = session.range(10)
    assert Lookup.store(keys_df, "id").broadcastable
    assert not Lookup.store(
        keys_df.withColumn("text", repeat(lit("x"), 2000)), "id"
    ).broadcastable
    assert not Lookup.store(
        keys_df.withColumn("numbers", array_repeat("id", 200)), "id"
    ).broadcastable


def make_skewed_df(session, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    return session.range(60_000, numPartitions=32).select(key.alias("key"))


def session_without_broadcast_joins(spark, extra_conf):
    session = spark.newSession()
    for name, value in {
        BROADCAST_CONF_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        **extra_conf,
    }.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize(
    ("hot_key", "weighted"),
    [(7, True), (7, False), (None, True), (MISSING_VALUE, False)],
)
def test_hot_key_is_spread_across_partitions(spark, hot_key, weighted):
    skewed_df = make_skewed_df(
        session_without_broadcast_joins(spark, {"spark.sql.adaptive.enabled": "false"}),
        hot_key,
    )
    value = when(col("key") != MISSING_VALUE, col("key") * 2)
    lookup_df = count_ratings(skewed_df, "key").withColumn("value", value).dropna()

    joined_df = Lookup.store(
        lookup_df if weighted else lookup_df.drop("n_ratings"), "key"
    ).attach(skewed_df, "value")
    partition_sizes = (
        joined_df.groupBy(spark_partition_id())
        .agg(count_if(col("value").eqNullSafe(value)))
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 60_000
    assert max(size for _, size in partition_sizes) < 12_000


def test_aqe_handles_skew_not_reflected_in_key_weights(spark):
    aqe_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    session = session_without_broadcast_joins(spark, aqe_conf)
    lookup = Lookup.store(
        count_ratings(session.range(60_000).toDF("key"), "key"), "key"
    )
    joined_df = lookup.attach(
        make_skewed_df(session, 7).withColumn("payload", rand(1)), "n_ratings"
    )
    totals_df = joined_df.agg(F.sum("n_ratings"), F.sum("payload"))
    assert totals_df.collect()[0][0] == 60_000
    assert "skew=true" in get_query_plan(totals_df)


def test_large_lookup_uses_more_partitions_without_sorting(shuffling_spark):
    df = shuffling_spark.range(300).selectExpr("id % 100 AS key")
    lookup = Lookup.store(count_ratings(df, "key"), "key")
    joined_df = replace(lookup, size=lookup.size._replace(n_bytes=2**30)).attach(
        df, "n_ratings"
    )
    plan = get_query_plan(joined_df)
    assert (
        "Sort" not in plan
        and plan.count("Exchange hashpartitioning") == 2
        and joined_df.rdd.getNumPartitions() == 16
    )
    assert Counter(map(tuple, joined_df.collect())) == {
        (key, 3): 3 for key in range(100)
    }
