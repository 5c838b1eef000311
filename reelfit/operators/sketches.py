"""Approximate aggregations using fixed-size sketches, so shuffle size doesn't grow with the number of users or movies."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from reelfit.operators.features import CALENDAR_KEYS, with_key_columns

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

# With this many counters, the error in a movie's count is less than 0.04% of all rows counted.
FREQUENT_ITEM_COUNTERS = 10_000


def build_monthly_sketches(ratings: DataFrame) -> DataFrame:
    """Return the row count and mergeable HyperLogLog sketches of users and movies for each UTC month."""
    by_month = with_key_columns(ratings, CALENDAR_KEYS).groupBy(*CALENDAR_KEYS)
    return by_month.agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("user_id", DISTINCT_PRECISION).alias("users"),
        hll_sketch_agg("movie_id", DISTINCT_PRECISION).alias("movies"),
    )


def rollup_distinct_counts(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up ``build_monthly_sketches`` output into distinct user and movie estimates per month, per year and for ``all``."""
    time_spans = array(
        format_string("%04d-%02d", *CALENDAR_KEYS),
        format_string("%04d", "rating_year"),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("time_span", explode(time_spans))
        .groupBy("time_span")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("movies")).alias("approx_movies"),
        )
    )


def approx_percentiles(
    df: DataFrame, group_key: str, column: str, percents: Sequence[int], count_name: str
) -> DataFrame:
    """Return the approximate percentile of ``column`` for each group and ``pct``, with the group's exact row count."""
    estimates = percentile_approx(
        column, [percent / 100 for percent in percents], RANK_ACCURACY
    )
    aggregated_df = df.groupBy(group_key).agg(
        count("*").alias(count_name), estimates.alias(column)
    )
    percentiles = inline(arrays_zip(lit(list(percents)), column)).alias("pct", column)
    return aggregated_df.select(group_key, count_name, percentiles).select(
        group_key, "pct", count_name, column
    )


def frequent_movies_by_year(ratings: DataFrame, share: float) -> DataFrame:
    """For each UTC year, return the movies whose estimated count is at least ``share`` of that year's rows."""
    n_candidates = 2 * math.ceil(1 / share)
    top_k = expr(
        f"approx_top_k(movie_id, {n_candidates}, {max(FREQUENT_ITEM_COUNTERS, 10 * n_candidates)})"
    )
    by_year = with_key_columns(ratings, ["rating_year"]).groupBy("rating_year")
    yearly_counts = by_year.agg(
        count("*").alias("year_ratings"), top_k.alias("frequent")
    )
    movie_counts = yearly_counts.select(
        "rating_year",
        inline("frequent").alias("movie_id", "approx_ratings"),
        "year_ratings",
    )
    return movie_counts.filter(col("approx_ratings") >= share * col("year_ratings"))
