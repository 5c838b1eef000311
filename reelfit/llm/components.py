"""Distributed connected components. The graph is never collected to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from reelfit.operators.lookup import WEIGHT_COLUMN, Lookup
from reelfit.sources.scratch import checkpoint, observe_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges_df`` has the columns ``high`` and ``low``, with ``high > low``. In each iteration, every
    node takes its smallest neighbour as its parent. An edge to a parent is shortcut to the grandparent,
    and any other edge is rewired to the parents of both endpoints (Liu and Tarjan, "Simple concurrent
    labeling algorithms for connected components", 2019). Chain lengths halve in each iteration, and the
    edge count never grows. High-degree nodes are salted to mitigate skew.
    """
    edges_df = checkpoint(edges_df.select("high", "low").distinct())
    while True:
        endpoints_df = edges_df.select(
            explode(array("high", "low")).alias("node"), "low"
        )
        nodes_df = endpoints_df.groupBy("node").agg(
            F.min("low").alias("parent"), count("*").alias(WEIGHT_COLUMN)
        )
        parent_lookup = Lookup.store(nodes_df, "node")
        for endpoint in ("high", "low"):
            edges_df = parent_lookup.attach(
                edges_df.withColumn("node", col(endpoint)),
                col("parent").alias(f"above_{endpoint}"),
            )
        new_src = when(col("low") == col("above_high"), col("high")).otherwise(
            col("above_high")
        )
        rewired_df = edges_df.select(
            greatest(new_src, "above_low").alias("high"),
            least(new_src, "above_low").alias("low"),
            ((new_src != col("high")) | (col("above_low") != col("low"))).alias(
                "moved"
            ),
        )
        deduped_df = (
            rewired_df.filter("high != low")
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        deduped_df, observation = observe_metrics(deduped_df, n_moved=count_if("moved"))
        edges_df = checkpoint(deduped_df).drop("moved")
        if not observation.get["n_moved"]:
            return edges_df.toDF("node", "root")
