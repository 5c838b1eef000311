"""Compute the k-core of the bipartite user-movie rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from reelfit.operators.lookup import WEIGHT_COLUMN, Lookup, count_ratings
from reelfit.operators.profile import ENTITY_KEYS, explode_entities
from reelfit.sources.scratch import checkpoint, materialize, observe_metrics

_MEMBER_COLUMNS = ["entity", "entity_id"]

# Compact the edge table once the fraction of stored edges still in the graph falls below this threshold.
_LIVE_FRACTION = 0.9


def find_k_core(ratings: DataFrame, min_links: int) -> DataFrame:
    """Return the users and movies in the k-core for k = ``min_links``, with their degree as ``n_links``.

    Vertices with degree below ``min_links`` are pruned until none remain. Each iteration shuffles only
    the edges of the pruned vertices, to decrement their neighbours' degrees, and the edge table
    is compacted as the graph shrinks to reduce the cost of scanning it.
    """
    edges = materialize(ratings.select("user_id", "movie_id").distinct(), "links")
    vertices = count_ratings(explode_entities(edges), *_MEMBER_COLUMNS)
    n_stored_edges = None
    is_low_degree = col(WEIGHT_COLUMN) < min_links
    while True:
        vertices, observation = observe_metrics(
            vertices, n_weak=count_if(is_low_degree), n_live=F.sum(WEIGHT_COLUMN) / 2
        )
        vertices = checkpoint(vertices)
        if not observation.get["n_weak"]:
            return vertices.withColumnRenamed(WEIGHT_COLUMN, "n_links")
        n_live_edges = observation.get["n_live"]
        if n_stored_edges and n_live_edges < _LIVE_FRACTION * n_stored_edges:
            edges = materialize(
                _filter_links_by_members(vertices, edges, n_ends=2), "links"
            )
            n_stored_edges = None
        n_stored_edges = n_stored_edges or n_live_edges

        decrements = (
            explode_entities(
                _filter_links_by_members(
                    vertices.filter(is_low_degree), edges, n_ends=1
                )
            )
            .groupBy(_MEMBER_COLUMNS)
            .count()
        )
        new_degree = col(WEIGHT_COLUMN) - coalesce("count", lit(0))
        vertices = (
            vertices.filter(~is_low_degree)
            .join(decrements, _MEMBER_COLUMNS, "left")
            .select(*_MEMBER_COLUMNS, new_degree.alias(WEIGHT_COLUMN))
        )


def _filter_links_by_members(
    vertices: DataFrame, edges: DataFrame, n_ends: int
) -> DataFrame:
    """Return the edges with at least ``n_ends`` of their two endpoints in ``vertices``."""
    for entity, key in ENTITY_KEYS.items():
        entity_ids = vertices.filter(col("entity") == entity).select(
            col("entity_id").alias(key)
        )
        edges = Lookup.measure(entity_ids, key).attach(edges, lit(1).alias(entity))
    n_matched = sum(coalesce(entity, lit(0)) for entity in ENTITY_KEYS)
    return edges.filter(n_matched >= n_ends).select("user_id", "movie_id")
