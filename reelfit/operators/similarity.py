"""Find each movie's nearest neighbours by the cosine similarity of a model's residuals.

The similarities are the product of the user-by-movie matrix with its transpose. A self-join on the
user would shuffle one row for every pair of movies a user rated. Instead, movies are grouped into
pages and the product is split into tiles, one per pair of pages. Each tile is accumulated in a dense
array within a task, and only its top entries are emitted as rows. Nothing is sampled or capped.

To handle skew, a hot user's ratings are distributed across tiles. A hot movie's ratings are
distributed across user shards, whose partial tiles are then summed in strips of rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from reelfit.functions.matrices import (
    lists_to_matrix,
    list_lengths,
    list_values,
    top_k_per_row,
)
from reelfit.functions.metrics import SCORE_DECIMALS, round_score
from reelfit.operators.effects import MOVIE_AND_USER_KEYS, EffectModel
from reelfit.operators.lookup import Lookup
from reelfit.operators.ordering import top_n_per_group
from reelfit.operators.pages import Pages
from reelfit.operators.recommend import N_PLACES
from reelfit.operators.spread import ROWS_PER_TASK, PartitionPlan
from reelfit.session import register_pickle_by_value
from reelfit.sources.bucketed import BucketSpec
from reelfit.sources.scratch import new_scratch_path, observe_metrics

register_pickle_by_value(__name__)

MIN_COMMON_USERS = 5

# At this page size, a tile uses 64 MB of memory.
MOVIES_PER_PAGE = 2048

# Approximate number of user-movie pairs per page in each shard.
PAIRS_PER_SHARD = 5_000_000

# Norms below this threshold are floating-point noise and are treated as zero.
_NORM_EPSILON = 1e-9

_Key = tuple[pa.Scalar, ...]
_Batches = Iterator[pa.RecordBatch]

_TILE_KEYS = ("left_page", "right_page")
_PARTIAL_SUMS_SCHEMA = "left_page int, right_page int, slot bigint, sums array<double>"
_TOP_NEIGHBOURS_SCHEMA = "page int, slot int, neighbour_page int, neighbour_slot int, n_common bigint, similarity double"


def nearest_neighbours_for_model(
    model: EffectModel, train: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Run ``nearest_neighbours`` for a movie and user model, sharing one shuffle between scoring and writing."""
    plan = PartitionPlan.of(train, rows_per_task)
    df = train.select(*MOVIE_AND_USER_KEYS, "rating")
    # All rows of a user-movie pair get the same prediction, so they can be pre-aggregated to their mean.
    df = plan.thinned(
        df,
        lambda hot_df: hot_df.groupBy(*MOVIE_AND_USER_KEYS).agg(
            avg("rating").alias("rating")
        ),
    )
    user_lookup = replace(model.tables["user_id"], n_tasks=plan.n_tasks)
    scored_df = replace(model, tables={**model.tables, "user_id": user_lookup}).predict(
        plan.gathered(df)
    )
    return nearest_neighbours(scored_df, n_buckets=plan.n_tasks)


def nearest_neighbours(
    scored_df: DataFrame,
    top_n: int = N_PLACES,
    min_common_users: int = MIN_COMMON_USERS,
    movies_per_page: int = MOVIES_PER_PAGE,
    pairs_per_shard: int = PAIRS_PER_SHARD,
    n_buckets: int | None = None,
) -> DataFrame:
    """Return each movie's most similar movies, ranked by ``place``, from rows with a ``rating`` and a ``prediction``.

    Neighbours must have a positive ``similarity`` and at least ``min_common_users`` users in common.
    A user who rated a movie several times counts once, with their mean residual. The mean residuals
    are written to ``n_buckets`` buckets by user, by default one per shuffle partition.
    """
    resid = avg(col("rating") - col("prediction")).alias("resid")
    spark = scored_df.sparkSession
    mean_residuals = scored_df.groupBy("user_id", "movie_id").agg(resid)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    bucket_spec = BucketSpec(
        ["user_id"],
        min(
            n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
            max_buckets,
        ),
    )
    path = new_scratch_path(spark, "residuals")
    bucket_spec.write(mean_residuals, path)
    residuals = bucket_spec.read(spark, path, mean_residuals.schema)
    norms = residuals.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), expr("sqrt(sum(resid * resid)) AS norm")
    )
    eligible = Lookup.store(
        norms.filter(
            (col("n_ratings") >= min_common_users) & (col("norm") > _NORM_EPSILON)
        ),
        "movie_id",
    )

    pages = Pages.of(eligible.size.n_keys, movies_per_page)
    slot = row_number().over(Window.partitionBy("page").orderBy("movie_id")) - 1
    indexed_df, observation = observe_metrics(
        eligible.frame.select("*", pages.page()).withColumn("slot", slot),
        slot=F.max("slot"),
    )
    movie_lookup = Lookup.store(indexed_df, "movie_id")
    tiling = _Tiling(
        n_pages=pages.n_pages,
        side=(observation.get["slot"] or 0) + 1,
        n_shards=max(
            math.ceil(eligible.size.n_ratings / pages.n_pages / pairs_per_shard), 1
        ),
        n_places=top_n,
        min_common=min_common_users,
    )
    candidates = tiling.leaders(
        movie_lookup.attach(residuals, "page", "slot", "norm").dropna(subset="page")
    )

    slot_lookup = replace(movie_lookup, keys=("page", "slot"))
    neighbour_keys = {"page": col("neighbour_page"), "slot": col("neighbour_slot")}
    with_ids = slot_lookup.attach(candidates, "movie_id").withColumns(neighbour_keys)
    with_ids = slot_lookup.attach(with_ids, col("movie_id").alias("neighbour_id"))
    ranked = top_n_per_group(
        with_ids,
        ["movie_id"],
        [round_score("similarity").desc(), "neighbour_id"],
        top_n,
    )
    return ranked.select("movie_id", "place", "neighbour_id", "n_common", "similarity")


@dataclass(frozen=True)
class _Tiling:
    """Block layout of the similarity matrix, with movies indexed by ``page`` and a ``slot`` less than ``side``.

    The matrix is symmetric, so only the upper-triangular tiles are computed.
    """

    n_pages: int
    side: int
    n_shards: int
    n_places: int
    min_common: int

    def leaders(self, residuals: DataFrame) -> DataFrame:
        """Return each movie's top neighbours within each page."""

        def rank_tile(key: _Key, batches: _Batches) -> _Batches:
            yield from self._pick(
                key, np.arange(self.side), _multiply_tile(batches, self.side)
            )

        def compute_partial_tile(key: _Key, batches: _Batches) -> _Batches:
            rows = pa.array(
                list(_multiply_tile(batches, self.side).reshape(self.side, -1))
            )
            pages = (pa.repeat(page, self.side) for page in key[:2])
            yield pa.record_batch(
                [*pages, np.arange(self.side), rows],
                names=[*_TILE_KEYS, "slot", "sums"],
            )

        def merge_and_rank_strip(key: _Key, batches: _Batches) -> _Batches:
            slots = np.arange(key[2].as_py(), self.side, self.n_shards)
            sums = np.zeros((len(slots), 2 * self.side))
            for batch in batches:
                for slot, row in zip(
                    batch["slot"].to_pylist(),
                    lists_to_matrix(batch["sums"]),
                    strict=True,
                ):
                    sums[slot // self.n_shards] += row
            yield from self._pick(key, slots, sums.reshape(len(slots), 2, self.side))

        # The rows are small but expensive to process, so set the partition count explicitly rather than by data size.
        n_groups = self.n_shards * math.comb(self.n_pages + 1, 2)
        tiles = (
            self._contributions(residuals)
            .repartition(2 * n_groups, *_TILE_KEYS, "shard")
            .groupBy(*_TILE_KEYS, "shard")
        )
        if self.n_shards == 1:
            return tiles.applyInArrow(rank_tile, _TOP_NEIGHBOURS_SCHEMA)
        partial_sums = tiles.applyInArrow(compute_partial_tile, _PARTIAL_SUMS_SCHEMA)
        strips = partial_sums.withColumn("strip", col("slot") % self.n_shards).groupBy(
            *_TILE_KEYS, "strip"
        )
        return strips.applyInArrow(merge_and_rank_strip, _TOP_NEIGHBOURS_SCHEMA)

    def _contributions(self, residuals: DataFrame) -> DataFrame:
        """Return one row per user and tile they contribute to, with their entries for the tile's two pages.

        Array lengths are bounded by the page size. On diagonal tiles both pages are the same, so the
        right-hand arrays are null.
        """
        slot = (
            col("slot").cast("smallint" if self.side <= 2**15 else "int").alias("slot")
        )
        entry = struct(slot, (col("resid") / col("norm")).alias("value"))
        grouped = residuals.groupBy("user_id", "page").agg(
            collect_list(entry).alias("entries")
        )
        vectors = grouped.select("user_id", "page", "entries.slot", "entries.value")
        left = vectors.toDF("user_id", "left_page", "left_slots", "left_values")
        right = vectors.toDF("user_id", "right_page", "right_slots", "right_values")
        has_pair = (
            "left_page < right_page OR left_page = right_page AND size(left_slots) > 1"
        )
        null_on_diagonal = {
            name: expr(f"if(left_page < right_page, {name}, NULL)")
            for name in ("right_slots", "right_values")
        }
        upper_triangle = (
            left.join(right.hint("merge"), "user_id")
            .filter(has_pair)
            .withColumns(null_on_diagonal)
        )
        return upper_triangle.withColumn(
            "shard", pmod(xxhash64("user_id"), lit(self.n_shards))
        ).drop("user_id")

    def _pick(self, key: _Key, slots: np.ndarray, sums: np.ndarray) -> _Batches:
        """Yield the top entries of each fully aggregated row and, for off-diagonal tiles, of each column."""
        left_page, right_page = key[:2]
        on_diagonal = left_page == right_page
        similarity, n_common = sums[:, 0], sums[:, 1]
        scores = np.round(similarity, SCORE_DECIMALS)
        scores[(scores <= 0) | (n_common < self.min_common)] = -np.inf
        if on_diagonal:
            scores[np.arange(len(slots)), slots] = -np.inf

        def build_batch(
            rows: np.ndarray, columns: np.ndarray, transposed: bool
        ) -> pa.RecordBatch:
            left = [pa.repeat(left_page, len(rows)), slots[rows].astype(np.int32)]
            right = [pa.repeat(right_page, len(rows)), columns.astype(np.int32)]
            metrics = [
                n_common[rows, columns].astype(np.int64),
                similarity[rows, columns],
            ]
            return pa.record_batch(
                (right + left if transposed else left + right) + metrics,
                names=[
                    "page",
                    "slot",
                    "neighbour_page",
                    "neighbour_slot",
                    "n_common",
                    "similarity",
                ],
            )

        yield build_batch(*top_k_per_row(scores, self.n_places), transposed=False)
        if not on_diagonal:
            columns, rows = top_k_per_row(scores.T, self.n_places)
            yield build_batch(rows, columns, transposed=True)


def _multiply_tile(batches: _Batches, tile_size: int) -> np.ndarray:
    """Compute a tile's dot products and common-user counts, indexed as ``[left slot, metric, right slot]``."""
    tile = np.zeros((tile_size, 2, tile_size))
    for batch in batches:
        left_slots = list_values(batch["left_slots"])
        left_values = list_values(batch["left_values"])
        right_prefix = "left" if batch["right_slots"].null_count else "right"
        right_slots = list_values(batch[f"{right_prefix}_slots"])
        right_values = list_values(batch[f"{right_prefix}_values"])
        left_users = np.repeat(np.arange(len(batch)), list_lengths(batch["left_slots"]))
        right_lengths = list_lengths(batch[f"{right_prefix}_slots"])
        right_ends = np.cumsum(right_lengths)
        slot_order = np.argsort(left_slots, kind="stable")
        slots, starts = np.unique(left_slots[slot_order], return_index=True)
        for slot, left_idx in zip(slots, np.split(slot_order, starts[1:]), strict=True):
            users = left_users[left_idx]
            lengths = right_lengths[users]
            # Indices of all right-hand entries of the users who rated this slot's movie.
            right_idx = np.repeat(
                right_ends[users] - np.cumsum(lengths), lengths
            ) + np.arange(lengths.sum())
            paired_slots = right_slots[right_idx]
            products = (
                np.repeat(left_values[left_idx], lengths) * right_values[right_idx]
            )
            tile[slot, 0] += np.bincount(paired_slots, products, minlength=tile_size)
            tile[slot, 1] += np.bincount(paired_slots, minlength=tile_size)
    return tile
