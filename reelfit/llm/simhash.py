"""Near-duplicate detection with 64-bit SimHash fingerprints and bit-sliced comparison.

Fingerprints are deduplicated first, so exact duplicates add no comparison cost. The distinct ones are
bucketed using the pigeonhole principle: if the bits are split into parts, two fingerprints within Hamming
distance ``radius`` match on all but at most ``radius`` parts. Oversized buckets are split the same way on
their unmasked bits, which bounds the bucket size without missing any matching pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from reelfit.llm.bitplanes import (
    unpack_bits,
    carry_save_add,
    exceeds,
    pack_bits,
    bitwise_majority,
)
from reelfit.llm.components import connected_components
from reelfit.llm.frames import split_by_candidate_ids, row_key
from reelfit.llm.ragged import concat_ranges, run_offsets
from reelfit.llm.texts import map_text_blocks
from reelfit.operators.lookup import WEIGHT_COLUMN, Lookup
from reelfit.sources.scratch import checkpoint, materialize

SEED = 42
_ALL_LANES_MASK = np.uint64(2**64 - 1)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in
    the XXH64 of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null text and text without words have fingerprint 0.
    """

    def hash_text(content: bytes) -> np.uint64:
        words = content.lower().split()
        shifted = (
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        return bitwise_majority(
            np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        )

    def hash_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(
                map(hash_text, texts.cast(pa.large_binary()).to_pylist()), np.uint64
            ).view(np.int64)
        )

    return map_text_blocks(text, hash_block, "bigint")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_rows: int = 1024
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest
    id, or null if it has none), ``row_key``, and ``leads`` (whether the row is the component's
    representative). Exact duplicates of the representative are all flagged. Null and empty texts are linked
    like any others. ``bucket_rows`` limits how many fingerprints are compared with each other at once and
    does not affect the result. Empty input returns no rows. Each text is fingerprinted in full, which takes
    about 15 times its size in memory.
    """
    if not 0 <= radius < 32 or shingle_words < 1 or bucket_rows < 2 ** (radius + 1):
        raise ValueError(
            "need 0 <= radius < 32, shingle_words >= 1 and bucket_rows >= 2 ** (radius + 1)"
        )
    columns = [
        "doc_id",
        row_key().alias("row_key"),
        fingerprint("text", shingle_words).alias("node"),
    ]
    fingerprints_df = materialize(docs.select(*columns), "fingerprints")

    buckets_df = bucket_fingerprints(
        checkpoint(fingerprints_df.select("node").distinct()), radius, bucket_rows
    )
    sorted_df = buckets_df.repartition("mask", "key").sortWithinPartitions(
        "mask", "key", "node"
    )
    edges_df = sorted_df.mapInArrow(
        partial(_find_bucket_links, radius=radius), "high bigint, low bigint"
    )
    root_lookup = Lookup.measure(connected_components(edges_df), "node")
    fingerprints_df = root_lookup.attach(fingerprints_df, "root").withColumn(
        "root", coalesce("root", "node")
    )

    representative = F.min(struct(isnull("doc_id"), "doc_id", "row_key"))
    components_df = fingerprints_df.groupBy("root").agg(
        representative["doc_id"].alias("first_id"),
        representative["row_key"].alias("first_key"),
        count("*").alias(WEIGHT_COLUMN),
    )
    representative_lookup = Lookup.store(
        components_df.filter(col(WEIGHT_COLUMN) > 1), "root"
    )
    return representative_lookup.attach(
        fingerprints_df, "first_id", "first_key"
    ).select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("first_id", "doc_id").alias("component_id"),
        "row_key",
        coalesce(col("first_key") == col("row_key"), lit(True)).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, the one with the smallest id, preserving all columns.

    A text is shuffled only if its id may match a row that must be dropped. Empty input returns no rows.
    """
    counts_df = (
        find_near_duplicates(docs, shingle_words, radius)
        .groupBy("doc_id", "row_key", "leads")
        .count()
    )
    duplicates_df = materialize(counts_df.filter("NOT leads OR count > 1"), "contested")
    candidates_df, passthrough_df = split_by_candidate_ids(docs, duplicates_df)
    keyed_df = candidates_df.select(
        row_key().alias("row_key"), struct("*").alias("row")
    )
    # Spark also applies this filter within each task before the shuffle, so duplicates of one row don't cause skew.
    row_num = row_number().over(
        Window.partitionBy("row_key").orderBy(xxhash64(col("row").cast("string")))
    )
    deduped_df = keyed_df.withColumn("copy_no", row_num).filter("copy_no = 1")
    return passthrough_df.union(
        deduped_df.join(
            duplicates_df.filter("NOT leads"), "row_key", "left_anti"
        ).select("row.*")
    )


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i < j < stops[i]`` whose fingerprints are within Hamming distance ``radius``.

    Blocks of 64 fingerprints are stored as 64 bit planes, so a single operation compares one bit
    of a fingerprint against a whole block. Carry-save counters accumulate two planes per step, and a
    block is pruned once all its distances exceed the radius.
    """
    lanes = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    planes = pack_bits(lanes.T).reshape(64, -1)
    query_indices = np.flatnonzero(stops > np.arange(1, len(fingerprints) + 1))
    first_block = (query_indices + 1) // 64
    n_blocks = (stops[query_indices] - 1) // 64 - first_block + 1
    query, block = np.repeat(query_indices, n_blocks), concat_ranges(
        first_block, n_blocks
    )
    lane_mask = _ALL_LANES_MASK << (query + 1 - 64 * block).clip(min=0).view(np.uint64)
    lane_mask &= _ALL_LANES_MASK >> (64 * block + 64 - stops[query]).clip(min=0).view(
        np.uint64
    )

    distances = [np.zeros_like(lane_mask) for _ in range(max(radius.bit_length(), 1))]
    for bit in range(0, 64, 2):
        query_bits = fingerprints[query]
        differences = (
            planes[plane_idx][block] ^ (query_bits >> plane_idx & 1) * _ALL_LANES_MASK
            for plane_idx in (bit, bit + 1)
        )
        distances[0], carry = carry_save_add(distances[0], *differences)
        for digit in range(1, len(distances)):
            distances[digit], carry = distances[digit] ^ carry, distances[digit] & carry
        lane_mask &= ~(carry | exceeds(distances, radius))
        active = np.flatnonzero(lane_mask)
        query, block, lane_mask, *distances = (
            column[active] for column in (query, block, lane_mask, *distances)
        )
    match_idx, lane = np.nonzero(unpack_bits(lane_mask))
    return query[match_idx], 64 * block[match_idx] + lane


def bucket_fingerprints(
    nodes_df: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return ``node``, ``mask`` and ``key`` rows such that any two nodes within ``radius`` share a (mask, key) bucket."""

    def assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
        return df.select("node", explode(masks).alias("mask")).withColumn(
            "key", expr("node & mask")
        )

    entries_df = assign_buckets(nodes_df, _refine_masks(0, radius, radius + 2))
    finalized_dfs = []
    while True:
        bucket_sizes_df = entries_df.groupBy("mask", "key").agg(
            count("*").alias(WEIGHT_COLUMN)
        )
        oversized_lookup = Lookup.store(
            bucket_sizes_df.filter(col(WEIGHT_COLUMN) > bucket_rows), "mask", "key"
        )
        if not oversized_lookup.size.n_keys:
            return reduce(DataFrame.unionByName, finalized_dfs, entries_df)
        flagged_df = oversized_lookup.attach(entries_df, WEIGHT_COLUMN)
        finalized_dfs.append(
            flagged_df.filter(isnull(WEIGHT_COLUMN)).drop(WEIGHT_COLUMN)
        )
        masks = [
            row.mask
            for row in oversized_lookup.frame.select("mask").distinct().collect()
        ]
        refined_masks = create_map(
            *(
                c
                for mask in masks
                for c in (
                    _signed_long_lit(mask),
                    _refine_masks(mask, radius, radius + 1),
                )
            )
        )
        entries_df = checkpoint(
            assign_buckets(
                flagged_df.filter(isnotnull(WEIGHT_COLUMN)), refined_masks[col("mask")]
            )
        )


def _refine_masks(mask: int, radius: int, n_parts: int) -> Column:
    """Split the bits outside ``mask`` into parts and return every extension of the mask by all but ``radius`` parts."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    parts = [sum(free_bits[part::n_parts]) for part in range(n_parts)]
    return array(
        *(
            _signed_long_lit(mask | sum(subset))
            for subset in combinations(parts, n_parts - radius)
        )
    )


def _signed_long_lit(bits: int) -> Column:
    return lit((bits + 2**63) % 2**64 - 2**63).cast("bigint")


def _find_bucket_links(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sorted bucket entries. Each batch's last bucket is buffered, as it may continue in the next."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [pending, [batch[name].to_numpy() for name in ("mask", "key", "node")]]
        )
        complete, pending = np.hsplit(entries, [run_offsets(*entries[:2])[-2]])
        yield _spanning_links(*complete, radius)
    yield _spanning_links(*pending, radius)


def _spanning_links(
    masks: np.ndarray, keys: np.ndarray, nodes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return at most one edge per entry, pointing to the smallest fingerprint reachable within its bucket."""
    offsets = run_offsets(masks, keys)
    left, right = find_close_pairs(
        nodes.view(np.uint64), np.repeat(offsets[1:], np.diff(offsets)), radius
    )
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"high": nodes[non_roots], "low": nodes[root[non_roots]]})
