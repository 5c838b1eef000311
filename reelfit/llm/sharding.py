"""Shard a corpus with best-fit-decreasing bin packing, keeping identical texts in the same shard."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    greatest,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    unhex,
    xxhash64,
)

from reelfit.llm.bins import BinPattern, assign, best_fit_decreasing, size_histogram
from reelfit.operators.lookup import WEIGHT_COLUMN, Lookup
from reelfit.operators.ordering import with_row_number
from reelfit.sources.scratch import materialize

# Group sizes are rounded up to this many significant bits before packing, which adds at most 0.05%.
# This keeps the number of distinct sizes below 110,000, regardless of corpus size.
_SIZE_DIGITS = 12


def assign_shards(
    docs: DataFrame, *, capacity: int | None = None, n_shards: int | None = None
) -> DataFrame:
    """Assign each row to a shard, returning ``doc_id``, ``size``, ``text_crc32`` and zero-based ``shard`` and ``slot``.

    A row's size is the UTF-8 byte length of its text plus one; null text is treated as empty. With
    ``capacity``, each shard holds at most that many bytes and best fit determines the shard count. With
    ``n_shards``, the tightest capacity that fits that many shards is used, and groups are then moved from
    the fullest shards to the lightest. Rows with identical text always share a shard: a group larger than
    the capacity gets its own, and trailing shards are empty only if there are fewer groups than shards.
    Slots within a shard are ordered by id, nulls first. Empty input returns no rows.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError("give either a positive capacity or a positive n_shards")
    content = coalesce("text", lit("")).cast("binary")
    size = octet_length(content).cast("bigint") + 1
    digest = unhex(md5(content))
    hashed_df = docs.select(
        "doc_id",
        size.alias("size"),
        crc32(content).alias("text_crc32"),
        digest.alias("digest"),
    )
    key_cols = {
        name: xxhash64(substring("digest", start, 8))
        for name, start in (("high", 1), ("low", 9))
    }
    sizes_df = materialize(hashed_df.withColumns(key_cols).drop("digest"), "sizes")

    totals_df = sizes_df.groupBy(*key_cols).agg(
        _round_up_size(F.sum("size")).alias("bulk"), count("*").alias(WEIGHT_COLUMN)
    )
    groups_df = materialize(totals_df, "groups")
    histogram = size_histogram(groups_df, "bulk")
    if capacity:
        plan = best_fit_decreasing(histogram, capacity)
    else:
        plan = rebalance_plan(find_min_capacity_plan(histogram, n_shards), n_shards)
    assigned_df = assign(groups_df, "bulk", list(key_cols), plan).select(
        *key_cols, WEIGHT_COLUMN, col("bin").cast("int").alias("shard")
    )
    sharded_df = (
        Lookup.store(assigned_df, *key_cols).attach(sizes_df, "shard").drop(*key_cols)
    )

    # The serial number is only a tiebreaker, so that the sort can spread any number of duplicate rows across tasks.
    with_serial_df = sharded_df.withColumn("serial", monotonically_increasing_id())
    sort_cols = ["shard", "doc_id", "size", "text_crc32", "serial"]
    ordered_df = with_row_number(
        materialize(with_serial_df, "shards"), sort_cols, "position"
    )
    shard_stats_df = ordered_df.groupBy("shard").agg(
        F.min("position").alias("first"), count("*").alias(WEIGHT_COLUMN)
    )
    shard_start_lookup = Lookup.store(shard_stats_df, "shard")
    slot = (col("position") - col("first")).alias("slot")
    return shard_start_lookup.attach(ordered_df, "first").select(
        "doc_id", "size", "text_crc32", "shard", slot
    )


def find_min_capacity_plan(
    histogram: Mapping[int, int], n_bins: int
) -> list[BinPattern]:
    """Return the best-fit plan for a capacity at which the items fit in ``n_bins`` bins, but not at ``capacity - 1``."""
    remaining_size = sum(size * n for size, n in histogram.items())
    remaining_bins = n_bins
    for size, n in sorted(histogram.items(), reverse=True):
        if size * remaining_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * n
        remaining_bins = remaining_bins - n
    lower_bound = max(-(-remaining_size // remaining_bins), 1)

    def is_feasible(capacity: int) -> bool:
        return (
            sum(pattern.n_bins for pattern in best_fit_decreasing(histogram, capacity))
            <= n_bins
        )

    step = 0
    while not is_feasible(lower_bound + step):
        lower_bound = lower_bound + step + 1
        step = 2 * step + 1
    return best_fit_decreasing(
        histogram,
        lower_bound
        + bisect_left(range(lower_bound, lower_bound + step), True, key=is_feasible),
    )


def rebalance_plan(plan: Sequence[BinPattern], n_bins: int) -> list[BinPattern]:
    """Balance a plan across up to ``n_bins`` bins by moving items from the fullest eligible bin to the lightest.

    Best fit leaves all its slack in the last bins. Each move narrows the gap between two bins, so the maximum
    load never increases. On return, no bin exceeds the lightest by more than its own smallest item.
    """
    bins = [Counter() for _ in range(n_bins)]
    for size_counts, pattern in zip(
        bins, (pattern for pattern in plan for _ in range(pattern.n_bins)), strict=False
    ):
        for size, n_items in pattern.contents:
            size_counts[size] += n_items
    loads = sorted(
        (BinPattern(1, size_counts.items()).load, bin_idx)
        for bin_idx, size_counts in enumerate(bins)
    )
    while True:
        target_load, target = loads[0]
        candidates = (
            entry
            for entry in reversed(loads)
            if any(size < entry[0] - target_load for size in bins[entry[1]])
        )
        if (entry := next(candidates, None)) is None:
            return [
                BinPattern(1, sorted(size_counts.items(), reverse=True))
                for size_counts in bins
                if size_counts
            ]
        source_load, source = loads.pop(bisect_left(loads, entry))
        del loads[0]
        for size in sorted(bins[source], reverse=True):
            n_moved = min(
                bins[source][size], (source_load - target_load + size - 1) // (2 * size)
            )
            if n_moved > 0:
                bins[target][size] += n_moved
                bins[source][size] -= n_moved
                source_load, target_load = (
                    source_load - n_moved * size,
                    target_load + n_moved * size,
                )
        bins[source] = +bins[source]
        insort(loads, (source_load, source))
        insort(loads, (target_load, target))


def _round_up_size(size: Column) -> Column:
    unit = F.pow(lit(2), greatest(length(F.bin(size)) - _SIZE_DIGITS, lit(0))).cast(
        "bigint"
    )
    return size + pmod(-size, unit)
