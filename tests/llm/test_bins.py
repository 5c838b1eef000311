"""Tests that pattern-based bin packing matches item-by-item packing and assigns every item a unique position."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfit.llm import jobs
from reelfit.llm.bins import AVLTree, best_fit_decreasing
from reelfit.llm.packing import (
    SubsetSumIndex,
    plan_packing,
    pack_documents,
    assemble_sequences,
)
from reelfit.llm.sharding import assign_shards, rebalance_plan, find_min_capacity_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    pack_token_ids,
    documents,
    generate_text,
    read_rows,
    token_ids,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 12), max_size=14)
PROPERTY_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def get_bin_loads(plan):
    return sorted(pattern.load for pattern in plan for _ in range(pattern.n_bins))


def count_item_sizes(plan):
    return Counter(
        size
        for n_bins, contents in plan
        for size, count in contents
        for _ in range(n_bins * count)
    )


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def test_avl_tree_stays_balanced_and_pops_ceiling():
    tree, keys, rng = AVLTree(), list(range(0, 4000, 2)), random.Random(1)
    for key in keys:
        tree.insert((key,), -key)
    for target in rng.choices(range(4100), k=1900):
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)
        ceiling = next((key for key in keys if key >= target), None)
        assert tree.pop_ceiling((target,)) == (
            None if ceiling is None else ((ceiling,), -ceiling)
        )
        keys = [key for key in keys if key != ceiling]


@PROPERTY_SETTINGS
@given(HISTOGRAMS, st.integers(1, 100))
def test_histogram_best_fit_matches_per_item_best_fit(histogram, capacity):
    bins = []
    for size in sorted(Counter(histogram).elements(), reverse=True):
        if feasible_loads := [load for load in bins if load + size <= capacity]:
            bins[bins.index(max(feasible_loads))] += size
        else:
            bins.append(size)
    plan = best_fit_decreasing(histogram, capacity)
    assert (get_bin_loads(plan), count_item_sizes(plan)) == (sorted(bins), histogram)


@PROPERTY_SETTINGS
@given(HISTOGRAMS, st.integers(1, 9))
def test_min_capacity_plan_respects_bin_limit(histogram, n_bins):
    plan = find_min_capacity_plan(histogram, n_bins)
    assert len(get_bin_loads(plan)) <= n_bins and count_item_sizes(plan) == histogram
    assert max(get_bin_loads(plan), default=0) <= sum(
        get_bin_loads(plan)
    ) / n_bins + max(histogram, default=0)


@PROPERTY_SETTINGS
@given(HISTOGRAMS, st.integers(40, 100))
def test_packing_plan_uses_every_piece_once(histogram, capacity):
    plan = plan_packing(histogram, capacity)
    assert (
        count_item_sizes(plan) == histogram
        and max(get_bin_loads(plan), default=0) <= capacity
    )


def reference_complement_loads(histogram, capacity, n_fillers):
    """Return the bin loads from packing one piece at a time, longest first.

    Each piece is combined with the fewest, most evenly sized pieces that fill its bin exactly.
    Pieces with no exact complement fall back to best-fit decreasing.
    """
    pieces = sorted(Counter(histogram).elements(), reverse=True)
    unmatched = Counter()
    n_full = 0
    while pieces:
        longest = pieces.pop(0)
        available = list((Counter(pieces) & Counter(3 * list(histogram))).elements())
        candidates = (
            combo for n in range(n_fillers + 1) for combo in combinations(available, n)
        )
        exact_fits = [combo for combo in candidates if longest + sum(combo) == capacity]
        unmatched[longest], n_full = unmatched[longest] + (
            not exact_fits
        ), n_full + bool(exact_fits)
        for piece in min(exact_fits, key=lambda combo: (len(combo), combo), default=()):
            pieces.remove(piece)
    return sorted(
        [capacity] * n_full + get_bin_loads(best_fit_decreasing(+unmatched, capacity))
    )


@settings(PROPERTY_SETTINGS, max_examples=50)
@given(HISTOGRAMS, st.integers(40, 100))
def test_packing_plan_matches_reference_plan_with_fewest_bins(histogram, capacity):
    plans = [
        reference_complement_loads(histogram, capacity, n_fillers)
        for n_fillers in (3, 2, 1, 0)
    ]
    assert get_bin_loads(plan_packing(histogram, capacity)) == min(plans, key=len)


def test_packing_is_no_worse_than_best_fit_on_uniform_lengths():
    histogram = Counter(random.Random(1).choices(range(1, 2049), k=20_000))
    assert len(get_bin_loads(plan_packing(histogram, 2048))) <= len(
        get_bin_loads(best_fit_decreasing(histogram, 2048))
    )


@PROPERTY_SETTINGS
@given(HISTOGRAMS, st.integers(1, 20))
def test_rebalanced_plan_cannot_be_improved_by_moving_item_to_lightest_bin(
    histogram, n_bins
):
    initial_plan = find_min_capacity_plan(histogram, n_bins)
    plan = rebalance_plan(initial_plan, n_bins)
    assert count_item_sizes(plan) == histogram and len(plan) == min(
        n_bins, sum(histogram.values())
    )
    assert all(
        min(get_bin_loads(plan)) >= pattern.load - pattern.contents[-1][0]
        and pattern.load <= max(get_bin_loads(initial_plan))
        for pattern in plan
    )


@pytest.mark.parametrize("n_texts", [17, 40, 200])
@pytest.mark.concurrent
def test_equal_size_texts_balance_shards_to_within_one_text(spark, n_texts):
    rows = [(i, f"{i:099}") for i in range(n_texts)]
    sizes = assert_valid_shards(
        assign_shards(documents(spark, rows), n_shards=16).collect(), rows
    )
    assert len(sizes) == 16 and sizes[-1] - sizes[0] <= 100


def test_subset_sum_index_tracks_available_lengths():
    index = SubsetSumIndex({2: 1, 3: 2, 7: 1, 11: 5}, capacity=20)
    index.consume({3: 2, 11: 1}, times=1)
    for n_lengths in range(4):
        sum_counts = Counter(map(sum, product([2, 7, 11], repeat=n_lengths)))
        assert index.ways[n_lengths].tolist() == [
            sum_counts[total] for total in range(21)
        ]


def test_exact_complements_beat_best_fit_and_respect_counts():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert get_bin_loads(plan_packing(histogram, 100)) == [100] * 9
    assert len(get_bin_loads(best_fit_decreasing(histogram, 100))) == 11
    assert get_bin_loads(plan_packing({50: 1}, 100)) == [50]


def test_plan_size_is_independent_of_item_count():
    histogram = {length: 10**9 + length for length in range(1, 513)}
    for plan in (plan_packing(histogram, 512), best_fit_decreasing(histogram, 512)):
        assert len(plan) < 2000
        assert sum(pattern.n_bins * pattern.load for pattern in plan) == sum(
            map(math.prod, histogram.items())
        )


def assert_valid_shards(actual, rows):
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in actual) == Counter(
        (i, len(data) + 1, zlib.crc32(data)) for i, data in contents
    )
    assert all(
        len({row.shard for row in group}) == 1
        for group in group_rows(actual, "text_crc32").values()
    )
    shards = group_rows(actual, "shard")
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return sorted(sum(row.size for row in shard) for shard in shards.values())


@pytest.mark.concurrent
def test_assigns_shards_with_fixed_capacity(shuffling_spark):
    rows = EDGE_CASE_DOCUMENTS + [(100 + i, generate_text(i, i)) for i in range(150)]
    actual = assign_shards(documents(shuffling_spark, rows), capacity=9000).collect()
    *regular_sizes, second_largest, largest = assert_valid_shards(actual, rows)
    assert (second_largest, largest) == (70_001, len(EDGE_CASE_DOCUMENTS[8][1]) + 1)
    assert max(regular_sizes) <= 9000 and len(regular_sizes) == math.ceil(
        sum(regular_sizes) / 9000
    )


@pytest.mark.concurrent
def test_skewed_duplicate_group_leaves_other_shards_balanced(spark):
    rows = [
        (i, generate_text(i, 20 + i % 50) if i % 3 else generate_text(0, 50))
        for i in range(900)
    ]
    *other_sizes, largest = assert_valid_shards(
        assign_shards(documents(spark, rows), n_shards=8).collect(), rows
    )
    assert largest == 300 * (len(generate_text(0, 50)) + 1)
    assert len(other_sizes) == 7 and other_sizes[-1] < 1.03 * other_sizes[0]


@pytest.mark.concurrent
def test_sharding_job_on_sample_documents(spark, medium_dir):
    actual = jobs.shard_assignment(spark, medium_dir).collect()
    sizes = assert_valid_shards(
        actual, read_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert len(sizes) == 16 and sizes[-1] < 1.01 * sizes[0]
    assert {(row.law, row.grown_shard) for row in actual} == {("bytes", None)}


def assert_valid_pieces(actual, rows, max_tokens):
    expected = Counter()
    for doc_id, text in rows:
        ids = token_ids(text, 0)
        stops = range(len(ids), 0, -max_tokens)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops, strict=False)):
            expected[
                doc_id,
                piece,
                start,
                stop - start,
                zlib.crc32(pack_token_ids(ids[start:stop])),
            ] += 1
    assert Counter(row[:5] for row in actual) == expected
    sequences = group_rows(actual, "sequence_id")
    for pieces in sequences.values():
        end = 0
        for piece in sorted(pieces, key=lambda row: row.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= max_tokens
    assert len(sequences) <= 1.01 * math.ceil(
        sum(row.length for row in actual) / max_tokens
    )


@pytest.mark.concurrent
def test_packs_and_assembles_edge_case_documents(spark):
    rows = EDGE_CASE_DOCUMENTS + [(100 + i, generate_text(i, i)) for i in range(150)]
    pieces_df = pack_documents(documents(spark, rows), max_tokens=256, with_ids=True)
    actual = pieces_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert_valid_pieces(actual, rows, 256)
    for piece in actual:
        sequence = sequences[piece.sequence_id]
        assert (
            zlib.crc32(sequence.ids[4 * piece.offset :][: 4 * piece.length])
            == piece.ids_crc32
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


@pytest.mark.concurrent
def test_packing_job_on_sample_documents(spark, medium_dir):
    rows = read_rows(medium_dir, "documents", "doc_id", "text")
    assert_valid_pieces(jobs.packed_pieces(spark, medium_dir).collect(), rows, 2048)
