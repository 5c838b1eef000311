"""Tests that near-duplicate groups match a brute-force comparison of all fingerprint pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from reelfit.llm import jobs
from reelfit.llm.components import connected_components
from reelfit.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    bucket_fingerprints,
    find_near_duplicates,
)
from reelfit.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, read_rows


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(rows):
    """Return each row's document ID, fingerprint, and the row indices in its connected component."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = {i: frozenset([i]) for i in range(len(rows))}
    for i, fingerprint in enumerate(fingerprints):
        for j in range(i):
            if (fingerprint ^ fingerprints[j]).bit_count() <= 2 and j not in groups[i]:
                merged = groups[i] | groups[j]
                groups |= dict.fromkeys(merged, merged)
    return [(doc_id, fingerprints[i], groups[i]) for i, (doc_id, _) in enumerate(rows)]


def expected_rows(rows):
    def min_doc_id(group):
        return min((rows[i][0] for i in group if rows[i][0] is not None), default=None)

    return Counter(
        (doc_id, fingerprint, min_doc_id(group))
        for doc_id, fingerprint, group in find_connected_components(rows)
    )


def make_near_duplicates(n_rows):
    """Return copies of one long text, each with a different word replaced."""
    words = generate_text(1, 1500).split()
    return [
        (100 + i, " ".join([*words[: 9 * i], "edited", *words[9 * i + 1 :]]))
        for i in range(n_rows)
    ]


def make_nearby_fingerprints(n_fingerprints, max_flips):
    rng = random.Random(max_flips)
    base_fingerprint = rng.getrandbits(63)
    flips = (
        rng.sample(range(0, 63, 3), rng.randint(0, max_flips))
        for _ in range(n_fingerprints)
    )
    return [base_fingerprint ^ sum(1 << bit for bit in bits) for bits in flips]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_comparison_matches_brute_force(radius):
    fingerprints = [
        value | value % 2 << 63 for value in make_nearby_fingerprints(300, 6)
    ]
    stops = np.repeat([1, 64, 65, 200, 300], [1, 63, 1, 135, 100])
    candidate_pairs = [(i, j) for i in range(300) for j in range(i + 1, stops[i])]
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        sorted(
            zip(
                *find_close_pairs(np.array(fingerprints, np.uint64), stops, radius),
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.concurrent
def test_oversized_buckets_are_split_without_losing_pairs(spark):
    fingerprints = sorted(set(make_nearby_fingerprints(400, 3)))
    entries = bucket_fingerprints(
        create_local_df(spark, zip(fingerprints), "node bigint"),
        radius=2,
        bucket_rows=24,
    ).collect()
    assert max(Counter((entry.mask, entry.key) for entry in entries).values()) <= 24
    buckets = {
        node: {(entry.mask, entry.key) for entry in entries if entry.node == node}
        for node in fingerprints
    }
    assert all(
        buckets[left] & buckets[right]
        for left in fingerprints
        for right in fingerprints
        if (left ^ right).bit_count() <= 2
    )


@pytest.mark.concurrent
def test_connected_components_on_chain_and_star_graphs(shuffling_spark):
    chain = random.Random(2).sample(range(1000, 1060), 60)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(500, leaf) for leaf in range(200)]
    roots = dict(
        connected_components(
            create_local_df(shuffling_spark, edges, "high bigint, low bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1001, 1060), 1000) | dict.fromkeys(
        [*range(1, 200), 500], 0
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"], indirect=True)
@pytest.mark.concurrent
def test_groups_match_reference_on_edge_cases_and_near_duplicates(session):
    rows = EDGE_CASE_DOCUMENTS + make_near_duplicates(60)
    actual = find_near_duplicates(documents(session, rows), bucket_rows=8).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == expected_rows(rows)
    assert len({row.fingerprint for row in actual if row.component_id == 100}) > 8


@pytest.mark.concurrent
def test_deduplication_keeps_one_row_per_group(spark):
    rows = EDGE_CASE_DOCUMENTS + make_near_duplicates(10)
    docs = documents(spark, rows)
    deduplicated_docs = drop_near_duplicates(docs)
    groups = {group for _, _, group in find_connected_components(rows)}
    expected = [
        min((rows[i] for i in group), key=lambda row: (row[0] is None, row[0] or 0))
        for group in groups
    ]
    assert deduplicated_docs.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_docs.collect()) == Counter(expected)


@pytest.mark.concurrent
def test_job_matches_reference_on_sample_documents(spark, small_dir):
    actual = jobs.simhash_groups(spark, small_dir).collect()
    expected = expected_rows(read_rows(small_dir, "documents", "doc_id", "text"))
    assert sorted(actual) == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
