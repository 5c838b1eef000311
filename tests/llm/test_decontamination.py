"""Tests for benchmark contamination detection against a brute-force sliding-window search. All items are synthetic."""

import math
import random
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
import regex

from reelfit.llm import jobs
from reelfit.llm.bitplanes import bitwise_majority
from reelfit.llm.decontamination import (
    BenchmarkPage,
    HammingIndex,
    BenchmarkItem,
    Matching,
    detect_contamination,
    decontaminate,
    find_leaks,
    shingle_jaccard,
    window_fingerprints,
)
from reelfit.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_text_array,
    documents,
    generate_text,
    read_rows,
)
from tests.work import measure

BENCHMARK_ITEMS = [
    BenchmarkItem(i, generate_text(500 + i, n_words))
    for i, n_words in enumerate([14, 15, 37, 38, 60, 150])
]
JACCARD_MATCHING = Matching(measure=shingle_jaccard)


def shingles(text):
    words = regex.findall(r"[\pL\pM\pN]+", text.lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def max_window_jaccard(text, item):
    doc_shingles = shingles(text)
    item_counts = Counter(shingles(item))
    windows = (
        Counter(doc_shingles[start : start + item_counts.total()])
        for start in range(max(len(doc_shingles) - item_counts.total() + 1, 1))
    )
    return max(
        (window & item_counts).total() / (window | item_counts).total()
        for window in windows
    )


def max_window_coverage(text, item):
    doc_shingles = shingles(text)
    item_shingles = shingles(item)
    windows = (
        set(doc_shingles[start : start + len(item_shingles)])
        for start in range(max(len(doc_shingles) - len(item_shingles) + 1, 1))
    )
    matches = (
        [pos for pos, shingle in enumerate(item_shingles) if shingle in window]
        for window in windows
    )
    return max(
        len({pos + offset for pos in positions for offset in range(5)})
        for positions in matches
    ) / (len(item_shingles) + 4)


def search_in_pages(data_dir, page_bytes, spark, _):
    docs, benchmark = (
        jobs.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    find_leaks(docs, benchmark, Matching(page_bytes=page_bytes)).collect()


@pytest.mark.parametrize(
    ("n_removed", "added"), [(1, ["edited"]), (1, []), (0, ["edited"])]
)
def test_finds_sample_items_after_single_word_edit(medium_dir, n_removed, added):
    items = [
        BenchmarkItem(*row)
        for row in read_rows(medium_dir, "benchmark", "item_id", "text")
    ]
    rng, texts = random.Random(1), []
    for i, item in enumerate(items * 4):
        words = item.text.split()
        pos = rng.randrange(len(words))
        words[pos : pos + n_removed] = added
        texts.append(" ".join([generate_text(i, 30), *words, generate_text(i + 1, 30)]))
    results = BenchmarkPage(items, Matching()).search(to_text_array(*texts)).to_pylist()
    for item, text, matches in zip(items * 4, texts, results, strict=True):
        expected = [(item.item_id, pytest.approx(max_window_coverage(text, item.text)))]
        assert [(match["item_id"], match["similarity"]) for match in matches] in (
            [],
            expected,
        )
    assert sum(map(bool, results)) >= 0.95 * len(texts)
    assert (
        BenchmarkPage(items, Matching(screen=False))
        .search(to_text_array(*texts))
        .to_pylist()
        == results
    )


@pytest.mark.concurrent
def test_additional_pages_do_not_rescan_corpus(medium_dir, tmp_path):
    (metrics,) = measure(
        {"pages": partial(search_in_pages, medium_dir, 4000)}, tmp_path
    ).values()
    n_docs = len(read_rows(medium_dir, "documents", "doc_id"))
    rows_scanned = list(map(sum, metrics.scanned.values()))
    assert rows_scanned.count(n_docs) == 1 and sorted(rows_scanned)[-2] < n_docs / 4


def test_sliding_fingerprints_match_per_window_computation():
    hashes = np.random.default_rng(1).integers(0, 2**64, 150, np.uint64)
    fingerprints_by_size = dict(
        window_fingerprints(hashes, [1, 2, 3, 8, 9, 31, 64, 150, 151])
    )
    assert list(fingerprints_by_size) == [1, 2, 3, 8, 9, 31, 64, 150]
    for size, fingerprints in fingerprints_by_size.items():
        assert fingerprints.tolist() == [
            bitwise_majority(hashes[start : start + size])
            for start in range(151 - size)
        ]


@pytest.mark.parametrize("radius", [0, 2, 3, 6, 11, 13, 14, 16])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n))
        for n in range(radius + 3)
        for _ in range(160)
    ]
    queries = [rng.choice(indexed) ^ mask for mask in flip_masks]
    actual = HammingIndex(np.array(indexed, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    expected = {
        (i, j)
        for i, a in enumerate(queries)
        for j, b in enumerate(indexed)
        if (a ^ b).bit_count() <= radius
    }
    assert set(zip(*actual, strict=True)) == expected


def test_edited_passages_match_with_exact_similarity_and_high_recall():
    rng = random.Random(3)
    texts = []
    true_similarities = []
    items = [BenchmarkItem(i, generate_text(i, 120)) for i in range(60)]
    for item_id, item_text, _ in items:
        words = item_text.split()
        for pos in rng.sample(range(120), 1 + item_id % 4):
            words[pos] = "edited"
        texts.append(
            f"{generate_text(100 + item_id, 40)} {' '.join(words)} {generate_text(200 + item_id, 40)}"
        )
        true_similarities.append(max_window_jaccard(texts[-1], item_text))
    results = (
        BenchmarkPage(items, JACCARD_MATCHING).search(to_text_array(*texts)).to_pylist()
    )
    for item_id, matches in enumerate(results):
        for match in matches:
            window = texts[item_id].split()[match["first_word"] :][: match["n_words"]]
            assert match["item_id"] == item_id
            assert (
                0.8
                <= match["similarity"]
                == pytest.approx(
                    max_window_jaccard(" ".join(window), items[item_id][1])
                )
            )
    assert (
        0.9 * sum(value >= 0.8 for value in true_similarities)
        <= sum(map(bool, results))
        < len(texts)
    )
    assert (
        BenchmarkPage(items, replace(JACCARD_MATCHING, screen=False))
        .search(to_text_array(*texts))
        .to_pylist()
        == results
    )


def test_recall_is_high_just_above_similarity_threshold():
    items = [BenchmarkItem(i, generate_text(i, 52)) for i in range(300)]
    texts = []
    for item in items:
        words = item.text.split()
        texts.append(" ".join(["before", *words[:25], "edited", *words[26:], "after"]))
    assert all(
        0.8 <= max_window_jaccard(text, item.text) < 0.82
        for text, item in zip(texts, items, strict=True)
    )
    results = (
        BenchmarkPage(items, JACCARD_MATCHING).search(to_text_array(*texts)).to_pylist()
    )
    assert (
        np.mean(
            [
                [match["item_id"] for match in matches] == [i]
                for i, matches in enumerate(results)
            ]
        )
        > 0.93
    )


@pytest.mark.parametrize(
    ("session", "page_bytes"),
    [("spark", 2**20), ("shuffling_spark", 6000)],
    indirect=["session"],
)
@pytest.mark.concurrent
def test_common_shingles_are_downweighted_regardless_of_page_size(session, page_bytes):
    prefix = generate_text(1, 60)
    items = [(i, f"{prefix} own{i} {generate_text(10 + i, 4)}") for i in range(30)]
    texts = [
        f"{prefix} {generate_text(99, 5)}",
        items[7][1],
        " ".join(["edited", *items[8][1].split()[1:]]),
    ]
    assert max_window_jaccard(texts[0], items[0][1]) > 0.8
    benchmark = create_local_df(session, items, "item_id bigint, text string")
    leaks = find_leaks(
        documents(session, enumerate(texts)),
        benchmark,
        replace(JACCARD_MATCHING, page_bytes=page_bytes),
    )
    # All 30 items share the prefix's 56 shingles and have 5 unique ones. The edit replaces a shared one with a new one.
    shared_weight = math.log(2) / math.log(31)
    expected = {(1, 7): 1, (2, 8): (55 * shared_weight + 5) / (56 * shared_weight + 6)}
    assert {
        (row.doc_id, row.item_id): row.similarity for row in leaks.collect()
    } == pytest.approx(expected)


@pytest.mark.parametrize("screen", [False, True])
def test_finds_passage_at_any_offset_but_not_across_documents(screen):
    page = BenchmarkPage(BENCHMARK_ITEMS, Matching(screen=screen))
    words = BENCHMARK_ITEMS[3][1].split()
    assert page.search(
        to_text_array(" ".join(words[:19]), " ".join(words[19:]))
    ).to_pylist() == [[], []]
    for offset in (0, 1, 15_990, 16_000):
        _, (match,) = page.search(
            to_text_array("", f"{generate_text(1, offset)} {BENCHMARK_ITEMS[3][1]}")
        ).to_pylist()
        assert match == {
            "item_id": 3,
            "first_word": offset,
            "n_words": 38,
            "similarity": 1,
        }


@pytest.mark.parametrize(
    ("session", "page_bytes"),
    [("spark", 2**20), ("shuffling_spark", 1500)],
    indirect=["session"],
)
@pytest.mark.concurrent
def test_detects_and_removes_contamination_among_edge_case_documents(
    session, page_bytes
):
    contaminated = [
        (20, BENCHMARK_ITEMS[0][1]),
        (20, BENCHMARK_ITEMS[0][1]),
        (21, f"{generate_text(1, 30_000)} {BENCHMARK_ITEMS[1][1].upper()}"),
        (
            22,
            "“"
            + BENCHMARK_ITEMS[2][1].replace(" ", " —\n")
            + f"” {BENCHMARK_ITEMS[4][1]} end",
        ),
        (23, " ".join(BENCHMARK_ITEMS[5][1].split()[3:-3])),
        (24, "They said: a short item!"),
        (None, BENCHMARK_ITEMS[0][1]),
        (13, BENCHMARK_ITEMS[3][1]),
    ]
    items = [
        *(item[:2] for item in [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0]]),
        (None, "A short item"),
        (7, None),
        (8, ""),
        (9, "?!"),
    ]
    benchmark = create_local_df(session, items, "item_id bigint, text string")
    matching = Matching(page_bytes=page_bytes)
    docs = documents(session, EDGE_CASE_DOCUMENTS + contaminated)
    pairs = Counter(
        map(
            tuple,
            find_leaks(docs, benchmark, matching).select("doc_id", "item_id").collect(),
        )
    )
    assert pairs == Counter(
        [(20, 0), (21, 1), (22, 2), (22, 4), (23, 5), (24, None), (None, 0), (13, 3)]
    )
    flags = Counter(
        row[:2] for row in detect_contamination(docs, benchmark, matching).collect()
    )
    assert flags == Counter(
        (row[0], row in contaminated) for row in EDGE_CASE_DOCUMENTS + contaminated
    )
    clean_df = decontaminate(docs, benchmark, matching)
    assert (clean_df.columns, Counter(row[:2] for row in clean_df.collect())) == (
        docs.columns,
        Counter(EDGE_CASE_DOCUMENTS),
    )


@pytest.mark.concurrent
def test_contamination_job_on_sample_documents(spark, medium_dir):
    items = [
        (item, set(shingles(item)))
        for (item,) in read_rows(medium_dir, "benchmark", "text")
    ]
    expected = {}
    for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text"):
        doc_shingles = set(shingles(text))
        expected[doc_id] = sum(
            max_window_coverage(text, item) >= 0.8
            for item, item_shingles in items
            if doc_shingles & item_shingles
        )
    assert (
        dict(
            jobs.benchmark_contamination(spark, medium_dir)
            .select("doc_id", "n_items")
            .collect()
        )
        == expected
    )
    assert any(expected.values())
