"""Tests that grammar-based run detection matches a brute-force search over all periods. All texts are synthetic."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfit.llm import jobs, runs
from reelfit.llm.ragged import lengths_to_offsets
from reelfit.llm.runs import find_runs, find_maximal_runs, re_pair, summarize_runs
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, read_rows
from tests.plans import get_query_plan


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_repeats=4, min_words=6):
    """Find runs by brute force. Periods are tried in ascending order, so each span gets its smallest period."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(ids) // min_repeats + 1):
        starts, stops = (
            np.flatnonzero(np.diff(ids[period:] == ids[:-period], prepend=0, append=0))
            .reshape(-1, 2)
            .T
        )
        lengths = stops - starts + period
        for span in np.column_stack([starts, lengths])[
            lengths >= max(min_words, min_repeats * period)
        ].tolist():
            periods.setdefault(tuple(span), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_result(text):
    words = split_words(text)
    doc_runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in doc_runs
        for pos in range(start + period, start + length)
    }
    return (
        len(words),
        tuple(doc_runs),
        " ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ),
    )


def reference_report(doc_id, text):
    _, doc_runs, collapsed = reference_result(text)
    start, length, period = max(doc_runs, key=lambda run: run[1], default=(None,) * 3)
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in doc_runs)
    digests = (
        hashlib.sha256(content.encode()).hexdigest()
        for content in (serialized_runs, collapsed)
    )
    return (
        doc_id,
        len(doc_runs),
        start,
        length,
        period,
        length and 1000 * length // period,
        *digests,
    )


def to_block(texts):
    return np.array(
        [word for text in texts for word in text], np.int32
    ), lengths_to_offsets([len(text) for text in texts])


def assert_runs_match_reference(texts, min_repeats=4, min_words=6):
    words, offsets = to_block(texts)
    expected = [
        [offset + start, length, period]
        for offset, text in zip(offsets, texts, strict=False)
        for start, length, period in reference_runs(text, min_repeats, min_words)
    ]
    assert (
        find_maximal_runs(words, offsets, min_repeats, min_words).T.tolist() == expected
    )


def looped(parts):
    pattern, n_repeats, n_extra = parts
    return pattern * n_repeats + pattern[:n_extra]


REPETITIVE_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.tuples(inner, st.integers(1, 6), st.integers(0, 9))
    .map(looped)
    .map(lambda text: text[:600])
    | st.lists(inner, max_size=4).map(lambda parts: sum(parts, [])),
    max_leaves=12,
)


@settings(max_examples=400, deadline=None)
@given(st.lists(REPETITIVE_SEQUENCES, max_size=4), st.integers(4, 6), st.integers(1, 9))
def test_runs_match_brute_force(texts, min_repeats, min_words):
    assert_runs_match_reference([*texts, *texts[:1]], min_repeats, min_words)


def test_sequences_with_many_tandem_repeats():
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    # The two halves of this sequence collide under every polynomial hash modulo a power of two.
    thue_morse = [i.bit_count() % 2 for i in range(2**13)]
    nested = [0]
    for word in range(1, 6):
        nested = nested * 4 + [word]
    random_bits = np.random.default_rng(1).integers(0, 2, 5000).tolist()
    assert_runs_match_reference(
        [fibonacci[-1] * 4, thue_morse, thue_morse[:2048] * 4, nested, random_bits]
    )


def test_hash_collisions_do_not_change_results():
    words, offsets = to_block(
        [np.random.default_rng(2).integers(0, 2, 60).tolist() * 5 + [0] * 30]
    )
    finder = runs._RunFinder(words, 4, 6)
    colliding_finder = runs._RunFinder(words, 4, 6)
    colliding_finder._hashes[:] = 0
    for rules in re_pair(words, offsets):
        assert sorted(colliding_finder.crossing_runs(rules).T.tolist()) == sorted(
            finder.crossing_runs(rules).T.tolist()
        )


def test_million_words_with_long_runs_and_long_periods():
    n = 200_000
    words, offsets = to_block([[0] * n + [1] + [0] * n, list(range(2, n)) * 4])
    expected = [[0, n, 1], [n + 1, n, 1], [2 * n + 1, 4 * (n - 2), n - 2]]
    assert find_maximal_runs(words, offsets, 4, 6).T.tolist() == expected


def test_grammar_rules_expand_consistently_and_are_shared_by_duplicate_texts():
    text = np.random.default_rng(3).integers(0, 50, 400).tolist()
    words, offsets = to_block([text] * 100)
    passes = list(re_pair(words, offsets))
    assert sum(len(rules.used) for rules in passes) == len(words) - 100
    assert sum(len(rules.starts) for rules in passes) < len(text)
    for starts, _, stops, rule_ids, positions in passes:
        for start, stop, pos in zip(
            starts[rule_ids], stops[rule_ids], positions, strict=True
        ):
            assert np.array_equal(words[start:stop], words[pos : pos + stop - start])


@pytest.mark.concurrent
def test_find_runs_handles_edge_cases_ties_and_nested_runs(spark):
    texts = [
        "a " * 5,
        "a " * 6,
        "a b " * 3 + "a",
        "a b\n" * 4,
        "x x x x x x y é é é é é é",
        "A a " * 3 + "a " * 3,
    ]
    texts += [
        ("z " * 7 + "end\t") * 4 + "z",
        f"{generate_text(1, 50)} " + f"{generate_text(2, 3000)} " * 5,
    ]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(texts, 20))
    runs_df = find_runs(documents(spark, rows))
    actual = Counter(
        (doc_id, n_words, tuple(map(tuple, doc_runs)), collapsed)
        for doc_id, n_words, doc_runs, collapsed in runs_df.collect()
    )
    assert actual == Counter((doc_id, *reference_result(text)) for doc_id, text in rows)
    assert Counter(map(tuple, summarize_runs(runs_df).collect())) == Counter(
        reference_report(*row) for row in rows
    )


@pytest.mark.concurrent
def test_job_uses_single_scan_and_matches_brute_force(spark, small_dir):
    report = summarize_runs(jobs.periodic_runs(spark, small_dir))
    assert (
        "Exchange" not in get_query_plan(report)
        and get_query_plan(report).count("by_blocks(") == 1
    )
    expected = [
        reference_report(*row)
        for row in read_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert sorted(report.collect()) == sorted(expected) and any(
        row[1] for row in expected
    )


def test_rejects_min_repeats_below_four(spark):
    with pytest.raises(ValueError):
        find_runs(documents(spark, []), min_repeats=3)
