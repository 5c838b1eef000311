"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

import random
from collections import Counter
from itertools import chain, compress, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelfit.llm import jobs
from reelfit.llm.deobfuscation import (
    N_SYMBOLS,
    _to_code_points,
    _build_lattice,
    _readings_to_strings,
    code_points_to_symbols,
    viterbi,
)
from reelfit.llm.toxicity import _extract_word_features, fit_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_text_array,
    documents,
    is_held_out,
    create_labels_df,
    generate_text,
    read_rows,
)

INSULTS = ["idiot", "stupid", "loser", "worthless", "trash"]
NON_TOXIC_TEXT = "you are so good at this we all need 24 books in 2024"


def comment(seed):
    insults = random.Random(seed).sample(INSULTS, 2) if seed % 5 == 0 else []
    return " ".join([generate_text(seed, 30), *insults, NON_TOXIC_TEXT])


@pytest.fixture(scope="session")
def model(spark):
    docs_df = documents(
        spark,
        [(100 + seed, comment(seed)) for seed in range(300)] + EDGE_CASE_DOCUMENTS[:7],
    )
    return fit_toxicity_model(
        docs_df,
        create_labels_df(
            spark, [(100 + seed, int(seed % 5 == 0)) for seed in range(300)] + [(1, 0)]
        ),
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    log_probs = np.log(rng.dirichlet(np.ones(N_SYMBOLS), N_SYMBOLS**2))
    offsets = np.cumsum([0, 1, 2, 6, 3, 6, 5])
    readings = rng.choice([0, *b" abc"], (3, offsets[-1])).astype(np.uint32)
    costs = np.where(
        rng.random(readings.shape) < [[1], [0.8], [0.6]],
        -3 * rng.random(readings.shape),
        -np.inf,
    )

    def path_log_prob(start, arcs):
        total, state = 0, 0
        for position, arc in enumerate(arcs, start):
            total += costs[arc, position]
            if readings[arc, position]:
                symbol = code_points_to_symbols(readings[arc, position])
                total = total + log_probs[state, symbol]
                state = symbol and state % N_SYMBOLS * N_SYMBOLS + symbol
        return total + log_probs[state, 0]

    decoded_arcs = np.full(offsets[-1], -1)
    for positions, arcs in viterbi(
        offsets[:-1], offsets[1:], readings, costs, log_probs
    ):
        decoded_arcs[positions] = arcs
    for start, stop in zip(offsets, offsets[1:], strict=False):
        max_log_prob = max(
            path_log_prob(start, arcs)
            for arcs in product(range(3), repeat=stop - start)
        )
        assert path_log_prob(start, decoded_arcs[start:stop]) == pytest.approx(
            max_log_prob
        )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("1d10t", "idiot"),
        ("$tup1d L053R", "stupid loser"),
        ("tr@sh!!", "trash"),
        ("st*pid", "stupid"),
        ("so s t u p i d", "so stupid"),
        ("i.d.i.o.t", "idiot"),
        ("l 0 s 3 r", "loser"),
        ("wor-thless", "worthless"),
        ("looooosssser", "loser"),
        ("gooooood", "good"),
        ("We all need 24 books, in 2024.", "we all need 24 books in 2024"),
        ("a e", "a e"),
        ("idi ot", "idiot"),
        ("so w0rth less, tr ash", "so worthless trash"),
        ("so a l o s e r", "so a loser"),
        ("all need", "all need"),
        ("st" + "u" * 200 + "pid", "stupid"),
        ("  ...  ", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, written, meant):
    assert model.deobfuscator.restore_block(
        to_text_array("a", written, "b")
    ).to_pylist() == ["a", meant, "b"]


def test_deobfuscates_at_any_offset_in_long_word(model):
    obfuscated = [
        ("you," * 40)[-n_chars:] + "w0rthl3ss,you" for n_chars in range(50, 140)
    ]
    restored = model.deobfuscator.restore_block(to_text_array(*obfuscated)).to_pylist()
    assert all(text.endswith(" worthless you") for text in restored)


def test_chunked_decoding_matches_whole_word_decoding(model):
    rng = random.Random(2)
    code_points, offsets = _to_code_points(
        to_text_array(
            *("".join(rng.choices("stupidlo01$!-.", k=n)) for n in range(1, 200))
        )
    )
    readings, costs = _build_lattice(code_points, offsets)
    expected = np.zeros_like(code_points)
    for positions, arcs in viterbi(
        offsets[:-1], offsets[1:], readings, costs, model.deobfuscator.log_probs
    ):
        expected[positions] = readings[arcs, positions]
    assert _readings_to_strings(
        model.deobfuscator._decode(readings, costs, offsets), offsets
    ) == _readings_to_strings(expected, offsets)


def test_scores_match_reference_counts_and_converged_logistic_regression(spark, model):
    def extract_features(word):
        return list(
            enumerate([word, word[:4], word[:5], word[:6], word[:7], word[-5:]])
        )

    texts = ["", *map(comment, range(300))]
    labels = np.array([0, *(seed % 5 == 0 for seed in range(300))])
    word_sets = [
        set(text.split())
        for text in model.deobfuscator.restore_block(to_text_array(*texts)).to_pylist()
    ]
    counts = [
        Counter(feature for word in words for feature in extract_features(word))
        for words in word_sets
    ]
    clean_counts, toxic_counts = (
        sum(compress(counts, labels == label), Counter()) for label in (0, 1)
    )
    base_rate = toxic_counts.total() / (toxic_counts.total() + clean_counts.total())
    markers = [
        feature
        for feature, n in toxic_counts.items()
        if (0.95 / base_rate) ** n * (0.05 / (1 - base_rate)) ** clean_counts[feature]
        > 1000
    ]
    hashes = dict(
        zip(
            chain(*map(extract_features, INSULTS)),
            _extract_word_features(to_text_array(*INSULTS))[0].ravel(),
            strict=True,
        )
    )
    markers.sort(key=hashes.get)
    assert model.markers.tolist() == [hashes[marker] for marker in markers]
    assert model.deobfuscator.hidden_words == sorted(INSULTS)

    feature_matrix = np.array(
        [[doc_counts[marker] for marker in markers] for doc_counts in counts]
    )
    feature_matrix = feature_matrix / np.sqrt(
        np.maximum(feature_matrix.sum(axis=1, keepdims=True), 1)
    )
    expected = 1 / (1 + np.exp(-model.intercept - feature_matrix @ model.weights))
    scores = sorted(
        documents(spark, enumerate(texts))
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert [score for _, score in scores] == pytest.approx(expected)
    np.testing.assert_allclose(
        (expected - labels) @ feature_matrix + 0.01 * model.weights, 0, atol=5e-3
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    toxic_rows = [
        (20, "you 1d10t l0s3r"),
        (21, "so s t u p i d, traaaaash"),
        (22, f"{generate_text(1, 30_000)} w0rthl3ss idiot"),
    ]
    scores = (
        documents(spark, EDGE_CASE_DOCUMENTS + toxic_rows)
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS + toxic_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {20, 21, 22}
    assert dict(scores)[1] == dict(scores)[2] == min(score for _, score in scores)


@pytest.mark.parametrize(
    ("given", "expected"), [([], False), ([(4, 0)], False), ([(4, 1), (5, 1)], True)]
)
@pytest.mark.concurrent
def test_fit_handles_empty_or_single_class_labels(spark, given, expected):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS[:7])
    score = fit_toxicity_model(docs_df, create_labels_df(spark, given)).score("text")
    assert set(docs_df.select(score >= 0.5).collect()) == {(expected,)}


@pytest.mark.parametrize(
    ("ending", "max_labelled"), [("", 20_000), (" copy {}", 20_000), ("", 301)]
)
@pytest.mark.concurrent
def test_duplicates_of_long_toxic_text_do_not_mask_other_toxic_texts(
    spark, ending, max_labelled
):
    # A long synthetic toxic text with its own vocabulary, duplicated across a third of the labelled rows.
    long_toxic_text = (
        generate_text(1, 3000, "zu ko pf qi xa wy gre vo chu bli") + " idiot"
    )
    rows = [(seed, comment(seed), int(seed % 5 == 0)) for seed in range(300)]
    rows += [
        (doc_id, long_toxic_text + ending.format(doc_id), 1)
        for doc_id in range(1000, 1150)
    ]
    model = fit_toxicity_model(
        documents(spark, [row[:2] for row in rows]),
        create_labels_df(spark, [row[::2] for row in rows]),
        max_labelled,
    )
    held_out_df = documents(spark, [(seed, comment(seed)) for seed in range(300, 400)])
    assert {
        row.doc_id for row in held_out_df.filter(model.score("text") >= 0.5).collect()
    } == set(range(300, 400, 5))


@pytest.mark.concurrent
def test_selects_every_word_with_sufficient_evidence_as_marker(spark):
    # Thousands of synthetic insults. Each group of 30 appears in eight toxic texts.
    insult_groups = [
        " ".join(str(10**6 + 30 * group_index + offset) for offset in range(30))
        for group_index in range(100)
    ]
    texts = [
        f"{generate_text(seed, 30)} {insult_groups[seed % 100] if seed < 800 else NON_TOXIC_TEXT}"
        for seed in range(5000)
    ]
    labels_df = create_labels_df(
        spark, [(seed, int(seed < 800)) for seed in range(5000)]
    )
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    assert len(model.markers) >= 2 * 30 * len(
        insult_groups
    ), "each insult is a marker as a word and by its ending"
    assert documents(spark, enumerate(insult_groups)).filter(
        model.score("text") >= 0.5
    ).count() == len(insult_groups)


@pytest.mark.concurrent
def test_toxicity_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    true_labels = dict(read_rows(medium_dir, "labels", "doc_id", "toxic"))
    flipped_labels = [
        label ^ is_held_out(doc_id, 5, 0) for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    results = sorted(jobs.toxicity_scores(spark, medium_dir).collect())
    flipped_results = sorted(jobs.toxicity_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in flipped_results] == pytest.approx(
        [row.score for row in results]
    )
    assert all(
        row.held_out == is_held_out(row.doc_id, 5, 0)
        and row.predicted == (row.score >= 0.5)
        for row in results
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in results
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.95
    )
