"""Tests for the quality rules and the quality classifier. The low-quality texts are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from reelfit.llm import jobs
from reelfit.llm.frames import sample_labelled_docs
from reelfit.llm.jobs_sql import BASE_RULES_SQL
from reelfit.llm.quality_model import (
    TEXT_STATISTICS,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic,
    compute_text_statistics,
)
from reelfit.llm.quality_rules import apply_rules, fit_log_ratios
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_text_array,
    documents,
    is_held_out,
    create_labels_df,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.plans import get_query_plan


def make_low_quality_text(seed):
    return " | ".join(generate_text(seed, 30 + seed % 40).upper().split()) + "!!"


MIXED_QUALITY_DOCS = [
    (
        100 + seed,
        generate_text(seed, 30 + seed) if seed % 3 else make_low_quality_text(seed),
    )
    for seed in range(90)
]


@pytest.mark.concurrent
def test_base_rules_match_sql_on_edge_cases(spark, tmp_path):
    phrase = "a b c d e f g h"
    boundary_texts = [
        f"{phrase} {phrase}",
        f"{phrase} i x {phrase} i {generate_text(1, 40)}",
        *(f"{phrase} {generate_text(2, n)} {phrase}" for n in (37, 38)),
    ]
    boundary_texts += [
        "a " * 8,
        "a " * 9,
        generate_text(3, 19),
        generate_text(3, 20),
        f"{phrase} {phrase.upper()}",
    ]
    data_dir = write_corpus(
        tmp_path, EDGE_CASE_DOCUMENTS + list(enumerate(boundary_texts, 20))
    )
    verdicts = jobs.quality_verdicts(spark, data_dir)
    assert_same_rows(
        verdicts.drop("kept", "log_ratio").toArrow(), run_sql(BASE_RULES_SQL, data_dir)
    )
    assert verdicts.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


@pytest.mark.concurrent
def test_log_ratios_match_reference_ngram_counts(spark):
    def ngrams(text):
        return [*text.split(), *zip(text.split(), text.split()[1:], strict=False)]

    raw_rows = [(1, "a b c a b"), (2, "x x x y"), (3, "a b y"), (4, "c")]
    trusted_counts, raw_counts = (
        Counter(ngram for _, text in rows for ngram in ngrams(text))
        for rows in (raw_rows[:1], raw_rows)
    )
    scale = trusted_counts.total() / raw_counts.total()
    weights = {
        ngram: math.log((trusted_counts[ngram] + 1) / (n * scale + 1))
        for ngram, n in raw_counts.items()
    }
    ratios = fit_log_ratios(
        documents(spark, raw_rows[:1]),
        documents(spark, [*raw_rows, (5, None)]),
        smoothing=1,
    )
    actual = dict(
        apply_rules(documents(spark, raw_rows), ratios)
        .select("doc_id", "log_ratio")
        .collect()
    )
    expected = {
        doc_id: np.mean([weights[ngram] for ngram in ngrams(text)])
        for doc_id, text in raw_rows
    }
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.concurrent
def test_rules_job_avoids_python_udfs_and_shuffles_and_matches_labels(
    spark, medium_dir
):
    verdicts = jobs.quality_verdicts(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(verdicts))
    table = verdicts.toArrow()
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    assert_same_rows(
        table.drop_columns(["kept", "log_ratio"]), run_sql(BASE_RULES_SQL, medium_dir)
    )
    passed_base_rules = [row for row in table.to_pylist() if not row["base_failed"]]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["kept"] == label
                    for row in passed_base_rules
                    if labels.get(row["doc_id"]) == label
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"], indirect=True)
@pytest.mark.concurrent
def test_balancing_keeps_languages_underrepresented_in_trusted_set(session):
    syllables = ["ta ne ri", "zu ko pf", "qi xa wy"]
    clean_rows = [(i, generate_text(i, 150, syllables[i % 3])) for i in range(180)]
    docs = documents(
        session,
        clean_rows + [(300 + 3 * i, make_low_quality_text(i)) for i in range(10)],
    )
    docs = docs.withColumn("lang", expr("array('aa', NULL, 'cc')[doc_id % 3]"))
    # The trusted set has all clean texts of the first language, a sixth of the second, and none of the third.
    trusted_docs = docs.filter(
        "(doc_id % 3 = 0 AND doc_id < 180) OR (doc_id % 3 = 1 AND doc_id < 30)"
    )

    def get_kept_ids(**options):
        return {
            row.doc_id
            for row in apply_rules(
                docs, fit_log_ratios(trusted_docs, docs, **options)
            ).collect()
            if row.kept
        }

    assert get_kept_ids() < get_kept_ids(balance_by="lang") == set(range(180))


@pytest.mark.parametrize("junk_lang", ["zz", None])
@pytest.mark.concurrent
def test_rejects_junk_only_language_and_keeps_unlabelled_language(
    spark, tmp_path, junk_lang
):
    texts = [
        generate_text(seed, 150, "ta ne ri" if seed < 60 else "qi xa wy")
        for seed in range(90)
    ]
    texts += [make_low_quality_text(seed) for seed in range(30)]
    docs = {
        "doc_id": range(120),
        "text": texts,
        "lang": ["aa"] * 60 + ["bb"] * 30 + [junk_lang] * 30,
    }
    labels = {"doc_id": [*range(40), *range(90, 95)], "quality": [1] * 40 + [0] * 5}
    for name, columns in (("documents", docs), ("labels", labels)):
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    assert {
        row.doc_id
        for row in jobs.quality_verdicts(spark, str(tmp_path)).collect()
        if row.kept
    } == set(range(90))


@pytest.mark.concurrent
def test_few_negative_labels_do_not_reject_language_without_positive_labels(
    spark, medium_dir, tmp_path
):
    languages = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    labels = read_rows(medium_dir, "labels", "doc_id", "quality")
    french_negatives = [
        (doc_id, label)
        for doc_id, label in labels
        if languages[doc_id] == "fr" and label == 0
    ]

    def compute_keep_rate(n_negatives):
        data_dir = tmp_path / str(n_negatives)
        data_dir.mkdir()
        (data_dir / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
        ids, quality = zip(
            *(row for row in labels if languages[row[0]] != "fr"),
            *french_negatives[:n_negatives],
            strict=True,
        )
        pq.write_table(
            pa.table({"doc_id": ids, "quality": quality}), data_dir / "labels.parquet"
        )
        verdicts = (
            jobs.quality_verdicts(spark, str(data_dir))
            .filter("NOT base_failed")
            .collect()
        )
        return np.mean([row.kept for row in verdicts if languages[row.doc_id] == "fr"])

    assert (
        min(compute_keep_rate(1), compute_keep_rate(2))
        >= 0.98 * compute_keep_rate(0)
        > 0.85
    )


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS] + [
        "Go go go 42!\nGo go go 42!\n| é"
    ]
    batch_stats = compute_text_statistics(to_text_array(*texts))
    np.testing.assert_array_equal(
        batch_stats,
        np.vstack([compute_text_statistics(to_text_array(text)) for text in texts]),
    )
    fractions = dict(zip(TEXT_STATISTICS[2:], batch_stats[-1, 2:] ** 2, strict=True))
    assert fractions == pytest.approx(
        {
            "capitals": 2 / 21,
            "digits": 4 / 21,
            "punctuation": 0,
            "exclamations": 2 / 21,
            "symbols": 1 / 21,
        }
        | {
            "non_ascii": 2 / 21,
            "non_words": 0.1,
            "lines_per_word": 0.3,
            "doubled_words": 0.2,
        }
        | {"repeated_words": 0.5, "repeated_pairs": 0.3, "repeated_lines": 1 / 3}
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(2)
    scores = rng.integers(0, 15, 120).astype(float)
    outcomes = (rng.random(120) < scores / 15).astype(float)

    def mean_outcome(low, high):
        return outcomes[(scores >= low) & (scores <= high)].mean()

    expected = [
        max(
            min(mean_outcome(low, high) for high in range(score, 15))
            for low in range(score + 1)
        )
        for score in range(15)
    ]
    np.testing.assert_allclose(
        np.interp(range(15), *fit_isotonic(scores, outcomes)), expected
    )


@pytest.mark.concurrent
def test_aggregated_normal_equations_match_ridge_solution(spark):
    labels = [(doc_id, int("|" not in text)) for doc_id, text in MIXED_QUALITY_DOCS]
    model = fit_quality_model(
        documents(spark, MIXED_QUALITY_DOCS + EDGE_CASE_DOCUMENTS),
        create_labels_df(spark, labels),
        n_features=40,
    )
    features = model.features(
        compute_text_statistics(
            to_text_array(*(text for _, text in MIXED_QUALITY_DOCS))
        )
    )
    expected = np.linalg.solve(
        features.T @ features + 0.01 * np.eye(40),
        features.T @ [label for _, label in labels],
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-9)

    eval_rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, generate_text(999, 70)),
        (21, make_low_quality_text(999)),
    ]
    scores = documents(spark, eval_rows).select("doc_id", model.score("text")).collect()
    assert len(scores) == len(eval_rows) and all(0 <= score <= 1 for _, score in scores)
    assert [round(dict(scores)[doc_id], 1) for doc_id in (1, 2, 3, 20, 21)] == [
        0,
        0,
        0,
        1,
        0,
    ]


@pytest.mark.parametrize(
    ("given", "expected"), [([], 1), ([(100, 0), (101, 0)], 0), ([(100, 1)], 1)]
)
@pytest.mark.concurrent
def test_single_class_or_empty_labels_give_constant_score(spark, given, expected):
    model = fit_quality_model(
        documents(spark, MIXED_QUALITY_DOCS), create_labels_df(spark, given)
    )
    assert {
        score
        for (score,) in documents(spark, MIXED_QUALITY_DOCS)
        .select(model.score("text"))
        .collect()
    } == {expected}


@pytest.mark.concurrent
def test_labelled_sample_is_bounded_and_excludes_null_or_conflicting_labels(spark):
    docs = documents(
        spark, [*[(1, "b")] * 50, (1, "a"), (2, "c"), (3, "d"), (4, "e"), (None, "f")]
    )
    labels = create_labels_df(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (2, None),
            (3, 0),
            (3, 1),
            (4, None),
            (None, 1),
            (5, 1),
        ],
    )
    assert sorted(sample_labelled_docs(docs, labels, 2, docs.text).collect()) == [
        (0, "c"),
        (1, "a"),
    ]
    assert sample_labelled_docs(docs, labels, 1, docs.text).count() == 1


@pytest.mark.concurrent
def test_classifier_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    predictions = jobs.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id, 4, 2)
        and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9
