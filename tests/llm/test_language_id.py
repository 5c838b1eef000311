"""Tests that code lengths match a byte-by-byte reference and identify languages. The small languages are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit

from reelfit.llm import jobs
from reelfit.llm.language_id import iter_byte_ngrams, fit_language_models
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_text_array,
    documents,
    is_held_out,
    generate_text,
    read_rows,
)

pytestmark = pytest.mark.concurrent

OTHER_SYLLABLES = "zü kro жa wy pf xé"
TRAINING_TEXTS = {
    "aa": [generate_text(1, 300), "abracadabra", "abracadabra"],
    "bb": [generate_text(2, 300, OTHER_SYLLABLES), ""],
}


def contexts(text, order):
    data = b"\xff" * order + text.encode()
    return [
        ([data[pos - depth : pos] for depth in range(order, -1, -1)], data[pos])
        for pos in range(order, len(data))
    ]


def reference_code_length(text, training_texts, order):
    context_counts, bits = defaultdict(Counter), 0
    for backoff_contexts, byte in (
        entry
        for training_text in training_texts
        for entry in contexts(training_text, order)
    ):
        for context in backoff_contexts:
            context_counts[context][byte] += 1
    for backoff_contexts, byte in contexts(text, order):
        excluded = set()
        for context in backoff_contexts:
            if candidates := {
                symbol: n
                for symbol, n in context_counts[context].items()
                if symbol not in excluded
            }:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def train_models(spark, texts_by_lang=TRAINING_TEXTS, **options):
    rows = [
        (lang_index, text)
        for lang_index, texts in enumerate(texts_by_lang.values())
        for text in texts
    ]
    docs = documents(spark, [*rows, (0, None), (9, "no language is known for this")])
    lang = get(lit(list(texts_by_lang)), col("doc_id").cast("int"))
    return fit_language_models(docs.withColumn("lang", lang), **options)


@pytest.mark.parametrize("order", [0, 3, 5])
def test_code_lengths_match_reference(spark, order):
    texts = [
        "",
        "a",
        "abracadabra!",
        generate_text(3, 40),
        generate_text(4, 40, OTHER_SYLLABLES),
        "世界\x00",
    ]
    expected = [
        [
            reference_code_length(text, training_texts, order)
            for training_texts in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    np.testing.assert_allclose(
        train_models(spark, order=order).code_lengths(to_text_array(*texts)),
        expected,
        rtol=1e-12,
    )


@pytest.mark.parametrize("max_grams", [150, 10**6])
def test_conditional_probabilities_sum_to_one(spark, max_grams):
    trees = train_models(spark, max_grams=max_grams).trees.values()
    assert (
        0
        < sum(len(level.grams) for tree in trees for level in tree.levels)
        <= max_grams
    )
    for tree in trees:
        for context in (b"abr", b"ta ", b"\xff\xff\xff", b"qqq", b"qqa"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("session", "max_grams"),
    [("spark", 900), ("shuffling_spark", 2)],
    indirect=["session"],
)
def test_models_too_large_to_broadcast_give_same_code_lengths(session, max_grams):
    docs = documents(
        session, [*EDGE_CASE_DOCUMENTS, (20, generate_text(5, 90, OTHER_SYLLABLES))]
    )
    capped_models = train_models(session, max_grams=max_grams)
    assert (
        sum(
            len(level.grams)
            for tree in capped_models.trees.values()
            for level in tree.levels
        )
        <= max_grams
    )
    actual, expected = (
        sorted(models.labelled(docs).collect(), key=str)
        for models in (capped_models, train_models(session))
    )
    assert capped_models.counts is not None and [row[0] for row in actual] == [
        row[0] for row in expected
    ]
    assert [row.found.lang for row in actual] == [row.found.lang for row in expected]
    for column in ("score", "bits_per_byte"):
        np.testing.assert_allclose(
            *([row.found[column] or 0 for row in rows] for rows in (actual, expected)),
            rtol=1e-9,
        )


@pytest.mark.parametrize("stretch", [1, 4, 9])
def test_chunked_ngrams_match_unchunked_ngrams(stretch):
    def group_ngrams_by_text(chunks):
        split_chunks = (np.split(ngrams, offsets[1:-1]) for ngrams, offsets in chunks)
        return [
            np.concatenate(text_ngrams).tolist()
            for text_ngrams in zip(*split_chunks, strict=True)
        ]

    texts = to_text_array("", "abracadabra", "", "é", "on and on")
    assert group_ngrams_by_text(
        list(iter_byte_ngrams(texts, 3, stretch))
    ) == group_ngrams_by_text(list(iter_byte_ngrams(texts, 3)))


def test_counts_are_preserved_with_millions_of_ngrams(spark):
    # Random noise, so nearly every n-gram is unique.
    noise = (
        np.random.default_rng(1)
        .integers(32, 127, 1_500_000, np.uint8)
        .tobytes()
        .decode()
    )
    levels = train_models(spark, {"aa": [noise]}).trees["aa"].levels
    assert [level.totals.sum() for level in levels] == [len(noise)] * 4
    assert sum(len(level.grams) for level in levels) > 2_000_000


def test_identify_handles_edge_cases_and_scores_full_text(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, generate_text(1, 3000) + generate_text(2, 9000, OTHER_SYLLABLES)),
    ]
    predictions = (
        documents(spark, rows)
        .select("doc_id", train_models(spark).identify("text"))
        .collect()
    )
    by_id = dict(predictions)
    assert len(predictions) == len(rows) and all(
        0 <= prediction.score <= 1 for _, prediction in predictions
    )
    assert {by_id[doc_id] for doc_id in (1, 2, 3, 7)} == {("und", 0, None)}
    assert (by_id[9].lang, by_id[20].lang) == ("aa", "bb") and by_id[6].lang != "und"


def test_ties_are_broken_alphabetically(spark):
    models = train_models(spark, {"zz": ["same"], "aa": ["same"]})
    assert documents(spark, [(1, "some")]).select(models.identify("text")).first()[0][
        :2
    ] == ("aa", 0.5)


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    true_langs = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = jobs.languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: is_held_out(doc_id, 4, 2) for doc_id in true_langs
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
