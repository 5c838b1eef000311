"""Tests that the GRU matches a token-by-token reference, learns from context, and gives normalized probabilities."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from reelfit.llm import jobs
from reelfit.llm.gru import END_SYMBOL, Network, NetworkShape, Trainer
from reelfit.llm.jobs_sql import UNIGRAM_SCORES_SQL
from reelfit.llm.lm_scoring import TrainingConfig, score_documents, join_word_counts
from reelfit.llm.ragged import lengths_to_offsets
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    is_held_out,
    generate_text,
    read_rows,
    write_corpus,
)

SHAPE = NetworkShape(n_hidden=3, n_classes=2, class_size=4)
NETWORK = Network(SHAPE, np.random.default_rng(1).normal(size=SHAPE.n_parameters))


def make_random_documents(lengths):
    offsets = lengths_to_offsets(np.array(lengths))
    symbols = (
        np.random.default_rng(2)
        .integers(1, SHAPE.n_symbols, offsets[-1])
        .astype(np.uint16)
    )
    symbols[offsets[1:] - 1] = END_SYMBOL
    return symbols, offsets


def reference_log_likelihood(network, symbols):
    layers = SHAPE.layers(network.parameters)
    state = np.zeros(3)
    total = 0
    for prev_symbol, symbol in zip([END_SYMBOL, *symbols], symbols, strict=False):
        input_proj = layers.inputs[prev_symbol].reshape(3, 3)
        hidden_proj = (layers.recurrent @ state).reshape(3, 3)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        for weights, target in (
            (layers.classes, symbol // 4),
            (layers.members[symbol // 4], symbol % 4),
        ):
            exp_logits = np.exp(weights @ [*state, 1])
            total += np.log(exp_logits[target] / exp_logits.sum())
    return total


def test_hidden_state_persists_across_windows_and_resets_between_documents():
    symbols, offsets = make_random_documents([1, 9000, 4, 700, 700, 1, 2])
    expected = [
        reference_log_likelihood(NETWORK, doc_symbols)
        for doc_symbols in np.split(symbols, offsets[1:-1])
    ]
    np.testing.assert_allclose(
        NETWORK.log_likelihoods(symbols, offsets), expected, rtol=1e-10
    )


def test_backpropagation_matches_finite_differences():
    symbols, offsets = make_random_documents([4, 5, 9])
    inputs_and_targets = (
        sequence.reshape(2, 9).T for sequence in (np.roll(symbols, 1), symbols)
    )
    gradient, _ = NETWORK.gradient(*inputs_and_targets, np.zeros((3, 2)))

    def loss(step):
        return (
            -Network(SHAPE, NETWORK.parameters + step)
            .log_likelihoods(symbols, offsets)
            .sum()
        )

    expected = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(SHAPE.n_parameters)
    ]
    np.testing.assert_allclose(gradient, expected, atol=1e-6)


def test_training_learns_long_range_dependency():
    first_symbols = np.random.default_rng(3).integers(1, 3, 3000)
    symbols = np.array(
        [(first, 5, 5, 5, first + 2, END_SYMBOL) for first in first_symbols], np.uint16
    ).ravel()
    trainer = Trainer(
        Network.initial(NetworkShape(8, 2, 4), np.ones(8), seed=1),
        learning_rate=0.05,
        window=12,
    )
    for _ in range(4):
        trainer.learn(symbols)
    eval_symbols = np.array(
        [1, 5, 5, 5, 3, END_SYMBOL, 1, 5, 5, 5, 4, END_SYMBOL], np.uint16
    )
    consistent_prob, inconsistent_prob = np.exp(
        trainer.network.log_likelihoods(eval_symbols, np.array([0, 6, 12]))
    )
    assert consistent_prob > 0.4 and inconsistent_prob < 0.02


def expected_base_scores(data_dir):
    ids = sorted(
        {doc_id for (doc_id,) in read_rows(data_dir, "documents", "doc_id")} - {None}
    )
    folds = pa.table(
        {"doc_id": ids, "held_out": [is_held_out(doc_id, 7, 2) for doc_id in ids]}
    )
    return run_sql(UNIGRAM_SCORES_SQL, data_dir, folds=folds)


@pytest.mark.concurrent
def test_job_handles_edge_case_documents(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        EDGE_CASE_DOCUMENTS
        + [(20 + seed, generate_text(seed, 20, "q w z")) for seed in range(20)],
    )
    actual = jobs.lm_scores(spark, data_dir).toArrow()
    assert_same_rows(actual.drop_columns("score"), expected_base_scores(data_dir))
    assert all(-np.inf < score < 0 for score in actual["score"].to_pylist())


@pytest.mark.concurrent
def test_joined_counts_match_broadcast_counts_and_first_word_probabilities_sum_to_one(
    shuffling_spark,
):
    words = sorted(set(generate_text(1, 60).split()))
    rows = [(i, f"{word} " * (1 + i % 3)) for i, word in enumerate(words)] + [
        (-1, "unseen"),
        (-2, ""),
    ]
    eval_rows = [(-10 - i, word) for i, word in enumerate(words)]
    docs = documents(shuffling_spark, rows + eval_rows)
    results = []
    for n_common in (6, 1000):
        # With no hidden units, the end token has the same probability after every word, so it can be divided out.
        config = TrainingConfig(
            NetworkShape(0, 2, 4), n_spellings=1, stages=(), n_common=n_common
        )
        results.append(score_documents(docs, col("doc_id") >= 0, config).toArrow())
    assert_same_rows(*results)
    probs = {
        row["doc_id"]: 10 ** row["score"]
        for row in results[0].to_pylist()
        if not row["learn"]
    }
    end_prob = probs.pop(-2)
    assert end_prob + sum(probs.values()) / end_prob == pytest.approx(1, abs=1e-5)


@pytest.mark.concurrent
@pytest.mark.parametrize("n_rows", [1, 3001])
def test_skewed_join_key_is_spread_across_tasks(spark, n_rows):
    session = spark.newSession()
    n_occurrences = 90_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    word_expr = "if(id % 3 = 0, '7', string(id % 5000)) AS word"
    occurrences = session.range(n_occurrences).selectExpr(
        f"id % {n_rows} AS row", f"id DIV {n_rows} AS place", word_expr
    )
    vocabulary = session.range(4000).selectExpr("string(id) AS word", "id + 1 AS n")
    actual = (
        join_word_counts(occurrences, n_occurrences, vocabulary)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    row_word_pairs = (
        (i % n_rows, i % 5000 if i % 3 else 7) for i in range(n_occurrences)
    )
    expected = [(row, word_id + 1) for row, word_id in row_word_pairs if word_id < 4000]
    assert sorted(zip(actual.row, actual.n, strict=True)) == sorted(expected)
    assert actual.task.value_counts().max() < n_occurrences / 7


@pytest.mark.concurrent
def test_empty_training_set(spark):
    actual = score_documents(
        documents(spark, [(1, "two words"), (2, None)]), lit(False)
    ).drop("score")
    assert sorted(actual.collect()) == [
        (1, False, 3, 0, 0, 0.0),
        (2, False, 1, 0, 0, 0.0),
    ]


@pytest.mark.concurrent
def test_job_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    actual = jobs.lm_scores(spark, medium_dir).toArrow()
    assert_same_rows(actual.drop_columns("score"), expected_base_scores(medium_dir))
    held_out = actual.filter(actual["held_out"]).to_pandas()
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.2
