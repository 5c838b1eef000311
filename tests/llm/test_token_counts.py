"""Tests that chunked token counts match whole-text encoding. The synthetic texts are designed to be hard to chunk."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelfit.llm import jobs
from reelfit.llm.token_counts import Cutting, count_tokens
from reelfit.operators.lookup import N_SHARES
from reelfit.session import BROADCAST_CONF_KEY
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, read_rows
from tests.work import measure

pytestmark = pytest.mark.concurrent

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
N_TEXTS = 20_000
FRAGMENTS = [
    *"x -=\n\t1é世\U0001f3ać▁İ",
    "ab",
    "'ll",
    " the",
    "<s>",
    "<|endoftext|>",
    "ACGT",
    "\r\n",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name, rows):
    if name == SENTENCEPIECE_MODEL:
        encodings = SentencePieceProcessor(model_file=tokenizer_path(name)).encode(
            [text or "" for _, text in rows]
        )
    else:
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        encodings = [
            tokenizer.encode(text or "", add_special_tokens=False) for _, text in rows
        ]
    sizes = [(doc_id, len((text or "").encode())) for doc_id, text in rows]
    return Counter(
        (*size, len(encoding)) for size, encoding in zip(sizes, encodings, strict=True)
    )


def make_random_text(seed):
    rng = random.Random(seed)
    max_repeats = rng.choice([1, 3, 12, 90])
    return "".join(
        rng.choice(FRAGMENTS) * rng.randint(1, max_repeats)
        for _ in range(rng.randint(1, 300))
    )


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_small_chunk_counts_match_whole_text_counts(shuffling_spark, name):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + seed, make_random_text(seed)) for seed in range(300)
    ]
    rows += [
        (500 + n_chars, generate_text(1, 200)[:n_chars])
        for n_chars in (96, 97, 98, 157, 158, 159, 255, 256)
    ]
    chunk_config = Cutting(step=97, overlap=61, shared_from=2000)
    actual = count_tokens(
        documents(shuffling_spark, rows), tokenizer_path(name), chunk_config
    ).collect()
    assert Counter(row[:3] for row in actual) == reference_token_counts(name, rows)
    assert sum(row.n_chunks > 3 for row in actual) > 100


def test_overlap_is_widened_only_for_misaligned_texts(spark):
    misaligned_text = f"{generate_text(1, 900)} {'x' * 150} {generate_text(2, 900)}"
    rows = [
        (1, generate_text(3, 1800)),
        *[(2, misaligned_text)] * 3,
        (None, misaligned_text),
        (3, "x" * 3000),
    ]
    path = tokenizer_path("byte_bpe_50k.json")
    chunk_config = Cutting(step=70, overlap=70)
    actual = count_tokens(documents(spark, rows), path, chunk_config).collect()
    assert Counter(row[:3] for row in actual) == reference_token_counts(
        "byte_bpe_50k.json", rows
    )
    n_chunks = {row.doc_id: row.n_chunks for row in actual}
    assert n_chunks[1] > 100 > n_chunks[2] == n_chunks[None] > n_chunks[3] == 1


def count_many_texts_and_a_stubborn_one(spark, _):
    spark.conf.set(BROADCAST_CONF_KEY, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = spark.range(N_TEXTS).selectExpr(
        "id AS doc_id", "if(id = 7, repeat('x', 500), string(id)) AS text"
    )
    counts_df = count_tokens(
        docs, tokenizer_path("byte_bpe_50k.json"), Cutting(step=70, overlap=70)
    )
    assert counts_df.dropna().count() == N_TEXTS


def test_widening_overlap_does_not_shuffle_aligned_texts(tmp_path):
    metrics = measure({"counting": count_many_texts_and_a_stubborn_one}, tmp_path)[
        "counting"
    ]
    # The single misaligned key carries all the weight, so it is replicated N_SHARES times.
    assert metrics.rows_shuffled < N_SHARES + N_TEXTS / 10


def test_counts_tokens_in_very_large_text(spark):
    # Lines are identical and start with a newline, which is its own token, so each adds the same token count.
    line = f"\n{generate_text(4, 1000)}"
    n_lines = 3000
    (_, _, one_line_count), (_, _, two_line_count) = sorted(
        reference_token_counts(SENTENCEPIECE_MODEL, [(1, line), (2, line * 2)])
    )
    (actual,) = count_tokens(documents(spark, [(1, line * n_lines)])).collect()
    assert actual.n_tokens == one_line_count + (n_lines - 1) * (
        two_line_count - one_line_count
    )
    assert actual.n_bytes > 19_000_000 and actual.n_chunks > 1000


def test_job_matches_reference_tokenizer(spark, medium_dir):
    actual = jobs.token_counts(spark, medium_dir).collect()
    rows = read_rows(medium_dir, "documents", "doc_id", "text")
    assert Counter(row[:3] for row in actual) == reference_token_counts(
        SENTENCEPIECE_MODEL, rows
    )
    assert all(row.over_limit == (row.n_tokens > 4096) for row in actual)
    assert any(row.n_chunks > 1 for row in actual)


def test_rejects_zero_overlap(spark):
    with pytest.raises(ValueError):
        count_tokens(documents(spark, []), cutting=Cutting(overlap=0))
