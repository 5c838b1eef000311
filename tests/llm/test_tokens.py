"""Tests that token ids match the reference tokenizer and round-trip through grammar compression and the token store."""

import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reelfit.llm import jobs
from reelfit.llm.encoding import Encoder, read_tokenizer
from reelfit.llm.grammar import Grammar
from reelfit.llm.token_store import TokenStore
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    pack_token_ids,
    to_text_array,
    documents,
    generate_text,
    read_rows,
    token_ids,
)

FRAGMENTS = [
    *" \n\t\r.,'!<|>-sat1Zé× \u0085 　 世́\x1c\x00\x7f",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=8,
)
MOTIFS = st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=5)
REPEATED_MOTIFS = st.lists(st.tuples(MOTIFS, st.integers(1, 60)), max_size=8)


@pytest.fixture(scope="module")
def forgetful_encoder():
    return Encoder(read_tokenizer(None), end_id=2, max_words=200)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(forgetful_encoder, texts):
    ids, offsets = forgetful_encoder.encode(to_text_array(*texts))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        token_ids(text, 2) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two  Words.\nMore"
    ids, _ = Encoder(read_tokenizer(path), end_id=1).encode(to_text_array(text))
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        1,
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(REPEATED_MOTIFS, st.integers(0, 300), st.integers(0, 300))
def test_deserialized_grammar_expands_any_range(runs, start, stop):
    ids = [token_id for motif, n_repeats in runs for token_id in motif * n_repeats]
    grammar = Grammar.from_bytes(Grammar.compress(np.array(ids, np.uint32)).to_bytes())
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_grammar_nests_rules_and_compresses_token_stream():
    repetitive_grammar = Grammar.compress(
        np.array(token_ids(generate_text(1, 50), 2) * 500)
    )
    assert (
        len(repetitive_grammar.sequence) < 20 and repetitive_grammar.spans.max() > 1000
    )
    ids = np.array(token_ids(generate_text(1, 50_000), 2))
    assert len(Grammar.compress(ids).to_bytes()) < 0.75 * 2 * len(ids)


def test_grammar_rejects_invalid_bytes():
    with pytest.raises(ValueError, match="grammar"):
        Grammar.from_bytes(bytes(40))


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"], indirect=True)
@pytest.mark.concurrent
def test_edge_case_documents_round_trip_across_shards(session, tmp_path):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + seed, generate_text(seed, 80)) for seed in range(60)
    ]
    TokenStore.write(
        documents(session, rows), str(tmp_path), end_id=2, shard_bytes=1500
    )
    store = TokenStore(session, str(tmp_path))
    actual = sorted(store.documents(with_ids=True).collect(), key=lambda row: row.start)
    expected = Counter((doc_id, *token_ids(text, 2)) for doc_id, text in rows)
    assert Counter((row.doc_id, *row.ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) for row in actual[:-1]), initial=0)
    )

    stream = [token_id for row in actual for token_id in row.ids]
    for start, stop in [
        (0, 1),
        (50_000, 50_007),
        (len(stream) - 9000, len(stream) + 5),
    ]:
        assert [
            token_id
            for row in sorted(store.read(start, stop).collect())
            for token_id in row.ids
        ] == stream[start:stop]


@pytest.mark.concurrent
def test_write_does_not_overwrite_existing_store(spark, tmp_path):
    TokenStore.write(documents(spark, [(1, "first")]), str(tmp_path), end_id=2)
    with pytest.raises(AnalysisException):
        TokenStore.write(documents(spark, [(2, "second")]), str(tmp_path), end_id=2)
    assert [
        row.doc_id for row in TokenStore(spark, str(tmp_path)).documents().collect()
    ] == [1]


@pytest.mark.concurrent
def test_token_files_job_matches_reference(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(small_dir, "documents", "doc_id", "text")):
        ids = token_ids(text, 2)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert sorted(jobs.token_files(spark, small_dir).collect()) == expected
