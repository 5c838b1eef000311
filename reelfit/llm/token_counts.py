"""Exact token counts for texts of any length, computed from independently encoded overlapping chunks.

Tokens near a chunk boundary may be wrong, so adjacent chunks are spliced at an anchor: a token that
both chunks emit at the same offset, away from both boundaries. The result is exact because:

- A sequence is the byte-pair encoding of its text if every adjacent token pair is the encoding of its
  own text. Each pair in a spliced sequence was a pair in one of the chunks, so any shared token works.
- A ``tokenizers`` model encodes words independently and pre-tokenizes left to right without lookbehind.
  Once both chunks start a word at the same offset, their subsequent tokens match.

The first chunk starts correctly, and each splice carries that guarantee to the next. If an overlap has
no anchor (e.g. inside a long run of one character), the text is re-chunked with a larger overlap.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    isnotnull,
    isnull,
    lead,
    lit,
    make_valid_utf8,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelfit.llm.frames import prefilter_by_ids, row_key
from reelfit.llm.texts import BLOCK_BYTES
from reelfit.operators.lookup import Lookup, count_ratings
from reelfit.session import compute_num_tasks
from reelfit.sources.scratch import materialize, observe_metrics

# Overlap multiplier for each retry. The step grows as needed to stay at least this many overlaps long.
_WIDENING_FACTOR = 8
_SHARED_BYTES_PER_TASK = 16 * 2**20

# Maps an anchor (a token's offset in the full text and its id, packed into an int64) to its token index in the chunk.
_ANCHORS_TYPE = pa.map_(pa.int64(), pa.int64())
_ROW_COLUMNS = ("serial", "row_key", "doc_id", "n_bytes", "n_chunks")
_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys([*_ROW_COLUMNS, "start", "n_tokens"], pa.int64())
    | {
        "row_key": pa.string(),
        "text": pa.string(),
        "head": _ANCHORS_TYPE,
        "tail": _ANCHORS_TYPE,
    }
)


class Tokens(NamedTuple):
    """A text's token ``ids``, their starting character offsets, and a mask of valid splice points."""

    ids: np.ndarray
    starts: np.ndarray
    may_splice: np.ndarray


class PieceEncoder:
    """Wraps a ``sentencepiece`` BPE model. A chunk boundary can affect tokens within ``context`` characters."""

    def __init__(self, serialized_model: bytes):
        self._model = SentencePieceProcessor(model_proto=serialized_model)
        ids = list(range(len(self._model)))
        # BPE scores are integer ranks. Unigram models use log probabilities and lack the splicing guarantee.
        if not all(score.is_integer() for score in self._model.get_score(ids)):
            raise ValueError("only BPE models can be spliced exactly")
        self.context = max(map(len, self._model.id_to_piece(ids)))

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        return len(self._model.encode(text))

    def tokens(self, text: str) -> Tokens:
        """Tokenize the text and return the tokens with their offsets."""
        encoded = self._model.encode_as_offset_mapping(text)
        starts = np.array([start for start, _ in encoded["offsets"]], np.int64)
        return Tokens(
            np.array(encoded["ids"], np.int64), starts, np.diff(starts, prepend=-1) > 0
        )


class WordEncoder:
    """Wraps a ``tokenizers`` model with the same interface as ``PieceEncoder``."""

    # Maximum number of characters the pre-tokenizer regex may read past a word, e.g. for the suffix 'll.
    LOOKAHEAD = 8

    def __init__(self, serialized_model: bytes):
        self._tokenizer = Tokenizer.from_buffer(serialized_model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.context = self.LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def tokens(self, text: str) -> Tokens:
        """Tokenize the text and return the tokens with their offsets."""
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        starts = np.array([start for start, _ in encoded.offsets], np.int64)
        is_word_start = np.diff(np.array(encoded.word_ids, np.int64), prepend=-1) > 0
        return Tokens(
            np.array(encoded.ids, np.int64),
            starts,
            is_word_start & (np.diff(starts, prepend=-1) > 0),
        )


Encoder = PieceEncoder | WordEncoder


class Cutting(NamedTuple):
    """Chunking config: a chunk starts every ``step`` characters and overlaps the next by ``overlap``.

    Chunks of texts larger than ``shared_from`` bytes are repartitioned across tasks. Other texts are
    encoded by the task that reads them, which avoids writing or shuffling them.
    """

    step: int = 2**14
    overlap: int = 256
    shared_from: int = 2**20

    def widened(self) -> "Cutting":
        """Return a config with a larger overlap, for retrying texts where an overlap had no anchor."""
        overlap = _WIDENING_FACTOR * self.overlap
        return self._replace(
            step=max(self.step, _WIDENING_FACTOR * overlap), overlap=overlap
        )


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, cutting: Cutting = Cutting()
) -> DataFrame:
    """Count the tokens in each input row, returning ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks``.

    For any ``cutting``, the count matches the library's count for the full text, excluding BOS and EOS tokens.
    ``.model`` files are loaded with ``sentencepiece`` and all others with ``tokenizers``; the default is
    ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Null ids and duplicate rows are
    preserved, and empty input returns no rows. The task that chunks a text holds a few copies of it in memory,
    but the tokenizer processes one chunk at a time. A text that never aligns falls back to a single chunk.
    """
    if not 0 < cutting.overlap <= cutting.step:
        raise ValueError("the overlap must be positive and at most the step")
    path = Path(
        tokenizer_path
        or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    encoder_factory = partial(
        PieceEncoder if path.suffix == ".model" else WordEncoder, path.read_bytes()
    )
    pending_df, count_dfs = (
        docs.select(col("doc_id").cast("bigint"), row_key().alias("row_key"), "text"),
        [],
    )
    while True:
        single_chunk_df, multi_chunk_df = _chunk_and_encode(
            pending_df, encoder_factory, cutting
        )
        spliced_df = materialize(_splice_token_counts(multi_chunk_df), "spliced")
        count_dfs += [single_chunk_df, spliced_df.dropna(subset="n_tokens")]
        failed_df = spliced_df.filter(isnull("n_tokens"))
        failed_keys = Lookup.store(count_ratings(failed_df, "row_key"), "row_key")
        if not failed_keys.size.n_keys:
            result_dfs = (
                df.select("doc_id", "n_bytes", "n_tokens", "n_chunks")
                for df in count_dfs
            )
            return reduce(DataFrame.union, result_dfs)
        # There may be too many keys to broadcast, so the bitmap prefilter drops most other texts before the shuffle.
        candidates_df = prefilter_by_ids(pending_df, failed_df)
        pending_df = materialize(failed_keys.matching(candidates_df), "unaligned")
        cutting = cutting.widened()


def _chunk_and_encode(
    docs: DataFrame, encoder_factory: Callable[[], Encoder], cutting: Cutting
) -> tuple[DataFrame, DataFrame]:
    """Return the counts of single-chunk texts and the encoded chunks of all other texts, in one scan."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for row in _iter_records(batches)
            for chunk in _split_into_chunks(row, cutting)
        )
        return _encode_chunks(
            chunks,
            encoder_factory,
            cutting,
            lambda chunk: chunk["n_bytes"] <= cutting.shared_from,
        )

    def encode_deferred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_chunks(
            _iter_records(batches), encoder_factory, cutting, lambda _: True
        )

    text = coalesce("text", lit(""))
    schema = from_arrow_schema(_CHUNK_SCHEMA)
    metadata_cols = {
        "serial": monotonically_increasing_id(),
        "n_bytes": octet_length(text),
    }
    input_df = docs.withColumns(metadata_cols).withColumn("text", make_valid_utf8(text))
    chunks_df, observation = observe_metrics(
        input_df.mapInArrow(chunk_partition, schema),
        n_bytes=F.sum(octet_length("text")),
    )
    materialized_df = materialize(chunks_df, "chunks")
    encoded_df = materialized_df.filter(isnotnull("n_tokens"))
    single_chunk_df = encoded_df.filter("n_chunks = 1")
    multi_chunk_df = encoded_df.filter("n_chunks > 1")
    if deferred_bytes := observation.get["n_bytes"]:
        n_tasks = compute_num_tasks(
            docs.sparkSession, deferred_bytes, _SHARED_BYTES_PER_TASK
        )
        deferred_df = materialized_df.filter(isnull("n_tokens")).repartition(
            n_tasks, "serial", "start"
        )
        multi_chunk_df = multi_chunk_df.union(
            deferred_df.mapInArrow(encode_deferred, schema)
        )
    return single_chunk_df, multi_chunk_df


def _splice_token_counts(chunks_df: DataFrame) -> DataFrame:
    """Sum each text's token counts between consecutive anchors. ``n_tokens`` is null if an overlap has no anchor."""
    next_head = lead("head").over(Window.partitionBy("serial").orderBy("start"))
    anchor = array_min(array_intersect(map_keys("tail"), map_keys("following")))
    token_delta = try_element_at("tail", "landmark") - try_element_at(
        "following", "landmark"
    )
    net_tokens = when(isnull("following"), col("n_tokens")).otherwise(token_delta)
    anchored_df = chunks_df.withColumn("following", next_head).withColumn(
        "landmark", anchor
    )
    return anchored_df.groupBy(*_ROW_COLUMNS).agg(
        when(F.count(net_tokens) == F.count("*"), F.sum(net_tokens)).alias("n_tokens")
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows lazily so that only one text at a time is held as a Python string."""
    for batch in batches:
        names = batch.schema.names
        for row in zip(*batch.columns, strict=True):
            yield {name: value.as_py() for name, value in zip(names, row, strict=True)}


def _split_into_chunks(row: dict, cutting: Cutting) -> Iterator[dict]:
    text = row["text"]
    starts = range(0, max(len(text) - cutting.overlap, 1), cutting.step)
    for start in starts:
        stop = start + cutting.step + cutting.overlap
        yield row | {"n_chunks": len(starts), "start": start, "text": text[start:stop]}


def _encode_chunks(
    chunks: Iterator[dict],
    encoder_factory: Callable[[], Encoder],
    cutting: Cutting,
    should_encode: Callable[[dict], bool],
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with the token count and anchors in each chunk selected by ``should_encode``."""
    encoder, buffer, n_buffered_chars = None, [], 0
    for chunk in chunks:
        n_buffered_chars += len(chunk["text"]) + len(chunk["row_key"])
        if should_encode(chunk):
            encoder = encoder or encoder_factory()
            text = chunk.pop("text")
            if chunk["n_chunks"] == 1:
                chunk["n_tokens"] = encoder.count(text)
            else:
                chunk |= _extract_anchors(
                    encoder.tokens(text), chunk["start"], cutting, encoder.context
                )
        buffer.append(chunk)
        if n_buffered_chars >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
            buffer, n_buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)


def _extract_anchors(
    tokens: Tokens, chunk_start: int, cutting: Cutting, context: int
) -> dict:
    def find_anchors(overlap_start: int) -> list[tuple[int, int]]:
        is_interior = (tokens.starts >= overlap_start + context) & (
            tokens.starts < overlap_start + cutting.overlap - context
        )
        indices = np.flatnonzero(tokens.may_splice & is_interior)
        anchors = (chunk_start + tokens.starts[indices]) << 32 | tokens.ids[indices]
        return list(zip(anchors.tolist(), indices.tolist(), strict=True))

    return {
        "n_tokens": len(tokens.ids),
        "head": find_anchors(0),
        "tail": find_anchors(cutting.step),
    }
