"""Sequence packing: bin-pack documents into fixed-length training sequences, splitting only oversized ones.

Each sequence starts with the longest remaining piece. Its remaining capacity is looked up in a subset-sum
index over one, two and three available lengths, and an exact fit is repeated as often as the counts
allow. Pieces with no exact fit are packed last with best-fit decreasing. Using several short fillers in
one sequence can leave none for later ones, so plans with fewer fillers per sequence are also tried.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from reelfit.llm.bins import BinPattern, assign, best_fit_decreasing, size_histogram
from reelfit.llm.encoding import Encoder, read_tokenizer
from reelfit.llm.ragged import lengths_to_offsets, offsets_to_segment_ids, concat_ranges
from reelfit.llm.texts import blocks, from_bytes
from reelfit.sources.scratch import materialize

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def pack_documents(
    docs: DataFrame,
    max_tokens: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize the documents and assign each piece to a sequence of at most ``max_tokens`` token ids.

    ``end_id`` is appended to every document, so a null or empty text yields just that id. Only documents
    longer than ``max_tokens`` are split; every piece but the first is then full length.

    Returns one row per piece with ``doc_id``, ``piece`` (0-based), ``start`` within the document, ``length``,
    ``ids_crc32``, ``sequence_id`` (0-based) and ``offset`` within the sequence. ``with_ids`` adds the
    checksummed ``ids`` as little-endian uint32. Rows are not deduplicated, and empty input gives empty
    output. Each text is tokenized whole, which needs about 20x its size in memory.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenize_fn = partial(
        _tokenize_into_pieces,
        read_tokenizer(tokenizer_path),
        end_id,
        max_tokens,
        with_ids,
    )
    texts_df = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    pieces_df = texts_df.mapInArrow(
        tokenize_fn, _PIECE_SCHEMA + (", ids binary" if with_ids else "")
    )
    # The surrogate key lets the sort spread identical pieces across tasks and keeps the token ids out of the sort.
    materialized_df = materialize(
        pieces_df.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    plan = plan_packing(size_histogram(materialized_df, "length"), max_tokens)
    assigned_df = assign(
        materialized_df.drop("ids"),
        "length",
        ["doc_id", "piece", "start", "ids_crc32", "serial"],
        plan,
    )
    if with_ids:
        assigned_df = assigned_df.join(
            materialized_df.select("serial", "ids"), "serial"
        )
    position_cols = col("bin").alias("sequence_id"), "offset"
    return assigned_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        *position_cols,
        *(["ids"] if with_ids else []),
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Concatenate the pieces' ``ids`` into training rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return pieces_df.groupBy("sequence_id").agg(
        ids.alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Plan a packing for a histogram of lengths up to ``capacity``, using no more bins than best-fit decreasing."""
    plans = (
        plan_with_complements(histogram, capacity, max_fillers)
        for max_fillers in (3, 2, 1, 0)
    )
    return min(plans, key=lambda plan: sum(pattern.n_bins for pattern in plan))


def plan_with_complements(
    histogram: Mapping[int, int], capacity: int, max_fillers: int
) -> list[BinPattern]:
    """Fill bins exactly with up to ``max_fillers`` extra pieces each, then pack the rest with best-fit decreasing."""
    index = SubsetSumIndex(histogram, capacity)
    exact_patterns, residual = [], {}
    for longest in sorted(histogram, reverse=True):
        while index.available[longest]:
            if (combination := index.completion(longest, max_fillers)) is None:
                residual[longest] = int(index.available[longest])
                index.consume({longest: 1}, residual[longest])
            else:
                n_bins = min(
                    int(index.available[length]) // n
                    for length, n in combination.items()
                )
                exact_patterns.append(BinPattern(n_bins, list(combination.items())))
                index.consume(combination, n_bins)
    return exact_patterns + best_fit_decreasing(residual, capacity)


class SubsetSumIndex:
    """Remaining piece counts by length, with an index of the sums of up to three available lengths.

    ``ways[k, total]`` is the number of ordered ``k``-tuples of available lengths that sum to ``total``.
    Sums are bounded by the capacity, so they are used directly as array indices.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.available = np.zeros(capacity + 1, np.int64)
        self.available[list(histogram)] = list(histogram.values())
        self.ways = np.zeros((4, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length in np.flatnonzero(self.available):
            self._index(length, +1)

    def completion(self, first_length: int, max_fillers: int) -> Counter | None:
        """Return counts by length for the exact fit with the fewest pieces that includes ``first_length``, or None."""
        for n_fillers in range(max_fillers + 1):
            for fillers in self._combinations(
                self.capacity - first_length, n_fillers, first_length
            ):
                required = Counter((first_length, *fillers))
                if all(self.available[length] >= n for length, n in required.items()):
                    return required
        return None

    def consume(self, combination: Mapping[int, int], times: int) -> None:
        """Remove ``times`` copies of ``combination`` from the available pieces."""
        for length, n in combination.items():
            self.available[length] -= n * times
            if not self.available[length]:
                self._index(length, -1)

    def _combinations(
        self, total: int, n_lengths: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield descending lengths that sum to ``total``, most balanced first to save short pieces for small gaps."""
        if not self.ways[n_lengths, total]:
            return
        if n_lengths == 0:
            yield ()
            return
        heads = np.arange(-(-total // n_lengths), min(total, max_length) + 1)
        for head in heads[
            self.ways[1, heads] * self.ways[n_lengths - 1, total - heads] > 0
        ].tolist():
            for tail in self._combinations(total - head, n_lengths - 1, head):
                yield head, *tail

    def _index(self, length: int, sign: int) -> None:
        """Add (``sign`` +1) or remove (-1) a length. By the binomial theorem, this reduces to adding shifted rows."""
        for row, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for multiplicity, coefficient in enumerate(coefficients, 1):
                target = self.ways[row, multiplicity * length :]
                target += (
                    coefficient
                    * sign**multiplicity
                    * self.ways[row - multiplicity, : len(target)]
                )


def _tokenize_into_pieces(
    tokenizer: str,
    end_id: int,
    max_tokens: int,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(tokenizer, end_id)
        first_row = 0
        for texts in blocks(batch["text"]):
            ids, offsets = encoder.encode(texts)
            n_ids = np.diff(offsets)
            n_pieces = -(-n_ids // max_tokens)
            row_idx = offsets_to_segment_ids(lengths_to_offsets(n_pieces))
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            ends = n_ids[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * max_tokens
            lengths = np.minimum(ends, max_tokens)
            id_bytes = from_bytes(
                ids.astype("<u4", copy=False),
                4 * lengths_to_offsets(lengths),
                pa.large_binary(),
            )
            columns = {
                "doc_id": batch["doc_id"].take(first_row + row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids_crc32": np.fromiter(
                    (zlib.crc32(piece.as_buffer()) for piece in id_bytes), np.int64
                ),
            }
            yield pa.record_batch(
                columns | ({"ids": id_bytes.cast(pa.binary())} if with_ids else {})
            )
            first_row += len(texts)
