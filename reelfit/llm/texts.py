"""Vectorized text processing on blocks of flat byte arrays, avoiding per-word and per-character Python code."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from reelfit.functions.matrices import splitmix64
from reelfit.llm.ragged import lengths_to_offsets, concat_ranges, sums

BLOCK_BYTES = 2 * 2**20
MAX_BLOCK_TEXTS = 2**14


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield blocks of whole texts totalling about ``block_bytes``. A longer text gets its own block; null becomes empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets = flat_bytes(texts)
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + MAX_BLOCK_TEXTS)
        yield texts[start:stop]
        start = stop
    # Worker processes are reused across tasks and would otherwise hold on to this memory while idle.
    # Release both pools: Arrow has its own, while NumPy uses the system allocator.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_text_blocks(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of the ``text`` column with an Arrow UDF. Invalid UTF-8 is replaced with U+FFFD."""

    @arrow_udf(result_type)
    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in blocks(texts, block_bytes)])

    return apply_to_blocks(make_valid_utf8(text))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a large string or large binary array, along with their offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array from ``flat_bytes`` output. ``arrow_type`` is large string (the default) or large binary."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        arrow_type or pa.large_string(), len(offsets) - 1, buffers
    )


def padded_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flat_bytes``, but pad each text with ``before`` and ``after`` to delimit it from adjacent texts."""
    before, after, separator = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    return flat_bytes(
        pc.binary_join_element_wise(
            before, texts.cast(pa.large_binary()), after, separator
        )
    )


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are uppercase or lowercase ASCII letters."""
    return (data | 0x20) - np.uint8(ord("a")) < 26


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters, ASCII digits or part of any non-ASCII character."""
    return is_ascii_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)


@dataclass(frozen=True)
class WordSpans:
    """A tokenized block of texts: the byte span of each word in ``data``, and the ``offsets`` of each text's words."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_visible,
    ) -> Self:
        """Tokenize texts into maximal runs of bytes matching ``is_word_byte``, which must not match a line feed."""
        data, offsets = padded_bytes(texts, after=b"\n")
        word_mask = is_word_byte(data)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(
            data,
            word_mask,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, offsets),
        )

    def strings(self) -> pa.Array:
        """Return the words of all texts, in order, as a flat string array."""
        return from_bytes(self.data[self.inside], lengths_to_offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(n_bytes, 8)).view(np.uint64)
        return splitmix64(
            (chunks[positions] << excess_bits)
            + n_bytes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_extra_chunks)
    offset = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    hashes[long_spans] += sums(
        hash_chunks(starts[span] + offset, lengths[span] - offset),
        lengths_to_offsets(n_extra_chunks),
        np.uint64,
    )
    return hashes


def hash_shingles(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``n_words`` consecutive words."""
    n_shingles = max(len(word_hashes) - n_words + 1, 0)
    hashes = word_hashes[:n_shingles].copy()
    for shift in range(1, n_words):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[shift : shift + n_shingles]
    return splitmix64(hashes)


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode values, returning the distinct values in order of first appearance and each value's index."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()
