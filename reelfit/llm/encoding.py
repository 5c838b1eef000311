"""Encode text to token ids with the ``tokenizers`` library, caching the result for each distinct word."""

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelfit.llm.ragged import lengths_to_offsets, concat_ranges
from reelfit.llm.texts import distinct, flat_bytes, from_bytes, is_ascii_letter

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Matches a word of Latin letters, which byte-level pre-tokenization never splits.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None) -> str:
    """Read a tokenizer's JSON definition. It is serialized with the tasks, so executors do not need the file."""
    with open(path or default_tokenizer_path(), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    A byte-level tokenizer never merges characters across certain boundaries, such as the space before
    a word. Texts are split at those boundaries, and the ids of up to ``max_words`` resulting words are cached.
    Other tokenizers encode whole texts without caching.
    """

    BLOCK_BYTES = 4 * 2**20

    def __init__(self, tokenizer_json: str, end_id: int, max_words: int = 2**20):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._max_words = end_id, max_words
        added_tokens = list(self._tokenizer.get_added_tokens_decoder().values())
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        added_token_chars = set("".join(token.content for token in added_tokens))
        self._is_stop = np.isin(
            np.arange(256),
            [ord(char) for char in set(string.punctuation) - added_token_chars],
        )
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._by_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and added_token_chars.isdisjoint(" \n")
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block of texts, and return the concatenated token ids with per-text offsets."""
        if self._by_words:
            ids, offsets = self._encode_words(texts)
        else:
            ids, offsets = _flatten_sequences(self._ask(texts))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > self._max_words or len(self._ids) > 8 * self._max_words:
            self._forget()
        data, offsets = flat_bytes(texts)
        boundaries = self._cuts(data, offsets)
        unique_words, inverse_indices = distinct(from_bytes(data, boundaries))
        cache_indices = self._numbers(unique_words)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[inverse_indices]
        return (
            self._ids[concat_ranges(starts[inverse_indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into words.

        Splits occur before a space that precedes a word, on both sides of a newline that precedes a word,
        and between a letter and punctuation.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        current_bytes, next_bytes = data[:-1], data[1:]
        precedes_word = self._starts_word.take(next_bytes)
        is_newline_before_word = (current_bytes == ord("\n")) & precedes_word
        is_boundary[: len(current_bytes)] = (
            is_newline_before_word | (current_bytes == ord(" ")) & precedes_word
        )
        is_boundary[1 : len(data)] |= is_newline_before_word | is_ascii_letter(
            current_bytes
        ) & self._is_stop.take(next_bytes)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any cache misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD_PATTERN)
        )
        for indices, tokenize in (
            (misses[is_plain], self._ask_model),
            (misses[~is_plain], self._ask),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            new_words = words.take(indices)
            ids, offsets = _flatten_sequences(tokenize(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + offsets[1:]]
            )
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _ask(self, texts: pa.Array) -> list[tuple[int, ...]]:
        return [
            tuple(self._tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts.to_pandas()
        ]

    def _ask_model(self, words: pa.Array) -> list[tuple[int, ...]]:
        """Tokenize plain words directly with the model, mapping each byte to its printable byte-level character first."""
        byte_to_char = np.arange(256, dtype="<u2")
        is_unprintable = (
            (byte_to_char <= 0x20)
            | ((byte_to_char >= 0x7F) & (byte_to_char <= 0xA0))
            | (byte_to_char == 0xAD)
        )
        byte_to_char[is_unprintable] = 256 + np.arange(is_unprintable.sum())
        data, offsets = flat_bytes(words)
        mapped_text = byte_to_char[data].tobytes().decode("utf-16-le")
        boundaries = offsets.tolist()
        tokenize = self._tokenizer.model.tokenize
        return [
            tuple([token.id for token in tokenize(mapped_text[start:stop])])
            for start, stop in zip(boundaries, boundaries[1:], strict=False)
        ]

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = _flatten_sequences([])


def _flatten_sequences(
    sequences: list[tuple[int, ...]],
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, sequences), np.int64)
    return np.fromiter(chain.from_iterable(sequences), np.uint32), lengths_to_offsets(
        lengths
    )
