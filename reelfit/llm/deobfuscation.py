"""Restore words obfuscated by leetspeak, spacing or character repetition.

Obfuscation is modelled as a noisy channel. Each observed character has a few candidate labels (itself, a
lookalike letter, a word break, or a deletion), which together form a lattice. Viterbi decoding finds the
most likely path under the channel model and a character trigram model of the corpus. The trigram context
resets at each word boundary, so every distinct word in a block is decoded only once.

Spaces rarely occur inside a word unless the writer is trying to hide it. A space between multi-character
tokens is therefore only removed if the result is one of the ``hidden_words``, such as a known insult.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from reelfit.llm.ragged import lengths_to_offsets, run_offsets, sums
from reelfit.llm.texts import (
    WordSpans,
    blocks,
    distinct,
    flat_bytes,
    from_bytes,
    map_text_blocks,
)
from reelfit.operators.task_sums import sum_over_partitions

# Maps digits and symbols to the letters they commonly replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}

# Log probabilities of the channel's edit operations, relative to copying a character.
_LOOKALIKE_LOG_PROB = math.log(0.1)
_DOUBLED_CHAR_LOG_PROB = math.log(0.0002)
_STRETCHED_CHAR_LOG_PROB = math.log(0.5)
_INSERTED_PUNCT_LOG_PROB = math.log(0.02)
_BREAK_WITHOUT_SPACE_LOG_PROB = math.log(0.005)
_BREAK_IN_SPACED_WORD_LOG_PROB = math.log(0.02)
# Log-odds bonus, on top of the character model, for merging two tokens that spell a hidden word.
_HIDDEN_WORD_LOG_BONUS = math.log(10)

# Arc labels are code points, except for these two markers: deletion and word break.
_NOTHING, _BREAK = 0, ord(" ")
# The model's alphabet has 64 symbols: the word break, A to Z, one for all digits, and 36 buckets for all other letters.
N_SYMBOLS = 64
# No word has a longer run of identical characters, so any excess is always treated as repetition.
_MAX_RUN_LENGTH = 8


@dataclass(frozen=True)
class Deobfuscator:
    """Noisy-channel text decoder backed by a character trigram model.

    ``log_probs[64 * a + b, c]`` is the log probability of symbol ``c`` after the symbols ``a`` and ``b``.
    """

    log_probs: np.ndarray
    hidden_words: Sequence[str] = ()

    def restore(self, text: Column | str) -> Column:
        """Return the most likely plain text as space-separated, lowercase alphanumeric words. Null becomes an empty string."""
        return map_text_blocks(
            text, lambda texts: self.restore_block(texts).cast(pa.string()), "string"
        )

    def restore_block(self, texts: pa.Array) -> pa.Array:
        """Restore a block of texts."""
        units, offsets = _split_word_units(texts)
        unique_units, inverse_indices = distinct(units)
        code_points, char_offsets = _to_code_points(unique_units)
        labels = self._decode(*_build_lattice(code_points, char_offsets), char_offsets)
        decoded = self._with_hidden_words_apart(
            _readings_to_strings(labels, char_offsets),
            pc.match_substring(unique_units, " "),
        )
        tokens = WordSpans.of(decoded)
        tokens_per_unit = pa.LargeListArray.from_arrays(
            tokens.offsets, tokens.strings()
        ).take(inverse_indices)
        words, offsets = self._rejoined(
            tokens_per_unit.values, np.asarray(tokens_per_unit.offsets)[offsets]
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, words),
            pa.scalar(" ", pa.large_string()),
        )

    def _decode(
        self, labels: np.ndarray, arc_scores: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each character's label on the best path through its word.

        After two unambiguous characters, all paths converge to one state. The segments between such
        pairs are therefore decoded independently, at one Viterbi step per character.
        """
        retained = np.flatnonzero(np.isfinite(arc_scores[0]))
        best_labels = np.where(np.isfinite(arc_scores[0]), labels[0], _NOTHING)
        if len(retained) < len(best_labels):
            labels = labels[:, retained]
            arc_scores = arc_scores[:, retained]
            offsets = np.searchsorted(retained, offsets)
        ambiguous = np.flatnonzero(np.isfinite(arc_scores[1:]).any(axis=0))
        unit_ids = np.searchsorted(offsets, ambiguous, "right") - 1
        is_segment_start = (np.diff(ambiguous, prepend=-3) > 2) | (
            np.diff(unit_ids, prepend=-1) > 0
        )
        starts = np.maximum(ambiguous - 2, offsets[unit_ids])[is_segment_start]
        stops = np.minimum(ambiguous + 3, offsets[unit_ids + 1])[
            np.roll(is_segment_start, -1)
        ]
        for positions, arcs in viterbi(
            starts, stops, labels, arc_scores, self.log_probs
        ):
            best_labels[retained[positions]] = labels[arcs, positions]
        return best_labels

    def _rejoined(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Merge adjacent tokens that spell a hidden word, if the model scores the merge higher than the word break."""
        if not self.hidden_words:
            return words, offsets
        (data, byte_offsets), hidden_words = flat_bytes(words), pa.array(
            self.hidden_words, pa.large_string()
        )
        should_merge = np.zeros(len(byte_offsets), bool)
        for parity in range(min(len(words), 2)):
            should_merge[parity + 1 : -1 : 2] = pc.is_in(
                from_bytes(data, byte_offsets[parity::2].copy()), hidden_words
            )
        should_merge[offsets] = False
        for boundary in np.flatnonzero(should_merge).tolist():
            left = words[boundary - 1].as_py()
            right = words[boundary].as_py()
            log_odds = (
                self._log_probability(left + right)
                + _HIDDEN_WORD_LOG_BONUS
                - self._log_probability(f"{left} {right}")
            )
            should_merge[boundary] = log_odds > 0 and not should_merge[boundary - 1]
        return (
            from_bytes(data, byte_offsets[~should_merge]),
            lengths_to_offsets(~should_merge)[offsets],
        )

    def _with_hidden_words_apart(
        self, decoded: pa.Array, is_spaced: pa.Array
    ) -> pa.Array:
        """In letter-spaced units, insert word breaks around each hidden word and remove those inside it."""
        if not self.hidden_words:
            return decoded
        spaced_units = decoded.filter(is_spaced).to_pylist()
        resegmented = [
            self._spelt_out.sub(lambda match: f" {match[0].replace(' ', '')} ", unit)
            for unit in spaced_units
        ]
        return pc.replace_with_mask(
            decoded, is_spaced, pa.array(resegmented, pa.large_string())
        )

    @cached_property
    def _spelt_out(self) -> re.Pattern:
        return re.compile(
            "|".join(
                " ?".join(word)
                for word in sorted(self.hidden_words, key=len, reverse=True)
            )
        )

    def _log_probability(self, text: str) -> float:
        symbols = code_points_to_symbols(
            np.frombuffer(f"{text} ".encode("utf-32-le"), "<u4")
        )
        return self.log_probs.take(_encode_trigrams(symbols)).sum()


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit a character trigram model on ``text``, interpolating with lower-order n-grams to avoid zero probabilities."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(N_SYMBOLS**3)
        for batch in batches:
            for texts in blocks(batch["text"], 4 * 2**20):
                units, n_occurrences = pc.value_counts(
                    _split_word_units(texts)[0]
                ).flatten()
                code_points, offsets = _to_code_points(units)
                symbols = np.insert(
                    code_points_to_symbols(
                        np.where(_is_alphanumeric(code_points), code_points, _BREAK)
                    ),
                    offsets[1:],
                    0,
                )
                weights = np.repeat(n_occurrences.to_numpy(), np.diff(offsets) + 1)
                counts += np.bincount(_encode_trigrams(symbols), weights, len(counts))
        return counts

    texts = docs.select(make_valid_utf8("text").alias("text"))
    trigram_counts = sum_over_partitions(texts, count_trigrams, N_SYMBOLS**3).reshape(
        (N_SYMBOLS,) * 3
    )
    trigram_counts[0, 0, 0] = 0
    probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for counts in (
        trigram_counts.sum(axis=(0, 1)),
        trigram_counts.sum(axis=0),
        trigram_counts,
    ):
        totals = counts.sum(axis=-1, keepdims=True)
        probs = np.where(
            totals > 0, 0.98 * counts / np.maximum(totals, 1) + 0.02 * probs, probs
        )
    # Consecutive word breaks count as a single break.
    probs[0, 0, 0] = 1
    return Deobfuscator(np.log(probs, dtype=np.float32).reshape(-1, N_SYMBOLS))


def code_points_to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map each lowercase letter, digit or word break to its model symbol."""
    code_points = code_points.astype(np.int32)
    ascii_symbols = np.where(
        code_points >= ord("a"),
        code_points - ord("a") + 1,
        np.where(code_points > _BREAK, 27, 0),
    )
    return np.where(code_points < 128, ascii_symbols, 28 + code_points % 36)


def _encode_trigrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its two predecessors within the word as one integer. The last symbol must be a word break."""
    prev_symbols = np.roll(symbols, 1)
    return (
        np.roll(prev_symbols, 1) * (prev_symbols > 0) * N_SYMBOLS + prev_symbols
    ) * N_SYMBOLS + symbols


def viterbi(
    starts: np.ndarray,
    stops: np.ndarray,
    labels: np.ndarray,
    arc_scores: np.ndarray,
    log_probs: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode a batch of lattices, yielding the positions and chosen arcs along each best path.

    Arc ``a`` at position ``p`` emits ``labels[a, p]`` with log probability ``arc_scores[a, p]``. The
    state is the last two symbols emitted; each step keeps only the best path into each state.
    """
    lattice_ids = np.arange(len(starts))
    state = np.zeros(len(starts), np.int64)
    score = np.zeros(len(starts))
    active, backpointers = lattice_ids, []
    while len(active):
        positions = starts[lattice_ids[active]] + len(backpointers)
        source_indices, arcs = np.nonzero(np.isfinite(arc_scores[:, positions]).T)
        parent = active[source_indices]
        positions = positions[source_indices]
        lattice_ids = lattice_ids[parent]
        state = state[parent]
        label = labels[arcs, positions]
        symbol = code_points_to_symbols(label)
        is_deletion = label == _NOTHING
        score = (
            score[parent]
            + arc_scores[arcs, positions]
            + np.where(is_deletion, 0, log_probs[state, symbol])
        )
        state = np.where(
            is_deletion, state, (state % N_SYMBOLS * N_SYMBOLS + symbol) * (symbol > 0)
        )
        is_final = positions + 1 == stops[lattice_ids]
        score[is_final] += log_probs[state[is_final], 0]
        state[is_final] = 0

        order = np.lexsort((-score, lattice_ids * N_SYMBOLS**2 + state))
        best = order[run_offsets(lattice_ids[order], state[order])[:-1]]
        lattice_ids = lattice_ids[best]
        state = state[best]
        score = score[best]
        active = np.flatnonzero(~is_final[best])
        backpointers.append(
            np.stack([parent, positions, arcs, is_final], dtype=np.int32)[:, best]
        )

    path_indices = np.empty(0, np.int64)
    for parent, positions, arcs, is_final in reversed(backpointers):
        path_indices = np.concatenate([path_indices, np.flatnonzero(is_final)])
        yield positions[path_indices], arcs[path_indices]
        path_indices = parent[path_indices]


def _build_lattice(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the arc labels and log probabilities for each character.

    Arc 0 is the literal interpretation, arc 1 deletes the character, and the rest are leetspeak substitutions.
    """
    n_arcs = 2 + max(map(len, LEETSPEAK.values()))
    labels = np.zeros((n_arcs, len(code_points)), np.uint32)
    arc_scores = np.full((n_arcs, len(code_points)), -np.inf, np.float32)
    is_alnum = _is_alphanumeric(code_points)
    lengths = np.diff(offsets)
    labels[0], arc_scores[0] = np.where(is_alnum, code_points, _BREAK), 0

    unit_ids = np.repeat(np.arange(len(lengths)), lengths)
    in_word = (sums(np.strings.isalpha(code_points.view("<U1")), offsets) > 0)[unit_ids]
    for leet_char, letters in LEETSPEAK.items():
        positions = np.flatnonzero((code_points == ord(leet_char)) & in_word)
        for arc, letter in enumerate(letters, 2):
            labels[arc, positions], arc_scores[arc, positions] = (
                ord(letter),
                _LOOKALIKE_LOG_PROB,
            )
    is_word_char = is_alnum | (labels[2] > 0)

    is_repeat = (
        is_word_char
        & in_word
        & (code_points == _lag_within_unit(code_points, unit_ids, 1))
    )
    is_stretched = _lag_within_unit(is_repeat, unit_ids, 1) | _lag_within_unit(
        is_repeat, unit_ids, -1
    )
    arc_scores[1, is_repeat] = np.where(
        is_stretched[is_repeat], _STRETCHED_CHAR_LOG_PROB, _DOUBLED_CHAR_LOG_PROB
    )
    is_separator = (
        ~is_alnum
        & in_word
        & _lag_within_unit(is_word_char, unit_ids, 1)
        & _lag_within_unit(is_word_char, unit_ids, -1)
        & ~is_repeat
    )
    is_letter_spacing = is_separator & (
        (code_points == _lag_within_unit(code_points, unit_ids, 2))
        | (code_points == _lag_within_unit(code_points, unit_ids, -2))
    )
    arc_scores[1, is_separator] = _INSERTED_PUNCT_LOG_PROB
    arc_scores[
        0,
        is_separator
        & (code_points > _BREAK)
        & _lag_within_unit(is_alnum, unit_ids, 1)
        & _lag_within_unit(is_alnum, unit_ids, -1),
    ] = _BREAK_WITHOUT_SPACE_LOG_PROB
    arc_scores[0, is_letter_spacing], arc_scores[1, is_letter_spacing] = (
        _BREAK_IN_SPACED_WORD_LOG_PROB,
        0,
    )
    positions = np.flatnonzero(is_repeat)
    excess_repeats = positions[_MAX_RUN_LENGTH - 1 :][
        positions[_MAX_RUN_LENGTH - 1 :] - positions[: 1 - _MAX_RUN_LENGTH]
        < _MAX_RUN_LENGTH
    ]
    arc_scores[:, excess_repeats], arc_scores[1, excess_repeats] = -np.inf, 0
    return labels, arc_scores


def _lag_within_unit(values: np.ndarray, unit_ids: np.ndarray, lag: int) -> np.ndarray:
    """Return the value ``lag`` positions earlier in the same unit, or zero if there is none."""
    return np.roll(values, lag) * (
        np.pad(unit_ids, 2, constant_values=-1)[2 - lag :][: len(unit_ids)] == unit_ids
    )


def _split_word_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase word units, and return the units with per-text offsets.

    A run of single-character words forms one unit, including its spaces.
    """
    words = WordSpans.of(pc.utf8_lower(texts))
    lead_bytes = words.data[words.starts]
    is_single_char = words.lengths == 1 + (lead_bytes >= 0xC0).astype(np.int8) + (
        lead_bytes >= 0xE0
    ) + (lead_bytes >= 0xF0)
    is_continuation = is_single_char & np.roll(is_single_char, 1)
    is_continuation[words.offsets[:-1][np.diff(words.offsets) > 0]] = False
    byte_mask = words.inside.copy()
    byte_mask[words.starts[is_continuation] - 1] = True
    unit_boundaries = np.append(np.flatnonzero(~is_continuation), len(is_continuation))
    units = from_bytes(
        words.data[byte_mask],
        lengths_to_offsets(words.lengths + is_continuation)[unit_boundaries],
    )
    return units, np.searchsorted(unit_boundaries, words.offsets)


def _to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf32_bytes = flat_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        np.asarray(pc.utf8_length(strings))
    )


def _readings_to_strings(labels: np.ndarray, offsets: np.ndarray) -> pa.Array:
    n_bytes = (
        (labels > _NOTHING).astype(np.int8)
        + (labels >= 0x80)
        + (labels >= 0x800)
        + (labels >= 0x10000)
    )
    utf8_bytes = (
        labels[labels > _NOTHING].astype("<u4").tobytes().decode("utf-32-le").encode()
    )
    return from_bytes(
        np.frombuffer(utf8_bytes, np.uint8), lengths_to_offsets(n_bytes)[offsets]
    )


def _is_alphanumeric(code_points: np.ndarray) -> np.ndarray:
    return np.strings.isalnum(code_points.view("<U1"))
