"""Re-Pair grammar compression of a sequence of ids (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces many
pairs at once; when two overlap, the more frequent one takes priority, as it would in sequential Re-Pair.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

from reelfit.llm.ragged import lengths_to_offsets

_HEADER_FORMAT = "<4sIII"
_MAGIC = b"RPG1"

# Storing a rule costs about four symbols, so a pair must occur more often than that to save space.
_MIN_PAIR_COUNT = 5
# Stop compressing once a pass shortens the sequence by less than this fraction.
_MIN_GAIN = 0.02
_HASH_TABLE_BITS = 19


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of ids.

    Symbols below ``n_terminals`` are ids, and symbol ``n_terminals + i`` expands to the pair in ``rules[i]``.
    ``spans[i]`` is the expanded length of that rule, and ``sequence`` expands to the original ids.
    """

    n_terminals: int
    rules: np.ndarray
    spans: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Self:
        """Compress ``ids`` into a grammar. All ids must be below 2**31."""
        sequence = ids.astype(np.uint32)
        n_terminals = int(sequence.max(initial=0)) + 1
        grammar = cls(
            n_terminals, np.empty((0, 2), np.uint32), np.empty(0, np.uint32), sequence
        )
        while len(sequence) >= 2 * _MIN_PAIR_COUNT:
            positions, rule_ids, rules = _find_pair_replacements(sequence)
            sequence[positions] = n_terminals + len(grammar.rules) + rule_ids
            sequence = np.delete(sequence, positions + 1)
            spans = np.concatenate(
                [grammar.spans, grammar.lengths(rules).sum(axis=1, dtype=np.uint32)]
            )
            grammar = cls(
                n_terminals, np.concatenate([grammar.rules, rules]), spans, sequence
            )
            if len(positions) < _MIN_GAIN * len(sequence):
                break
        return grammar

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        """Return the number of ids each symbol expands to."""
        return np.insert(self.spans, 0, 1).take(
            symbols.view(np.int32) - (self.n_terminals - 1), mode="clip"
        )

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        offsets = lengths_to_offsets(self.lengths(self.sequence))
        start = max(start, 0)
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        ids = np.empty(max(stop - start, 0), np.uint32)
        symbols = self.sequence
        positions = offsets[:-1] - start
        is_partial = len(ids) < offsets[-1]
        while len(symbols) and len(ids):
            if is_partial:
                in_range = (positions < len(ids)) & (
                    positions + self.lengths(symbols) > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # Nonterminals are written as placeholders and later overwritten by their own expansion.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.n_terminals)
            left, right = self.rules.take(
                symbols[nonterminal_idx] - self.n_terminals, axis=0
            ).T
            positions = positions[nonterminal_idx]
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self.lengths(left)])
        return ids

    def to_bytes(self) -> bytes:
        """Serialize as a header, the spans as 32-bit integers, then the rule and sequence symbols, all little-endian.

        The low 16 bits of the symbols come first, followed by one bit plane for each additional bit needed.
        """
        symbols = np.concatenate([self.rules.ravel(), self.sequence])
        high_bits = range(16, (self.n_terminals + len(self.rules) - 1).bit_length())
        planes = (np.packbits(symbols & (1 << bit) != 0) for bit in high_bits)
        header = struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            self.n_terminals,
            len(self.rules),
            len(self.sequence),
        )
        return b"".join(
            [header, self.spans.astype("<u4"), symbols.astype("<u2"), *planes]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a grammar written by ``to_bytes``."""
        magic, n_terminals, n_rules, length = struct.unpack_from(_HEADER_FORMAT, data)
        if magic != _MAGIC:
            raise ValueError("these bytes don't hold a grammar")
        n_symbols = 2 * n_rules + length
        offset = struct.calcsize(_HEADER_FORMAT) + 4 * n_rules
        symbols = np.frombuffer(data, "<u2", n_symbols, offset).astype(np.uint32)
        offset += 2 * n_symbols
        for bit in range(16, (n_terminals + n_rules - 1).bit_length()):
            plane = np.frombuffer(data, np.uint8, -(-n_symbols // 8), offset)
            symbols |= np.unpackbits(plane, count=n_symbols).astype(np.uint32) << bit
            offset += len(plane)
        spans = np.frombuffer(data, "<u4", n_rules, struct.calcsize(_HEADER_FORMAT))
        return cls(
            n_terminals,
            symbols[: 2 * n_rules].reshape(-1, 2),
            spans,
            symbols[2 * n_rules :],
        )


def _find_pair_replacements(
    sequence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of the pairs to replace in one pass, the new rule index of each, and the new rules.

    Pairs are counted in a hash table without probing. When pairs collide in a slot, only one gets a
    rule and the others are deferred to a later pass.
    """
    pairs = np.ndarray(len(sequence) - 1, np.uint64, sequence, strides=(4,)).copy()
    n_bits = min(len(pairs).bit_length() + 2, _HASH_TABLE_BITS)
    slots = (pairs * np.uint64(0x9E3779B97F4A7C15) >> (64 - n_bits)).view(np.int64)
    counts = np.bincount(slots, minlength=2**n_bits)
    frequent_slots = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    slot_ranks = np.zeros(len(counts), np.int32)
    slot_ranks[frequent_slots[np.argsort(counts[frequent_slots], kind="stable")]] = (
        np.arange(1, len(frequent_slots) + 1)
    )
    pair_ranks = slot_ranks.take(slots)
    # Pairs overlap within a run of identical symbols, so only every other one can be replaced.
    repeat_idx = np.flatnonzero(slots[1:] == slots[:-1]) + 1
    run_start = np.maximum.accumulate(
        np.where(np.diff(repeat_idx, prepend=-1) > 1, repeat_idx, 0)
    )
    pair_ranks[repeat_idx[(repeat_idx - run_start) % 2 == 0]] = 0

    is_local_max = pair_ranks > 0
    is_local_max[1:] &= pair_ranks[1:] > pair_ranks[:-1]
    is_local_max[:-1] &= pair_ranks[:-1] > pair_ranks[1:]
    positions = np.flatnonzero(is_local_max)
    pairs = pairs.take(positions)
    slots = slots.take(positions)
    pair_by_slot = np.zeros(len(counts), np.uint64)
    pair_by_slot[slots] = pairs
    owns_slot = pair_by_slot.take(slots) == pairs
    rule_slots = np.flatnonzero(np.bincount(slots[owns_slot]) >= _MIN_PAIR_COUNT)
    rule_ids = np.full(len(counts), -1, np.int32)
    rule_ids[rule_slots] = np.arange(len(rule_slots))
    rule_ids = rule_ids.take(slots)
    selected_idx = np.flatnonzero(owns_slot & (rule_ids >= 0))
    return (
        positions[selected_idx],
        rule_ids[selected_idx],
        pair_by_slot[rule_slots].view(np.uint32).reshape(-1, 2),
    )
