"""Detect periodic runs (tandem repeats) in text, such as those produced by faulty generators and scrapers.

The word ids of a block of texts are compressed by Re-Pair into a single grammar of binary rules. Every run
is fully contained in some lowest rule and crosses the boundary between that rule's two children (I et al.,
"Detecting regularities on grammar-compressed strings", 2015). Each rule is therefore searched only once, at
its boundary, however often it occurs. Matches are mapped to every occurrence of the rule, and fragments of
the same run are merged. Hashes only generate candidate periods, which are verified by comparing words.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    expr,
    format_string,
    get,
    sha2,
    size,
    transform,
)

from reelfit.functions.matrices import splitmix64
from reelfit.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from reelfit.llm.texts import WordSpans, distinct, map_text_blocks

_RUNS_SCHEMA = "struct<n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string>"

_HASH_BASE = 0x9E3779B97F4A7C15


def find_runs(docs: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Find the periodic runs in each row, returning ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text.

    Words are split on ASCII whitespace and indexed from 0. A run has a ``start``, a ``length`` and a minimal
    ``period``. It spans at least ``min_repeats`` periods and ``min_words`` words, and cannot be extended in
    either direction. Runs may overlap or nest, and are sorted by start, then period. ``collapsed`` drops
    every word that lies in a run beyond its first period, and joins the rest with single spaces.

    Null text is treated as empty: it has no runs and collapses to an empty string. Null ids and duplicate
    rows are preserved, and empty input returns no rows. A period can be up to a quarter of the text, so each
    text is searched in full, which takes about 200 bytes of memory per word.
    """
    if min_repeats < 4:
        raise ValueError(
            "min_repeats must be at least 4, so that two periods lie on one side of any boundary"
        )
    result_col = map_text_blocks(
        "text", partial(_find_runs_in_block, min_repeats, min_words), _RUNS_SCHEMA
    )
    return docs.select("doc_id", result_col.alias("found")).select("doc_id", "found.*")


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each ``find_runs`` row as a fixed-size row with ``n_runs``, the longest run and SHA-256 digests.

    Ties for the longest run go to the first one listed; its four columns are null if there are no runs.
    ``exponent_milli`` is its number of periods in thousandths. ``runs_sha256`` hashes one
    ``start,length,period`` line per run.
    """
    lengths = col("runs")["length"]
    longest = get("runs", (array_position(lengths, array_max(lengths)) - 1).cast("int"))
    lines = transform(
        "runs",
        lambda run: format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return runs_df.withColumn("longest", longest).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


class GrammarRules(NamedTuple):
    """The rules created in one pass, each represented by one word span it expands to, and all their occurrences.

    Rule ``r`` expands to the words from ``starts[r]`` up to ``stops[r]``, and its right child begins at
    ``boundaries[r]``. Occurrence ``u`` is an instance of rule ``used[u]`` at word position ``places[u]``.
    """

    starts: np.ndarray
    boundaries: np.ndarray
    stops: np.ndarray
    used: np.ndarray
    places: np.ndarray


def find_maximal_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_repeats: int, min_words: int
) -> np.ndarray:
    """Return all runs in the texts' word ids as a 3 x N array of start, length and period, sorted by start and period."""
    finder = _RunFinder(word_ids, min_repeats, min_words)
    fragments = [
        _map_runs_to_occurrences(finder.crossing_runs(rules), rules)
        for rules in re_pair(word_ids, offsets)
    ]
    return _merge_overlapping_runs(*np.hstack([np.empty((3, 0), np.int64), *fragments]))


def re_pair(word_ids: np.ndarray, offsets: np.ndarray) -> Iterator[GrammarRules]:
    """Replace repeated pairs with rules until none remain, then merge each text's symbols pairwise into one root.

    Each pass replaces many pairs; when two overlap, the more frequent one is chosen. A symbol is stored at
    the position of its first word. A pair that occurs only once can never recur, so it is not recounted.
    """
    symbols = word_ids.astype(np.int64)
    n_symbols = int(word_ids.max(initial=0)) + 1
    next_pos = np.arange(1, len(word_ids) + 1)
    prev_pos = np.arange(-1, len(word_ids))
    is_text_start = np.zeros(len(word_ids) + 1, bool)
    is_symbol_start = np.ones(len(word_ids), bool)
    is_text_start[offsets] = True
    may_repeat = ~is_text_start[1:]
    while len(lefts := np.flatnonzero(may_repeat)):
        rights = next_pos[lefts]
        pairs, pair_ids = distinct(symbols[lefts] << 32 | symbols[rights])
        counts = np.bincount(pair_ids)
        may_repeat[lefts] = is_repeated = (counts > 1)[pair_ids]
        # Break ties by hash, so that a repeated passage halves every few passes instead of shrinking word by word.
        ranks = counts << 32 | (
            splitmix64(pairs.to_numpy().view(np.uint64)) >> 32
        ).view(np.int64)
        lefts = lefts[is_repeated]
        rights = rights[is_repeated]
        pair_ids = pair_ids[is_repeated]
        is_selected = _resolve_overlapping_pairs(
            ranks[pair_ids], overlaps_next=lefts[1:] == rights[:-1]
        )
        lefts = lefts[is_selected]
        rights = rights[is_selected]
        stops, (replaced_pairs, rule_ids) = next_pos[rights], distinct(
            pair_ids[is_selected]
        )
        representatives = np.empty(len(replaced_pairs), np.int64)
        representatives[rule_ids] = np.arange(len(rule_ids))
        yield GrammarRules(
            lefts[representatives],
            rights[representatives],
            stops[representatives],
            rule_ids,
            lefts,
        )

        symbols[lefts], n_symbols = n_symbols + rule_ids.astype(
            np.int64
        ), n_symbols + len(replaced_pairs)
        next_pos[lefts], prev_pos[stops] = stops, lefts
        is_symbol_start[rights] = may_repeat[rights] = False
        may_repeat[lefts] = ~is_text_start[stops]
        may_repeat[prev_pos[lefts[~is_text_start[lefts]]]] = True

    positions = np.flatnonzero(is_symbol_start)
    while (
        n_pairs := np.diff(symbol_offsets := np.searchsorted(positions, offsets)) // 2
    ).any():
        left_idx = np.repeat(symbol_offsets[:-1], n_pairs) + 2 * concat_ranges(
            np.zeros_like(n_pairs), n_pairs
        )
        lefts = positions[left_idx]
        rights = positions[left_idx + 1]
        next_pos[lefts] = next_pos[rights]
        yield GrammarRules(lefts, rights, next_pos[lefts], np.arange(len(lefts)), lefts)
        positions = np.delete(positions, left_idx + 1)


def _resolve_overlapping_pairs(
    ranks: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that outrank those they overlap. In a run of one symbol, only alternate pairs qualify."""
    indices = np.arange(len(ranks))
    continues_run = np.zeros(len(ranks), bool)
    continues_run[1:] = overlaps_next & (ranks[1:] == ranks[:-1])
    is_selected = (indices - np.maximum.accumulate(indices * ~continues_run)) & 1 == 0
    ranks = ranks * is_selected
    is_selected[1:] &= ~overlaps_next | (ranks[1:] > ranks[:-1])
    is_selected[:-1] &= ~overlaps_next | (ranks[:-1] > ranks[1:])
    return is_selected


class _RunFinder:
    """Finds runs in grammar rules by searching the words they expand to."""

    def __init__(self, word_ids: np.ndarray, min_repeats: int, min_words: int):
        self._words = word_ids
        self._min_repeats = min_repeats
        self._min_words = min_words
        self._powers = np.cumulative_prod(
            np.full(len(word_ids), _HASH_BASE, np.uint64), include_initial=True
        )
        self._hashes = np.cumulative_sum(
            splitmix64(word_ids.astype(np.uint64) + 1) * self._powers[:-1],
            include_initial=True,
        )

    def crossing_runs(self, rules: GrammarRules) -> np.ndarray:
        """Return the runs that cross a rule boundary as a 4 x N array of rule, start, stop and period.

        Each run is clipped to its rule and has a square (two equal periods) immediately before or after the
        boundary. The shortest square is extended first; longer squares within that extension only repeat it
        and are skipped.
        """
        results = [np.empty((4, 0), np.int64)]
        for before in (True, False):
            rule_ids, square_starts, periods = self._squares(rules, before)
            while len(rule_ids):
                rule_offsets = run_offsets(rule_ids)
                rule = rule_ids[rule_offsets[:-1]]
                start = square_starts[rule_offsets[:-1]]
                period = periods[rule_offsets[:-1]]
                stop = (
                    start
                    + period
                    + self._agreement(
                        start, period, rules.stops[rule] - start - period, +1
                    )
                )
                has_square = stop - start >= 2 * period
                start = start - self._agreement(
                    start - 1, period, start - rules.starts[rule], -1
                )
                is_run = has_square & (
                    stop - start
                    >= np.maximum(self._min_repeats * period, self._min_words)
                )
                crosses_boundary = (start < rules.boundaries[rule]) & (
                    rules.boundaries[rule] < stop
                )
                results.append(
                    np.stack([rule, start, stop, period])[:, is_run & crosses_boundary]
                )

                group = offsets_to_segment_ids(rule_offsets)
                is_pending = (
                    ~has_square[group]
                    | (square_starts < start[group])
                    | (square_starts + 2 * periods > stop[group])
                )
                is_pending[rule_offsets[:-1]] = False
                rule_ids = rule_ids[is_pending]
                square_starts = square_starts[is_pending]
                periods = periods[is_pending]
        return np.hstack(results)

    def _squares(
        self, rules: GrammarRules, before: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rule, start and period of each hash-matched square next to a boundary, sorted by rule and period."""
        lengths = rules.stops - rules.starts
        child_lengths = (
            rules.boundaries - rules.starts
            if before
            else rules.stops - rules.boundaries
        )
        n_periods = np.minimum(child_lengths // 2, lengths // self._min_repeats) * (
            lengths >= self._min_words
        )
        rule, period = offsets_to_segment_ids(
            lengths_to_offsets(n_periods)
        ), concat_ranges(np.ones_like(n_periods), n_periods)
        start = rules.boundaries[rule] - (2 * period if before else 0)
        candidates = np.flatnonzero(self._words[start] == self._words[start + period])
        rule, start, period = rule[candidates], start[candidates], period[candidates]
        start_hash, mid_hash, end_hash = (
            self._hashes[start + n * period] for n in range(3)
        )
        is_match = (mid_hash - start_hash) * self._powers[period] == end_hash - mid_hash
        return rule[is_match], start[is_match], period[is_match]

    def _agreement(
        self,
        positions: np.ndarray,
        distances: np.ndarray,
        limits: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Count the consecutive words from each position that equal the word ``distances`` ahead, up to ``limits``."""
        n_matched = np.zeros_like(positions)
        active = np.flatnonzero(limits)
        stride = 8
        while len(active):
            n_steps = np.minimum(limits[active] - n_matched[active], stride)
            query_idx = np.repeat(active, n_steps)
            step = concat_ranges(n_matched[active], n_steps)
            word_idx = positions[query_idx] + direction * step
            is_mismatch = (
                self._words[word_idx] != self._words[word_idx + distances[query_idx]]
            )
            n_matched[active] = n_scanned = n_matched[active] + n_steps
            np.minimum.at(n_matched, query_idx[is_mismatch], step[is_mismatch])
            active = active[
                (n_matched[active] == n_scanned) & (n_scanned < limits[active])
            ]
            stride = min(2 * stride, 2**16)
        return n_matched


def _map_runs_to_occurrences(runs: np.ndarray, rules: GrammarRules) -> np.ndarray:
    """Return the start, stop and period of each run at every occurrence of its rule."""
    rule, start, stop, period = runs[:, np.argsort(runs[0])]
    runs_per_rule = np.bincount(rule, minlength=len(rules.starts))
    runs_per_occurrence = runs_per_rule[rules.used]
    run_idx = concat_ranges(
        lengths_to_offsets(runs_per_rule)[rules.used], runs_per_occurrence
    )
    shift = np.repeat(rules.places, runs_per_occurrence) - rules.starts[rule[run_idx]]
    return np.stack([start[run_idx] + shift, stop[run_idx] + shift, period[run_idx]])


def _merge_overlapping_runs(
    start: np.ndarray, stop: np.ndarray, period: np.ndarray
) -> np.ndarray:
    """Merge fragments that have the same period and overlap by at least one full period."""
    order = np.lexsort((start, period))
    start = start[order]
    stop = stop[order]
    period = period[order]
    # Pack the period into the high bits so that the running maximum resets for each period.
    max_stop = np.maximum.accumulate(period << 32 | stop) & 0xFFFFFFFF
    is_new_run = np.ones(len(start), bool)
    is_new_run[1:] = (period[1:] != period[:-1]) | (
        start[1:] + period[1:] > max_stop[:-1]
    )
    runs = np.stack(
        [
            start[is_new_run],
            max_stop[np.roll(is_new_run, -1)] - start[is_new_run],
            period[is_new_run],
        ]
    )
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_runs_in_block(min_repeats: int, min_words: int, texts: pa.Array) -> pa.Array:
    spans = WordSpans.of(texts)
    words, offsets = spans.strings(), spans.offsets
    del spans
    start, length, period = find_maximal_runs(
        distinct(words)[1], offsets, min_repeats, min_words
    )
    list_offsets = np.searchsorted(start, offsets)
    runs = pa.record_batch(
        {
            "start": start - offsets[offsets_to_segment_ids(list_offsets)],
            "length": length,
            "period": period,
        }
    )

    n_starts, n_stops = (
        np.bincount(edges, minlength=len(words) + 1)
        for edges in (start + period, start + length)
    )
    keep_mask = np.cumsum(n_starts - n_stops)[:-1] == 0
    collapsed_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    columns = {
        "n_words": np.diff(offsets),
        "runs": pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), runs.to_struct_array()
        ),
        "collapsed": pc.binary_join(
            collapsed_words, pa.scalar(" ", pa.large_string())
        ).cast(pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()
