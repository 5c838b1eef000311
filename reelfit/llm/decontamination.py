"""Detect benchmark contamination in documents.

A window of each item's size slides over the documents one word at a time and is fingerprinted with
SimHash. Multi-index hashing over bit blocks finds all items within a Hamming radius of the window's fingerprint
(Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Each
candidate is then verified exactly, using the weighted shingles that it shares with the item.

A window with too few of an item's shingles cannot pass verification, so each window size only scans regions near
shingles of items of that size. The benchmark is sent to the executors in size-bounded pages, and no text is shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log1p,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from reelfit.llm.bitplanes import BitPlanes, add, exceeds, bitwise_majority
from reelfit.llm.frames import row_key
from reelfit.llm.ragged import find_sorted, lengths_to_offsets, concat_ranges
from reelfit.llm.texts import WordSpans, is_alphanumeric, map_text_blocks, hash_shingles
from reelfit.operators.lookup import WEIGHT_COLUMN, Lookup
from reelfit.sources.scratch import materialize

_MATCH_SCHEMA = (
    "struct<item_id bigint, first_word bigint, n_words bigint, similarity double>"
)
_MATCH_ARROW_TYPE = pa.struct(
    dict.fromkeys(["item_id", "first_word", "n_words"], pa.int64())
    | {"similarity": pa.float64()}
)

_MIN_ITEM_BYTES = 256
# Maximum number of 64-bit words in the shingle Bloom filter, and the number of bits each shingle sets in its word.
_FILTER_WORDS, _FILTER_BITS = 2**21, 4
# Number of windows per index lookup. This bounds the candidate pairs that the index has to filter.
_SCAN_CHUNK_SIZE = 16_000


def word_coverage(
    item: np.ndarray, weights: np.ndarray, window: np.ndarray, shingle_words: int
) -> float:
    """Return the weighted fraction of an item's words covered by the window's shingles.

    Each word takes the weight of its rarest shingle. One edit breaks several shingles but uncovers only
    the edited word, so this measure suits short items.
    """
    shingle_weights = np.stack([weights * _is_in(item, window), weights])
    word_weights = np.zeros((2, len(item) + shingle_words - 1))
    for shift in range(shingle_words):
        shifted_view = word_weights[:, shift : shift + len(item)]
        np.maximum(shifted_view, shingle_weights, out=shifted_view)
    covered_weight, total_weight = word_weights.sum(axis=1)
    return covered_weight / total_weight


def shingle_jaccard(
    item: np.ndarray, weights: np.ndarray, window: np.ndarray, _: int
) -> float:
    """Return the weighted Jaccard similarity of two shingle multisets. Shingles not in the item have weight 1."""
    weight_by_shingle = dict(zip(item.tolist(), weights.tolist(), strict=True))
    item_counts = Counter(item.tolist())
    window_counts = Counter(window.tolist())

    def sum_weights(counts: Counter) -> float:
        return math.fsum(
            n * weight_by_shingle.get(shingle, 1) for shingle, n in counts.items()
        )

    return sum_weights(item_counts & window_counts) / sum_weights(
        item_counts | window_counts
    )


@dataclass(frozen=True)
class Matching:
    """Match criteria, and the number of bytes of benchmark text to search for per pass.

    Verbatim copies are always found. An edited copy is found if one of its windows is within the Hamming ``radius``.
    Disabling ``screen`` scans all text at every window size. Neither ``screen`` nor ``page_bytes`` affects the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    measure: Callable[[np.ndarray, np.ndarray, np.ndarray, int], float] = word_coverage
    radius: int = 14
    page_bytes: int = 2 * 2**20
    screen: bool = True


class BenchmarkItem(NamedTuple):
    """A benchmark item. ``weights`` covers the shingles shared with other items; all other shingles have weight 1."""

    item_id: int | None
    text: str
    weights: Mapping[int, float] | None = None


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Return the best-matching window for each document and each benchmark item found in it.

    ``benchmark`` has an integer ``item_id`` and a ``text``. The output columns are ``doc_id``, ``row_key``,
    ``item_id``, ``first_word`` (zero-based), ``n_words`` and ``similarity``.

    Words are case-insensitive runs of letters and digits. Shingles are weighted by their inverse frequency
    across the whole benchmark. An item shorter than one shingle only matches verbatim. A document shorter than
    an item is treated as a single window. Null texts and texts without words never match, duplicate rows are
    deduplicated, and an empty input gives an empty result. Each text is searched in one piece, which takes
    about 15 times its size in memory. The corpus is scanned once, regardless of the number of pages.
    """
    keyed_docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    items = _shingle_benchmark(benchmark, matching.shingle_words)
    n_bytes = (
        items.agg(F.sum(greatest(octet_length("text"), lit(_MIN_ITEM_BYTES)))).first()[
            0
        ]
        or 0
    )
    if matching.screen and n_bytes > matching.page_bytes:
        keyed_docs = materialize(
            keyed_docs.filter(_build_shingle_bloom_filter(items)), "suspects"
        )
    page_results = []
    for page in _paginate_items(_add_shingle_weights(items), matching.page_bytes):
        matches = map_text_blocks(
            "text", BenchmarkPage(page, matching).search, f"array<{_MATCH_SCHEMA}>"
        )
        page_results.append(
            materialize(
                keyed_docs.select("doc_id", "row_key", inline(matches)), "leaks"
            )
        )
    return reduce(DataFrame.unionByName, page_results).distinct()


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the ``n_items`` found and the highest ``similarity`` per input row.

    Clean rows have 0 for both ``n_items`` and ``similarity``. See ``find_leaks`` for the match criteria.
    """
    keyed_docs = docs.select("doc_id", row_key().alias("row_key"))
    with_leak_stats = _aggregate_leaks_per_row(docs, benchmark, matching).attach(
        keyed_docs, "n_items", "similarity"
    )
    report = with_leak_stats.select(
        "doc_id", isnotnull("n_items").alias("contaminated"), "n_items", "similarity"
    )
    return report.fillna(0, ["n_items", "similarity"])


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Return the rows that match no benchmark item, preserving all columns."""
    keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    return (
        _aggregate_leaks_per_row(docs, benchmark, matching)
        .attach(keyed_docs, "n_items")
        .filter(isnull("n_items"))
        .select("row.*")
    )


def _aggregate_leaks_per_row(
    docs: DataFrame, benchmark: DataFrame, matching: Matching
) -> Lookup:
    leaks_by_row = find_leaks(docs, benchmark, matching).groupBy("row_key")
    return Lookup.store(
        leaks_by_row.agg(
            count("*").alias("n_items"), F.max("similarity").alias("similarity")
        ),
        "row_key",
    )


def _shingle_benchmark(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate items, drop those without words, and add a ``serial`` id, ``shingles`` and ``n_words`` per shingle."""

    def shingle_block(texts: pa.Array) -> pa.Array:
        rows = [
            (n_words, np.unique(shingles).view(np.int64))
            for n_words, shingles in _item_shingles(texts, shingle_words)
        ]
        return pa.array(
            rows, pa.struct({"n_words": pa.int64(), "shingles": pa.list_(pa.int64())})
        )

    shingles_col = map_text_blocks(
        "text", shingle_block, "struct<n_words bigint, shingles array<bigint>>"
    )
    items = (
        benchmark.select("item_id", "text").distinct().withColumn("own", shingles_col)
    )
    numbered_items = items.select(
        "item_id", "text", "own.*", monotonically_increasing_id().alias("serial")
    )
    return materialize(numbered_items, "items").filter(F.size("shingles") > 0)


def _build_shingle_bloom_filter(items: DataFrame) -> Column:
    """Build a size-bounded Bloom filter predicate for texts that contain any item's shingle. False positives are possible."""
    shingles = items.select(explode("shingles").alias("shingle"))
    index_mask = min(2 ** (4 * shingles.count()).bit_length(), _FILTER_WORDS) - 1
    shifts = [32 + 6 * i for i in range(_FILTER_BITS)]
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))" for shift in shifts
        )
    )
    nonzero_words = (
        shingles.groupBy(col("shingle").bitwiseAND(index_mask))
        .agg(bit_or(bits))
        .toArrow()
    )
    bitmap = np.zeros(index_mask + 1, np.uint64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy().view(np.uint64)
    shingle_lengths = [
        n_words for (n_words,) in items.select("n_words").distinct().collect()
    ]

    def might_contain(texts: pa.Array) -> pa.Array:
        (words, offsets), has_hit = hash_words(texts), np.zeros(len(texts), bool)
        for hashes in (hash_shingles(words, n_words) for n_words in shingle_lengths):
            probe_bits = reduce(
                np.bitwise_or,
                (np.uint64(1) << (hashes >> shift & 63) for shift in shifts),
            )
            has_hit[
                _text_indices_at(
                    np.flatnonzero(
                        bitmap[hashes & index_mask] & probe_bits == probe_bits
                    ),
                    offsets,
                )
            ] = True
        return pa.array(has_hit)

    return map_text_blocks("text", might_contain, "boolean")


def _add_shingle_weights(items: DataFrame) -> DataFrame:
    """Add IDF weights for shared shingles and select the ``BenchmarkItem`` fields."""
    n_items = lit(max(items.count(), 1))
    occurrences = items.select("serial", explode("shingles").alias("shingle"))
    shared_counts = Lookup.store(
        occurrences.groupBy("shingle")
        .agg(count("*").alias(WEIGHT_COLUMN))
        .filter(col(WEIGHT_COLUMN) > 1),
        "shingle",
    )
    weighted = shared_counts.attach(
        occurrences,
        (log1p(n_items / col(WEIGHT_COLUMN)) / log1p(n_items)).alias("weight"),
    ).dropna()
    weights = map_from_entries(collect_list(struct("shingle", "weight"))).alias(
        "weights"
    )
    return items.join(weighted.groupBy("serial").agg(weights), "serial", "left").select(
        *BenchmarkItem._fields
    )


def _item_shingles(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the shingle length and shingle hashes of each text.

    A text shorter than ``shingle_words`` is a single shingle. A text without words has none.
    """
    words, offsets = hash_words(texts)
    for start, stop in pairwise(offsets.tolist()):
        n_words = min(shingle_words, max(stop - start, 1))
        yield n_words, hash_shingles(words[start:stop], n_words)


def _paginate_items(items: DataFrame, page_bytes: int) -> Iterator[list[BenchmarkItem]]:
    """Yield at least one page of items, sorted by length so that similarly sized items share sliding-window scans."""
    page, n_bytes = [], 0
    for item in items.orderBy(length("text"), "text", "item_id").toLocalIterator():
        item_bytes = max(len(item.text.encode()), _MIN_ITEM_BYTES)
        if page and n_bytes + item_bytes > page_bytes:
            yield page
            page, n_bytes = [], 0
        page.append(BenchmarkItem(*item))
        n_bytes += item_bytes
    yield page


class HammingIndex:
    """Multi-index hash table that finds all stored fingerprints within a Hamming radius of a query.

    Each of the four 16-bit blocks has a tolerance, chosen so that exceeding all four requires more than
    ``radius`` differing bits. A fingerprint is indexed under every block value within tolerance of
    its own, so a search is four exact lookups. Most queries are pruned before that: a table gives each
    block's distance to the nearest stored block, and their sum is a lower bound on the full distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.prints, self.radius = fingerprints, radius
        self.tolerances = (radius - np.arange(4)) // 4
        self.nearest = np.array(
            [
                _nearest_hamming_distances(values)
                for values in _split_fingerprint_blocks(fingerprints)
            ]
        )
        popcounts = np.bitwise_count(np.arange(2**16))
        indices = np.arange(
            len(fingerprints), dtype=np.min_scalar_type(len(fingerprints))
        )
        keys, entries = [], []
        for block, values in enumerate(_split_fingerprint_blocks(fingerprints)):
            flip_masks = np.flatnonzero(popcounts <= self.tolerances[block]).astype(
                np.int32
            )
            keys.append(4 * (values[:, None] ^ flip_masks).ravel() + block)
            entries.append(np.repeat(indices, len(flip_masks)))
        keys = np.concatenate(keys)
        self.entries = np.concatenate(entries)[np.argsort(keys)]
        self.keys, counts = np.unique(keys, return_counts=True)
        self.starts = lengths_to_offsets(counts).astype(np.int32)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query index, stored fingerprint index) pairs within the radius. Pairs may be duplicated."""
        values = _split_fingerprint_blocks(queries)
        min_distances = np.empty((4, len(queries)), np.uint8)
        for block in range(4):
            self.nearest[block].take(
                values[block], out=min_distances[block], mode="wrap"
            )
        query_indices = np.flatnonzero(
            min_distances.sum(axis=0, dtype=np.uint8) <= self.radius
        )
        block, candidate_indices = np.nonzero(
            min_distances[:, query_indices] <= self.tolerances[:, None]
        )
        query_indices = query_indices[candidate_indices]
        buckets = np.searchsorted(
            self.keys,
            4 * values[block, query_indices].astype(np.int32) + block.astype(np.int32),
        )
        counts = self.starts[buckets + 1] - self.starts[buckets]
        query_indices = np.repeat(query_indices, counts)
        entries = self.entries[concat_ranges(self.starts[buckets], counts)]
        within_radius = (
            np.bitwise_count(queries.take(query_indices) ^ self.prints.take(entries))
            <= self.radius
        )
        return query_indices[within_radius], entries[within_radius]


def _split_fingerprint_blocks(fingerprints: np.ndarray) -> np.ndarray:
    """Return a view of the fingerprints with one row per 16-bit block."""
    return fingerprints.view(np.uint16).reshape(-1, 4).T


def _nearest_hamming_distances(values: np.ndarray) -> np.ndarray:
    """Return the minimum Hamming distance from every 16-bit value to ``values``, processing one bit per iteration."""
    distances = np.full(2**16, 16, np.uint8)
    distances[values] = 0
    for _ in range(16):
        # Pair the values that differ in the highest bit, and rotate that bit to the lowest position.
        bit_clear, bit_set = distances.reshape(2, -1)
        distances = np.column_stack(
            [np.minimum(bit_clear, bit_set + 1), np.minimum(bit_set, bit_clear + 1)]
        ).ravel()
    return distances


def window_fingerprints(
    shingles: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size that fits in ``shingles``, with the SimHash of every sliding window of that size.

    ``sizes`` must be ascending, because the bit counts for each size are built incrementally from the previous one.
    """

    def merge_counts(
        left: BitPlanes, left_size: int, right: BitPlanes, size: int
    ) -> BitPlanes:
        n_windows = len(shingles) - size + 1
        return add(
            [plane[:n_windows] for plane in left],
            [plane[left_size:] for plane in right],
            size,
        )

    def count_bits(size: int) -> BitPlanes:
        if size == 1:
            return [shingles]
        if size % 2:
            return merge_counts(count_bits(size - 1), size - 1, [shingles], size)
        half_counts = count_bits(size // 2)
        return merge_counts(half_counts, size // 2, half_counts, size)

    counts, prev_size = [], 0
    for size in sizes:
        if size > len(shingles):
            return
        counts = merge_counts(counts, prev_size, count_bits(size - prev_size), size)
        prev_size = size
        yield size, exceeds(counts, size // 2)


class _SearchTarget(NamedTuple):
    item_id: int | None
    shingle_words: int
    shingles: np.ndarray
    weights: np.ndarray
    least_hits: float


class BenchmarkPage:
    """A page of benchmark items, indexed by fingerprint, with the shingles used to prefilter each window size's scan."""

    def __init__(self, items: Sequence[BenchmarkItem], matching: Matching):
        texts = pa.array([item.text for item in items], pa.large_string())
        words, offsets = hash_words(texts)
        self.matching = matching
        self.items = []
        sizes = []
        fingerprints = []
        shingles_by_size = defaultdict(list)
        item_shingles = _item_shingles(texts, matching.shingle_words)
        self.least_hits = {}
        for item, start, (n_words, shingles) in zip(
            items, offsets[:-1], item_shingles, strict=True
        ):
            if len(shingles):
                weights = np.array(
                    [
                        (item.weights or {}).get(shingle, 1.0)
                        for shingle in shingles.view(np.int64).tolist()
                    ]
                )
                # Under either similarity measure, a shared shingle contributes a weight of at most its word count.
                min_hits = matching.min_similarity * weights.sum() / n_words - 1e-9
                self.items.append(
                    _SearchTarget(item.item_id, n_words, shingles, weights, min_hits)
                )
                # Use an odd word count to avoid majority-vote ties. The last word may therefore only count in verification.
                sizes.append((len(shingles) + n_words - 2) | 1)
                fingerprints.append(bitwise_majority(words[start : start + sizes[-1]]))
                shingles_by_size[sizes[-1]].append(shingles)
                self.least_hits[sizes[-1]] = min(
                    self.least_hits.get(sizes[-1], math.inf), min_hits
                )
        self.sizes = np.array(sizes, np.int64)
        self.index = HammingIndex(np.array(fingerprints, np.uint64), matching.radius)
        self.cues = {
            size: np.unique(np.concatenate(shingles))
            for size, shingles in shingles_by_size.items()
        }
        self.all_cues = pa.array(
            np.concatenate([np.empty(0, np.uint64), *self.cues.values()])
        )
        self.shingle_lengths = {item.shingle_words for item in self.items}

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text. Similarity ties are broken by the smallest Hamming distance."""
        words, offsets = hash_words(texts)
        shingles_by_length = {
            n_words: hash_shingles(words, n_words) for n_words in self.shingle_lengths
        }
        scan_ranges = dict(self._reaches(shingles_by_length, len(words)))
        matches = [[] for _ in range(len(texts))]
        candidates = chain(
            self._sliding(words, offsets, scan_ranges),
            self._whole(words, offsets, scan_ranges),
        )
        for (text_index, item_index), group in groupby(
            sorted(set(candidates)), lambda candidate: candidate[:2]
        ):
            target, text_start = self.items[item_index], int(offsets[text_index])
            text_shingles = shingles_by_length[target.shingle_words][
                text_start : max(
                    offsets[text_index + 1] - target.shingle_words + 1, text_start
                )
            ]
            matches[text_index] += self._verified(
                target, text_shingles, [start - text_start for *_, start in group]
            )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _verified(
        self, item: _SearchTarget, text_shingles: np.ndarray, starts: Sequence[int]
    ) -> list[tuple]:
        """Return the most similar candidate window as a one-element list, or an empty list if none meets the threshold."""

        def compute_similarity(window: np.ndarray) -> float:
            return round(
                self.matching.measure(
                    item.shingles, item.weights, window, item.shingle_words
                ),
                12,
            )

        # Upper bound: the similarity of a window made of exactly the item's shingles that occur in any candidate window.
        sorted_starts = np.sort(starts)
        candidate_shingles = text_shingles[
            concat_ranges(
                sorted_starts,
                np.minimum(
                    np.diff(sorted_starts, append=len(text_shingles)),
                    len(item.shingles),
                ),
            )
        ]
        best_match = []
        best_similarity = 0
        upper_bound = compute_similarity(
            item.shingles[_is_in(item.shingles, candidate_shingles)]
        )
        for start in starts if upper_bound >= self.matching.min_similarity else ():
            window = text_shingles[start : start + len(item.shingles)]
            if (
                best_similarity
                < (similarity := compute_similarity(window))
                >= self.matching.min_similarity
            ):
                best_match = [
                    (
                        item.item_id,
                        start,
                        len(window) + item.shingle_words - 1,
                        similarity,
                    )
                ]
                best_similarity = similarity
            if best_similarity == upper_bound:
                break
        return best_match

    def _reaches(
        self, shingles_by_length: Mapping[int, np.ndarray], n_words: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window size that needs scanning, with a two-row array of the starts and lengths of its scan ranges."""
        if not self.matching.screen or not shingles_by_length:
            yield from ((size, np.array([[0], [n_words]])) for size in self.cues)
            return
        hit_positions = [
            np.flatnonzero(pc.is_in(shingles, self.all_cues))
            for shingles in shingles_by_length.values()
        ]
        hit_shingles = np.concatenate(
            [
                shingles[positions]
                for shingles, positions in zip(
                    shingles_by_length.values(), hit_positions, strict=True
                )
            ]
        )
        order = np.argsort(hit_shingles)
        hit_positions, hit_shingles = (
            np.concatenate(hit_positions)[order],
            hit_shingles[order],
        )
        for size, shingles in self.cues.items():
            left = np.searchsorted(hit_shingles, shingles)
            right = np.searchsorted(hit_shingles, shingles, "right")
            if len(
                positions := np.sort(hit_positions[concat_ranges(left, right - left)])
            ):
                is_range_start = np.diff(positions, prepend=-3 * size) > 2 * size
                starts, stops = np.clip(
                    [
                        positions[is_range_start] - size,
                        positions[np.roll(is_range_start, -1)] + size,
                    ],
                    0,
                    n_words,
                )
                n_hits = np.diff(np.flatnonzero(is_range_start), append=len(positions))
                yield size, np.stack([starts, stops - starts])[
                    :, n_hits >= self.least_hits[size]
                ]

    def _sliding(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        scan_ranges: Mapping[int, np.ndarray],
    ) -> Iterator[tuple]:
        """Yield (text index, item index, distance, start) for item-sized windows within an item's Hamming radius.

        Windows that cross a text boundary are skipped.
        """
        for size, ranges in scan_ranges.items():
            positions = concat_ranges(*ranges)
            for chunk in (
                positions[chunk_start : chunk_start + _SCAN_CHUNK_SIZE + size - 1]
                for chunk_start in range(0, len(positions), _SCAN_CHUNK_SIZE)
            ):
                for _, fingerprints in window_fingerprints(words[chunk], [size]):
                    starts = chunk[: len(fingerprints)]
                    ends = chunk[size - 1 :]
                    is_valid = (ends - starts < size) & (
                        ends < offsets[_text_indices_at(starts, offsets) + 1]
                    )
                    yield from self._near(
                        fingerprints[is_valid],
                        starts[is_valid],
                        offsets,
                        self.sizes == size,
                    )

    def _whole(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        scan_ranges: Mapping[int, np.ndarray],
    ) -> Iterator[tuple]:
        """Yield the same tuples as ``_sliding`` for whole texts within the Hamming radius of a longer item."""
        lengths = np.diff(offsets)
        is_candidate = np.zeros(len(offsets) - 1, bool)
        for size, ranges in scan_ranges.items():
            text_indices = _text_indices_at(concat_ranges(*ranges), offsets)
            is_candidate[text_indices[lengths[text_indices] < size]] = True
        for text_index in np.flatnonzero(is_candidate):
            fingerprint = np.array(
                [
                    bitwise_majority(
                        words[offsets[text_index] : offsets[text_index + 1]]
                    )
                ],
                np.uint64,
            )
            yield from self._near(
                fingerprint,
                offsets[[text_index]],
                offsets,
                self.sizes > lengths[text_index],
            )

    def _near(
        self,
        fingerprints: np.ndarray,
        starts: np.ndarray,
        offsets: np.ndarray,
        item_mask: np.ndarray,
    ) -> Iterator[tuple]:
        window_indices, item_indices = self.index.search(fingerprints)
        distances = np.bitwise_count(
            fingerprints[window_indices] ^ self.index.prints[item_indices]
        )
        candidates = np.column_stack(
            [
                _text_indices_at(starts[window_indices], offsets),
                item_indices,
                distances,
                starts[window_indices],
            ]
        )
        return map(tuple, candidates[item_mask[item_indices]].tolist())


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each lowercased run of letters and digits, and return the hashes with per-text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
    )
    words = WordSpans.of(pc.replace_substring(normalized, "ß", "ss"), is_alphanumeric)
    return words.hashes(), words.offsets


def _is_in(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    return find_sorted(np.sort(test_values), values) >= 0


def _text_indices_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1
