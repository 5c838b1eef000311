"""Language identification using prediction by partial matching (PPM): pick the model that compresses a text best.

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was seen, after an escape from each longer context. Escapes use method C with
exclusion (Moffat, "Implementing the PPM data compression scheme", 1990). Counts are frozen during
scoring, so a byte's cost depends only on its context and is computed once per block.

The number of n-grams sent to tasks is bounded. Larger models send only the most frequent contexts, and
the costs of the remaining bytes are joined in from the stored counts. No counts are dropped.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    expr,
    first,
    floor,
    greatest,
    inline,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    percentile,
    pmod,
    posexplode,
    shiftright,
    struct,
    try_element_at,
    xxhash64,
)

from reelfit.functions.matrices import lists_to_matrix
from reelfit.functions.vectors import array_of_exprs
from reelfit.llm.frames import row_key
from reelfit.llm.ragged import (
    find_sorted,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    sums,
)
from reelfit.llm.texts import (
    BLOCK_BYTES,
    blocks,
    distinct,
    flat_bytes,
    padded_bytes,
    map_text_blocks,
)
from reelfit.operators.lookup import WEIGHT_COLUMN, Lookup, count_ratings
from reelfit.session import compute_num_tasks
from reelfit.sources.scratch import checkpoint, materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang string, score double, bits_per_byte double>"
_PARTIAL_SCORE_SCHEMA = "struct<bits array<double>, rare array<struct<gram bigint, n bigint>>, n_bytes bigint>"

# Padding for the context of a text's first byte. This byte never occurs in valid UTF-8.
_START_BYTE = b"\xff"
# Tolerance above a language's cost limit, so that one unusual name doesn't get a short text rejected.
_SPARE_BITS = 64
# Approximate maximum number of n-grams in a page, the partition of stored counts that one task loads.
_NGRAMS_PER_PAGE = 2**22


def iter_byte_ngrams(
    texts: pa.Array, order: int, chunk_size: int = 5 * BLOCK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield byte n-grams packed into integers, along with the offsets of each text's n-grams.

    An n-gram holds one byte in its lowest bits and the ``order`` preceding bytes above it. Input is
    processed ``chunk_size`` bytes at a time, so a very long text needs no more memory than a block.
    """
    data, offsets = padded_bytes(texts, before=_START_BYTE * order)
    padding_idx = concat_ranges(offsets[:-1], np.full(len(texts), order))
    unpadded_offsets = flat_bytes(texts)[1]
    for start in range(order, len(data), chunk_size):
        stop = min(start + chunk_size, len(data))
        ngrams = np.zeros(stop - start, np.uint32 if order < 4 else np.uint64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : stop - lag]
        pad_start, pad_stop = np.searchsorted(padding_idx, [start, stop])
        ngrams = np.delete(ngrams, padding_idx[pad_start:pad_stop] - start)
        yield ngrams, (unpadded_offsets - (start - pad_start)).clip(0, len(ngrams))


class _Level:
    """One level of a context tree: the contexts of a given length and the n-grams that extend them, both sorted."""

    def __init__(
        self,
        depth: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        parent: "_Level | None",
    ):
        sort_idx = np.argsort(ngrams)
        self.mask = 256 ** (depth + 1) - 1
        self.grams = ngrams[sort_idx]
        self.counts = counts[sort_idx]
        offsets = run_offsets(self.grams >> 8)
        self.contexts = self.grams[offsets[:-1]] >> 8
        self.totals = sums(self.counts, offsets)
        self.n_symbols = np.diff(offsets)
        # PPM exclusion: the counts that an escape from each context removes from the next shorter context.
        parent_counts = (
            parent.counts[find_sorted(parent.grams, self.grams & parent.mask)]
            if parent
            else self.counts
        )
        self.ruled_out = sums(parent_counts, offsets)


class ContextTree:
    """The PPM counts for one language. Every suffix of a stored n-gram must also be stored."""

    def __init__(self, depths: np.ndarray, ngrams: np.ndarray, counts: np.ndarray):
        self.levels: list[_Level] = []
        for depth in range(depths.max(initial=-1) + 1):
            at_depth = depths == depth
            self.levels.append(
                _Level(
                    depth,
                    ngrams[at_depth],
                    counts[at_depth],
                    self.levels[-1] if depth else None,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte. Unseen bytes are treated as equally likely."""
        probability = np.ones(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        excluded_count = np.zeros(len(ngrams))
        excluded_symbols = np.zeros(len(ngrams))
        for level in reversed(self.levels):
            rows = np.flatnonzero(pending)
            context_idx = find_sorted(level.contexts, (ngrams[rows] & level.mask) >> 8)
            rows = rows[context_idx >= 0]
            context_idx = context_idx[context_idx >= 0]
            ngram_idx = find_sorted(level.grams, ngrams[rows] & level.mask)
            # Escaping costs zero bits when all of a context's symbols are already excluded.
            escape_count = np.maximum(
                level.n_symbols[context_idx] - excluded_symbols[rows], 1
            )
            total = level.totals[context_idx] - excluded_count[rows] + escape_count
            probability[rows] *= (
                np.where(ngram_idx >= 0, level.counts[ngram_idx], escape_count) / total
            )
            pending[rows] = ngram_idx < 0
            excluded_count[rows], excluded_symbols[rows] = (
                level.ruled_out[context_idx],
                level.n_symbols[context_idx],
            )
        probability[pending] /= 256 - excluded_symbols[pending]
        return -np.log2(probability)


@dataclass(frozen=True)
class Coder:
    """The in-memory model sent to tasks: one context tree per language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def of(cls, order: int, languages: Sequence[str], counts: pa.Table) -> "Coder":
        """Build the trees from a table with ``lang``, ``depth``, ``gram`` and ``n`` columns."""
        tables = (counts.filter(pc.equal(counts["lang"], lang)) for lang in languages)
        trees = (
            ContextTree(*(table[name].to_numpy() for name in ("depth", "gram", "n")))
            for table in tables
        )
        return cls(order, dict(zip(languages, trees, strict=True)))

    def code_lengths(
        self, texts: pa.Array, contexts: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's code length in bits, with one column per language, and its unscored n-grams.

        If given, ``contexts`` is the sorted array of full-order contexts for which the trees have complete counts.
        N-grams with any other context are excluded from the code length and returned with their counts.
        """
        bits = np.zeros((len(texts), len(self.trees)))
        unscored = [np.empty((3, 0), np.int64)]
        for ngrams, offsets in iter_byte_ngrams(texts, self.order):
            ngrams, inverse_idx = distinct(ngrams)
            ngrams = ngrams.to_numpy().astype(np.int64)
            inverse_idx = inverse_idx.astype(np.intp)
            is_known = (
                np.ones(len(ngrams), bool)
                if contexts is None
                else find_sorted(contexts, ngrams >> 8) >= 0
            )
            for lang_bits, tree in zip(bits.T, self.trees.values(), strict=True):
                lang_bits += sums(
                    (tree.code_lengths(ngrams) * is_known)[inverse_idx], offsets
                )
            if not is_known.all():
                keys, n = np.unique(
                    (offsets_to_segment_ids(offsets) << 32 | inverse_idx)[
                        ~is_known[inverse_idx]
                    ],
                    return_counts=True,
                )
                unscored.append(np.stack([keys >> 32, ngrams[keys & 0xFFFFFFFF], n]))
        text_idx, ngram, n = np.hstack(unscored)
        entries = pa.record_batch({"gram": ngram, "n": n}).to_struct_array()
        return bits, pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        """Predict the language of each text. Requires the trees to hold all counts."""
        return self.verdicts(
            self.code_lengths(texts)[0], _byte_lengths_if_has_letter(texts)
        )

    def verdicts(self, bits: np.ndarray, n_bytes: np.ndarray) -> pa.Array:
        """Convert complete code lengths to predictions. ``n_bytes`` is 0 for texts with no letters."""
        bits = bits if self.trees else np.zeros((len(bits), 1))
        min_bits = bits.min(axis=1)
        is_determined = (n_bytes > 0) & bool(self.trees)
        columns = {
            "lang": pa.array([*self.trees, UNDETERMINED]).take(
                np.where(is_determined, bits.argmin(axis=1), len(self.trees))
            ),
            "score": is_determined / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(n_bytes, 1), mask=~is_determined
            ),
        }
        return pa.record_batch(columns).to_struct_array()


@dataclass(frozen=True)
class LanguageModels:
    """Fitted language identification models.

    ``coder`` is sent to tasks. If it covers only the most frequent contexts, ``counts`` holds the full counts.
    """

    coder: Coder
    counts: DataFrame | None = None

    @property
    def trees(self) -> dict[str, ContextTree]:
        """The context tree of each trained language, limited to the contexts sent to tasks."""
        return self.coder.trees

    def labelled(self, docs: DataFrame) -> DataFrame:
        """Return each document as a ``row`` struct, with a ``found`` struct of ``lang``, ``score`` and ``bits_per_byte``.

        The score is the language's posterior probability, and ties are broken alphabetically. Texts that are
        null or have no letters get ``und``, a score of 0 and null ``bits_per_byte``, as do all texts if no
        language was trained. Empty input returns no rows. Long texts are encoded in chunks.
        """
        if self.counts is None:
            return docs.select(
                struct("*").alias("row"), self.identify("text").alias("found")
            )
        keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
        return self._joined_verdicts(docs).attach(keyed_docs, "found").drop("row_key")

    def recognized(
        self, docs: DataFrame, min_score: float, limits: dict[str, float]
    ) -> DataFrame:
        """Keep documents that score at least ``min_score`` and are within their predicted language's cost limit.

        The score only compares the trained languages, so it can also be high for text in an unknown language.
        """
        limit_by_lang = create_map(
            *(lit(part) for entry in limits.items() for part in entry)
        ).cast("map<string, double>")
        excess = col("found.bits_per_byte") - try_element_at(
            limit_by_lang, "found.lang"
        )
        is_recognized = (col("found.score") >= min_score) & (
            excess * octet_length("row.text") <= _SPARE_BITS
        )
        return self.labelled(docs).filter(is_recognized).select("row.*")

    def identify(self, text: Column | str) -> Column:
        """Return the prediction from ``labelled`` as a column. Requires models small enough to need no join."""
        return map_text_blocks(text, self._whole_coder.identify, _PREDICTION_SCHEMA)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's exact code length in bits, one column per language. Requires models that need no join."""
        return self._whole_coder.code_lengths(texts)[0]

    @property
    def _whole_coder(self) -> Coder:
        if self.counts is not None:
            raise ValueError(
                "these models have more grams than tasks get; use labelled"
            )
        return self.coder

    def _joined_verdicts(self, docs: DataFrame) -> Lookup:
        """Build a lookup of predictions by ``row_key``, joining in the costs of rare n-grams.

        Bytes in frequent contexts are scored in one scan. Only the other n-grams, counted per text, are shuffled.
        """
        coder, n_languages = self.coder, len(self.trees)
        full_order_contexts = [
            level.contexts
            for tree in self.trees.values()
            for level in tree.levels[coder.order :]
        ]
        contexts = np.unique(
            np.concatenate([np.empty(0, np.int64), *full_order_contexts])
        )

        def score_common_ngrams(texts: pa.Array) -> pa.Array:
            bits, unscored = coder.code_lengths(texts, contexts)
            columns = {
                "bits": list(bits),
                "rare": unscored,
                "n_bytes": _byte_lengths_if_has_letter(texts),
            }
            return pa.record_batch(columns).to_struct_array()

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(
            common_bits: pa.Array, rare_bits: pa.Array, n_bytes: pa.Array
        ) -> pa.Array:
            return coder.verdicts(
                lists_to_matrix(common_bits) + lists_to_matrix(rare_bits),
                n_bytes.to_numpy(),
            )

        scored = docs.select(
            row_key().alias("row_key"),
            map_text_blocks("text", score_common_ngrams, _PARTIAL_SCORE_SCHEMA).alias(
                "own"
            ),
        )
        deduplicated = scored.groupBy("row_key").agg(
            first("own").alias("own"), count("*").alias(WEIGHT_COLUMN)
        )
        partial_scores = materialize(
            deduplicated.select("row_key", WEIGHT_COLUMN, "own.*"), "partly-coded"
        )
        rare_ngrams = partial_scores.select("row_key", inline("rare"))
        costs_by_row = (
            self._costs(checkpoint(count_ratings(rare_ngrams, "gram")))
            .attach(rare_ngrams, "costs")
            .groupBy("row_key")
        )
        rare_scores = costs_by_row.agg(
            array_of_exprs(
                f"sum(n * costs[{index}])" for index in range(n_languages)
            ).alias("rare_bits")
        )
        prediction = predict_language(
            "bits",
            coalesce("rare_bits", array_repeat(lit(0.0), n_languages)),
            "n_bytes",
        )
        predictions = partial_scores.join(rare_scores, "row_key", "left").select(
            "row_key", WEIGHT_COLUMN, prediction.alias("found")
        )
        return Lookup.store(predictions, "row_key")

    def _costs(self, ngrams: DataFrame) -> Lookup:
        """Build a lookup of each n-gram's per-language ``costs``.

        N-grams are hash-partitioned by context into pages, each cogrouped with the counts of all suffixes of its contexts.
        """
        order = self.coder.order
        languages = list(self.trees)
        contexts = ngrams.select(shiftright("gram", 8).alias("longest")).distinct()
        suffixes = array(
            *(col("longest").bitwiseAND(256**depth - 1) for depth in range(order + 1))
        )
        required_contexts = checkpoint(
            contexts.select("longest", posexplode(suffixes).alias("depth", "context"))
        )
        context_sizes = Lookup.store(
            self.counts.groupBy("depth", "context").count(), "depth", "context"
        )
        n_required = (
            context_sizes.attach(required_contexts, "count")
            .agg(F.sum("count"))
            .first()[0]
            or 0
        )
        n_pages = compute_num_tasks(
            ngrams.sparkSession, n_required + ngrams.count(), _NGRAMS_PER_PAGE
        )

        def assign_page(context: Column) -> Column:
            return pmod(xxhash64(context), lit(n_pages)).alias("page")

        def compute_page_costs(queries: pa.Table, counts: pa.Table) -> pa.Table:
            trees = Coder.of(order, languages, counts).trees.values()
            costs = np.column_stack(
                [tree.code_lengths(queries["gram"].to_numpy()) for tree in trees]
            )
            return pa.table(
                {
                    "gram": queries["gram"],
                    WEIGHT_COLUMN: queries[WEIGHT_COLUMN],
                    "costs": list(costs),
                }
            )

        by_context = self.counts.groupBy("lang", "depth", "context")
        context_ngrams = by_context.agg(collect_list(struct("gram", "n")).alias("own"))
        page_contexts = required_contexts.select(
            assign_page(col("longest")), "depth", "context"
        ).distinct()
        page_counts = page_contexts.join(context_ngrams, ["depth", "context"]).select(
            "page", "lang", "depth", inline("own")
        )
        queries_by_page = ngrams.select(
            "*", assign_page(shiftright("gram", 8))
        ).groupBy("page")
        schema = f"gram bigint, {WEIGHT_COLUMN} bigint, costs array<double>"
        return Lookup.store(
            queries_by_page.cogroup(page_counts.groupBy("page")).applyInArrow(
                compute_page_costs, schema
            ),
            "gram",
        )


def fit_language_models(
    docs: DataFrame, order: int = 3, max_grams: int = 3_000_000
) -> LanguageModels:
    """Count the byte n-grams of all documents with a non-null ``text`` and ``lang``. Rows are not deduplicated.

    At most ``max_grams`` n-grams, of up to 48 bytes each, are collected to the driver and sent to tasks.
    The limit affects only how code lengths are computed, not their values.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    labelled_docs = docs.select("lang", make_valid_utf8("text").alias("text")).dropna(
        subset="lang"
    )
    partial_counts = labelled_docs.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram bigint, n bigint"
    )
    full_order_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n")
    )
    suffixes = array(
        *(col("gram").bitwiseAND(256 ** (depth + 1) - 1) for depth in range(order + 1))
    )
    suffix_counts = full_order_counts.select(
        "lang", "n", posexplode(suffixes).alias("depth", "gram")
    )
    counts = checkpoint(
        suffix_counts.groupBy("lang", "depth", "gram").agg(F.sum("n").alias("n"))
    )

    size_by_lang = dict(counts.groupBy("lang").count().limit(max_grams + 1).collect())
    if len(size_by_lang) > max_grams:
        raise ValueError("there are more languages than max_grams")
    if sum(size_by_lang.values()) <= max_grams:
        return LanguageModels(Coder.of(order, sorted(size_by_lang), counts.toArrow()))
    counts = counts.withColumn("context", shiftright("gram", 8))
    return LanguageModels(
        Coder.of(
            order,
            sorted(size_by_lang),
            _select_top_contexts(counts, max_grams).toArrow(),
        ),
        counts,
    )


def fit_cost_limits(
    models: LanguageModels, docs: DataFrame, prior_weight: int = 50
) -> dict[str, float]:
    """Fit a bits-per-byte outlier threshold for each language from its training ``docs``. Duplicates count once.

    The limit is the greater of twice the median and 1.25 times the 99th percentile. A model trained on few texts
    overfits them, so a low limit is smoothed upward toward the pooled limit of all languages, which is weighted
    as ``prior_weight`` texts. The pooled limit is itself more lenient when there are fewer texts overall.
    """
    # Filtering on the prediction instead would score every text twice.
    cost_if_correct = expr(
        "if(found.lang = row.lang, found.bits_per_byte, NULL) AS bits_per_byte"
    )
    costs = (
        models.labelled(docs.dropna(subset="lang"))
        .select("found.lang", cost_if_correct)
        .distinct()
    )
    # Rounding bounds the number of distinct values that the percentile aggregate keeps in memory.
    median, p99 = (
        percentile(F.round("bits_per_byte", 2), quantile) for quantile in (0.5, 0.99)
    )
    limits = costs.rollup("lang").agg(
        greatest(2 * median, 1.25 * p99), count("bits_per_byte")
    )
    stats_by_lang = {
        lang: (limit, n_texts) for lang, limit, n_texts in limits.collect() if n_texts
    }
    overall_limit, n_overall = stats_by_lang.get(None, (0.0, 0))
    pooled_limit = (
        overall_limit * (1 + prior_weight / n_overall) if n_overall else float("inf")
    )
    raw_limits = ((lang, *stats_by_lang.get(lang, (0.0, 0))) for lang in models.trees)
    return {
        lang: max(limit, (n * limit + prior_weight * pooled_limit) / (n + prior_weight))
        for lang, limit, n in raw_limits
    }


def _byte_lengths_if_has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.binary_length(texts)) * np.asarray(
        pc.match_substring_regex(texts, r"\pL")
    )


def _select_top_contexts(counts: DataFrame, max_grams: int) -> DataFrame:
    """Select all n-grams of the most frequent contexts, up to ``max_grams`` in total.

    A context's suffixes are at least as frequent as the context itself, so they are always selected with it.
    """
    freq_bucket = floor(8 * log2(F.sum("n"))).alias("grade")
    contexts = checkpoint(
        counts.groupBy("depth", "context").agg(freq_bucket, count("*").alias("size"))
    )
    buckets, sizes = np.array(
        sorted(contexts.groupBy("grade").sum("size").collect(), reverse=True)
    ).T
    top_contexts = contexts.filter(
        col("grade") > int(buckets[sizes.cumsum() > max_grams][0])
    )
    return counts.join(top_contexts, ["depth", "context"], "left_semi")


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in blocks(
                batch["text"].filter(pc.equal(batch["lang"], lang)), 4 * BLOCK_BYTES
            ):
                for chunk, _ in iter_byte_ngrams(texts, order):
                    ngrams, counts = pc.value_counts(chunk).flatten()
                    columns = {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams.cast(pa.int64()),
                        "n": counts,
                    }
                    yield pa.record_batch(columns)
