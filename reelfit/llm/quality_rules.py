"""Rule-based quality filtering, entirely in Spark SQL expressions.

Two base rules reject short and repetitive texts. The rest are scored by how much more their unigrams
and bigrams resemble a trusted corpus than the raw one: the mean log-likelihood ratio of two
multinomials over hashed n-grams (Xie et al., "Data selection for language models via importance
resampling", 2023). The raw corpus is scanned twice, and only its bucket counts are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    char_length,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    get,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from reelfit.operators.lookup import WEIGHT_COLUMN, Lookup
from reelfit.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"

# Weights are fixed-point integers (millionths of a nat), so document sums are exact and filtering is deterministic.
_LOG_RATIO_UNIT = 1e-6

# Prior odds that a stratum is all junk, and the probability of a bad text in a junk and in a clean stratum.
_JUNK_ODDS = 1e-4
_BAD_IF_JUNK = 0.99
_BAD_IF_CLEAN = 0.2


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. ``min_log_ratio`` is slightly below 0 so that neutral texts are kept."""

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    min_log_ratio: float = -0.05

    def __post_init__(self):
        if self.repeat_window not in (2, 4, 8, 16):
            raise ValueError("repeat_window must be 2, 4, 8 or 16 words")


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    n_buckets: int = 2**16,
    smoothing: float = 16,
    balance_by: str | None = None,
    distrusted: DataFrame | None = None,
) -> list[int]:
    """Return each n-gram bucket's log probability ratio of ``trusted`` to ``raw``, in millionths of a nat.

    Both inputs need a ``text`` column. Raw counts are scaled to the trusted total, then ``smoothing`` is
    added to both so that rare buckets have little effect. If either input is empty, all ratios are 0.

    ``balance_by`` names a column of both inputs to stratify by, such as language. Raw counts are then
    reweighted to the trusted distribution of its values, including null, so that a text is not penalised
    just because its language is rare in ``trusted``.

    A stratum with few trusted texts may be junk or simply an unlabelled language. Each stratum's raw counts
    therefore get an extra weight that decays as its number of trusted texts grows. The same counts also act as
    trusted pseudo-counts, scaled by the posterior probability that the stratum is clean given its texts in
    ``trusted`` and ``distrusted``. An unlabelled stratum scores as neutral; it takes about five bad labels
    and no good ones for its texts to be rejected.
    """
    stratum = (xxhash64(balance_by) if balance_by else lit(0)).alias("stratum")
    raw_texts_df = raw.select("text", stratum, lit(False).alias("trusted"))
    counts_df = materialize(
        _count_buckets(
            raw_texts_df.union(trusted.select("text", stratum, lit(True))), n_buckets
        ),
        "ngrams",
    )
    trusted_to_raw_ratio = coalesce(
        try_divide(F.sum("in_trusted"), F.sum("in_raw")), lit(0.0)
    )
    labels_df = trusted.select(stratum, lit(True).alias("good"))
    if distrusted is not None:
        labels_df = labels_df.union(distrusted.select(stratum, lit(False)))

    n_good = count_if("good")
    n_bad = count_if(~col("good"))
    log_bayes_factor = n_bad * math.log(_BAD_IF_JUNK / _BAD_IF_CLEAN)
    log_bayes_factor += n_good * math.log((1 - _BAD_IF_JUNK) / (1 - _BAD_IF_CLEAN))
    by_stratum = counts_df.unionByName(labels_df, allowMissingColumns=True).groupBy(
        "stratum"
    )
    weights_df = by_stratum.agg(
        trusted_to_raw_ratio.alias("scale"),
        (
            lit(counts_df.agg(trusted_to_raw_ratio).first()[0] if balance_by else 0.0)
            / (1 + n_good)
        ).alias("lent"),
        (1 / (1 + _JUNK_ODDS * exp(log_bayes_factor))).alias("clean"),
        count("bucket").alias(WEIGHT_COLUMN),
    )
    weighted_df = Lookup.store(weights_df, "stratum").attach(
        counts_df, "scale", "lent", "clean"
    )
    # Sum as decimals so that the result does not depend on row order.
    count_exprs = ("in_trusted + in_raw * lent * clean", "in_raw * (scale + lent)")
    totals_df = weighted_df.groupBy("bucket").agg(
        *(F.sum(F.expr(expr).cast("decimal(28, 9)")) for expr in count_exprs)
    )
    log_ratios = [0] * n_buckets
    for bucket, trusted_count, raw_count in totals_df.collect():
        log_ratios[bucket] = round(
            math.log(
                (float(trusted_count) + smoothing) / (float(raw_count) + smoothing)
            )
            / _LOG_RATIO_UNIT
        )
    return log_ratios


def apply_rules(
    docs: DataFrame, log_ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and filter flags for every input row.

    Words are split on ASCII whitespace; a null text has none. Output columns are ``doc_id``, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words covered by a window that occurs more than once), ``base_failed``,
    ``kept`` and ``log_ratio`` (the mean over all n-grams, or 0 if there are no words).
    """
    text = coalesce("text", lit(""))
    tokenized_df = docs.select("doc_id", text.alias("text"), words(text).alias("words"))
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def compute_ngram_metrics(unigram_hashes: Column) -> Column:
        def build_metrics_struct(bigram_hashes: Column) -> Column:
            n_repeat_words = (
                _count_repeated_words(bigram_hashes, rules.repeat_window)
                .cast("bigint")
                .alias("n_repeat_words")
            )
            return struct(
                n_repeat_words,
                _mean_weight(concat(unigram_hashes, bigram_hashes), log_ratios).alias(
                    "log_ratio"
                ),
            )

        return _let(_double_window_hashes(unigram_hashes, 1), build_metrics_struct)

    metrics_df = tokenized_df.select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        char_length(array_join("words", "")).cast("bigint").alias("word_chars"),
        (octet_length("text") - octet_length(_replace_chars("text", SYMBOLS, "")))
        .cast("bigint")
        .alias("n_symbols"),
        _count_adjacent_duplicates(sort_array(lines))
        .cast("bigint")
        .alias("n_dup_lines"),
        _let(
            transform("words", lambda word: xxhash64(word)), compute_ngram_metrics
        ).alias("hashed"),
    )
    metrics_df = metrics_df.select(*metrics_df.columns[:-1], "hashed.*")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (col("log_ratio") >= rules.min_log_ratio)
    return metrics_df.select(
        *metrics_df.columns[:-1],
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio"
    )


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Normalising it to spaces first avoids the need for a regular expression."""
    return array_remove(split(_replace_chars(text, "\t\n\v\f\r", " "), " "), "")


def _count_buckets(texts_df: DataFrame, n_buckets: int) -> DataFrame:
    """Count unigrams and bigrams per stratum and hash bucket, as ``in_trusted`` and ``in_raw``."""
    # Explode to rows so that hashing uses codegen, which is over twice as fast as hashing inside an array.
    bigrams = arrays_zip("word", F.slice("word", 2, size("word")).alias("following"))
    bigrams_df = texts_df.withColumn("word", words("text")).select(
        "stratum", "trusted", inline_outer(bigrams)
    )
    word_hash, next_hash = (
        when(isnotnull(name), xxhash64(name)) for name in ("word", "following")
    )
    ngrams_df = bigrams_df.select(
        "stratum",
        "trusted",
        explode(array(word_hash, _combine_hashes(word_hash, next_hash, 1))).alias(
            "hash"
        ),
    )
    by_bucket = ngrams_df.dropna().groupBy(
        "stratum", pmod("hash", lit(n_buckets)).alias("bucket")
    )
    return by_bucket.agg(
        count_if("trusted").alias("in_trusted"),
        count_if(~col("trusted")).alias("in_raw"),
    )


def _replace_chars(text: Column | str, characters: str, replacement: str) -> Column:
    for character in characters:
        text = replace(text, lit(character), lit(replacement))
    return text


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _combine_hashes(left: Column, right: Column, n_words: int) -> Column:
    """Combine the hashes of two adjacent ``n_words``-grams. Each word's hash is shifted one bit per following word."""
    return shiftleft(left, n_words).bitwiseXOR(right)


def _double_window_hashes(hashes: Column, n_words: int) -> Column:
    """Combine the hashes of all ``n_words``-word windows into the hashes of all windows twice as long."""

    def combine_windows(bound_hashes: Column) -> Column:
        n_windows = greatest(size(bound_hashes) - n_words, lit(0))
        halves = F.slice(bound_hashes, 1, n_windows), F.slice(
            bound_hashes, 1 + n_words, n_windows
        )
        return zip_with(
            *halves, lambda left, right: _combine_hashes(left, right, n_words)
        )

    return _let(hashes, combine_windows)


def _mean_weight(hashes: Column, weights: list[int]) -> Column:
    weight_array = split(lit(",".join(map(str, weights))), ",").cast("array<int>")

    def compute_mean(bound_hashes: Column) -> Column:
        zero = lit(0).cast("bigint")
        total = aggregate(
            bound_hashes,
            zero,
            lambda acc, ngram_hash: acc
            + weight_array[pmod(ngram_hash, lit(len(weights)))],
        )
        return total * _LOG_RATIO_UNIT / greatest(size(bound_hashes), lit(1))

    return _let(hashes, compute_mean)


def _count_adjacent_duplicates(sorted_array: Column) -> Column:
    return _let(
        sorted_array,
        lambda values: size(
            F.filter(values, lambda element, i: element == get(values, i - 1))
        ),
    )


def _count_repeated_words(bigram_hashes: Column, window: int) -> Column:
    """Count the words covered by a ``window``-word n-gram that occurs more than once.

    Windows are compared by a 64-bit hash built by repeated doubling. Only texts with a duplicate are sorted.
    """
    hashes, width = bigram_hashes, 2
    while width < window:
        hashes = _double_window_hashes(hashes, width)
        width = 2 * width

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                get(entries, i - 1)["hash"], get(entries, i + 1)["hash"]
            )

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(window))
        )
        return aggregate(increments, lit(0), lambda acc, n: acc + n)

    def count_repeats(bound_hashes: Column) -> Column:
        entries = sort_array(
            transform(
                bound_hashes,
                lambda value, i: struct(value.alias("hash"), i.alias("start")),
            )
        )
        all_distinct = size(array_distinct(bound_hashes)) == size(bound_hashes)
        return when(all_distinct, 0).otherwise(
            _let(_let(entries, find_duplicate_starts), count_covered_words)
        )

    return _let(hashes, count_repeats)
