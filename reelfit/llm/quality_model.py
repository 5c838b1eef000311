"""A quality classifier over document statistics: kernel ridge regression, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for
large-scale kernel machines", 2007). Fitting then reduces to a small system of normal equations,
accumulated per partition. Isotonic regression on leave-one-out scores calibrates the output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from reelfit.functions.matrices import lists_to_matrix, splitmix64
from reelfit.functions.vectors import array_of_exprs
from reelfit.llm.frames import sample_labelled_docs
from reelfit.llm.ragged import offsets_to_segment_ids, sums
from reelfit.llm.texts import WordSpans, is_alphanumeric, map_text_blocks
from reelfit.operators.task_sums import sum_over_partitions
from reelfit.session import compute_num_tasks
from reelfit.sources.scratch import checkpoint

# Byte classes whose relative frequencies are used as text statistics.
_BYTE_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
TEXT_STATISTICS = (
    "log_words",
    "log_word_length",
    *_BYTE_CLASSES,
    "non_words",
    "lines_per_word",
    "doubled_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_lines",
)
_ROWS_PER_TASK = 2**16


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``TEXT_STATISTICS`` per text, all zeros if it has no words. Ratios are sqrt-transformed."""
    words = WordSpans.of(texts)
    lines = WordSpans.of(texts, lambda data: data != ord("\n"))
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    n_bytes = sums(words.lengths, words.offsets)
    byte_offsets = np.append(words.starts, len(words.data))[words.offsets]
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(class_bytes)] = class_id
    class_ids = byte_to_class.take(words.data)

    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][n_words > 0]] = 0
    counts_and_totals = [
        *(
            (sums(class_ids == i + 1, byte_offsets, np.int32), n_bytes)
            for i in range(len(_BYTE_CLASSES))
        ),
        (sums(~is_alphanumeric(words.data[words.starts]), words.offsets), n_words),
        (np.minimum(n_lines, n_words), n_words),
        (sums(hashes == prev_hashes, words.offsets), n_words),
        (_count_duplicates(hashes, words.offsets), n_words),
        (_count_duplicates(hashes + splitmix64(prev_hashes), words.offsets), n_words),
        (_count_duplicates(lines.hashes(), lines.offsets), n_lines),
    ]
    sqrt_ratios = (
        np.sqrt(count / np.maximum(total, 1)) for count, total in counts_and_totals
    )
    stats = np.column_stack(
        [np.log1p(n_words), np.log1p(n_bytes / np.maximum(n_words, 1)), *sqrt_ratios]
    )
    return stats * (n_words > 0)[:, None]


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, n_features: int, seed: int) -> Self:
        """Sample a feature map for a kernel with standard deviation ``bandwidths[i]`` along dimension ``i``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on Fourier ``features``, with an isotonic calibration curve from score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is of good quality, or 0 if it is null or has no words.

        Each text is processed whole, which needs about 20x its size in memory.
        """
        return map_text_blocks(text, self._score_block, "double")

    def _score_block(self, texts: pa.Array) -> pa.Array:
        stats = compute_text_statistics(texts)
        calibrated = np.interp(
            self.features(stats) @ self.weights, self.knots, self.probabilities
        )
        return pa.array(np.where(stats.any(axis=1), calibrated, 0))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 100_000,
    n_features: int = 256,
    kernel_width: float = 6.0,
    ridge: float = 0.01,
    seed: int = 1,
) -> QualityModel:
    """Fit the classifier on ``labels`` (``doc_id``, and a ``label`` of 1 for good or 0 for bad).

    Uses at most ``max_labelled`` documents, selected by ``sample_labelled_docs``. The kernel bandwidth is
    ``kernel_width`` standard deviations of each statistic. If only one class is present, every text
    with words gets that label; if there are no labels, it defaults to 1.
    """

    def compute_stats_lists(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            len(TEXT_STATISTICS) * np.arange(len(texts) + 1),
            compute_text_statistics(texts).ravel(),
        )

    sample_df = sample_labelled_docs(
        docs,
        labels,
        max_labelled,
        map_text_blocks("text", compute_stats_lists, "array<double>"),
    )
    sample_df = checkpoint(
        sample_df.coalesce(
            compute_num_tasks(docs.sparkSession, max_labelled, _ROWS_PER_TASK)
        )
    )
    stddevs = sample_df.agg(
        array_of_exprs(
            f"coalesce(stddev_pop(value[{i}]), 0)" for i in range(len(TEXT_STATISTICS))
        )
    ).first()[0]
    # The lower bound prevents a near-constant statistic from dominating the kernel.
    features = FourierFeatures.draw(
        kernel_width * np.maximum(stddevs, 0.1), n_features, seed
    )

    def accumulate_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((n_features, n_features + 1))
        for batch in batches:
            design_matrix = features(lists_to_matrix(batch["value"]))
            total += design_matrix.T @ np.column_stack(
                [design_matrix, batch["label"].to_numpy()]
            )
        return total

    system = sum_over_partitions(
        sample_df, accumulate_normal_equations, n_features * (n_features + 1)
    ).reshape(n_features, -1)
    # Invert by eigendecomposition: OpenBLAS's threaded LU factorisation can hang in a process that has forked a JVM.
    inverse = np.linalg.pinv(
        system[:, :-1] + ridge * np.eye(n_features), hermitian=True
    )
    weights = inverse @ system[:, -1]

    @arrow_udf("double")
    def score_leave_one_out(stats: pa.Array, label: pa.Array) -> pa.Array:
        design_matrix = features(lists_to_matrix(stats))
        leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
        return pa.array(
            (design_matrix @ weights - leverage * label.to_numpy()) / (1 - leverage)
        )

    scored = sample_df.select(
        score_leave_one_out("value", "label").alias("score"), "label"
    ).toArrow()
    if not scored.num_rows:
        return QualityModel(features, weights, np.zeros(1), np.ones(1))
    return QualityModel(
        features,
        weights,
        *fit_isotonic(scored["score"].to_numpy(), scored["label"].to_numpy()),
    )


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool-adjacent-violators algorithm and return its knots and values."""
    unique_scores, inverse_indices = np.unique(scores, return_inverse=True)
    pools = []
    for score, total, size in zip(
        unique_scores.tolist(),
        np.bincount(inverse_indices, labels),
        np.bincount(inverse_indices),
        strict=True,
    ):
        min_score = score
        while pools and pools[-1][2] * size >= total * pools[-1][3]:
            min_score, _, prev_total, prev_size = pools.pop()
            total, size = total + prev_total, size + prev_size
        pools.append((min_score, score, total, size))
    curve = {
        knot: total / size
        for min_score, max_score, total, size in pools
        for knot in (min_score, max_score)
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def _count_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count duplicate hashes per text, excluding first occurrences. The sort key's top bits hold the text index."""
    keys = np.sort(offsets_to_segment_ids(offsets).view(np.uint64) << 44 | hashes >> 20)
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 44).view(np.int64),
        minlength=len(offsets) - 1,
    )
