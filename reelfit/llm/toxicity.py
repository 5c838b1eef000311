"""A toxicity classifier that operates on deobfuscated text.

A few words can make a long text toxic, so the model uses marker features: words, prefixes and suffixes
that occur almost exclusively in toxic texts. A logistic regression over the markers present gives the score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, xxhash64

from reelfit.functions.matrices import list_lengths, list_values
from reelfit.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from reelfit.llm.frames import (
    get_consistent_labels,
    sample_labelled_docs,
    prefilter_by_ids,
)
from reelfit.llm.ragged import (
    find_sorted,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    sums,
)
from reelfit.llm.simhash import find_near_duplicates
from reelfit.llm.texts import (
    WordSpans,
    blocks,
    distinct,
    flat_bytes,
    map_text_blocks,
    hash_spans,
)
from reelfit.sources.scratch import checkpoint, materialize

# Prefix and suffix lengths, in bytes, used as features in addition to the full word.
_BEGINNINGS, _ENDINGS = (4, 5, 6, 7), (5,)
# The fraction of texts containing a marker that are toxic, and the prior odds that a feature is a marker.
_MARKER_PRECISION, _MARKER_ODDS = 0.95, 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted hashes of the ``markers``, their ``weights``, and the log odds of a text with none."""

    deobfuscator: Deobfuscator
    markers: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts have no markers and score lowest.

        Each text is deobfuscated in one piece, which uses about 20 times its size in memory.
        """
        return map_text_blocks(text, self._score_block, "double")

    def _score_block(self, texts: pa.Array) -> pa.Array:
        marker_ids, offsets = _find_markers(
            self.deobfuscator.restore_block(texts), self.markers
        )
        return pa.array(
            _predict_probabilities(self.weights, self.intercept, marker_ids, offsets)
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> ToxicityModel:
    """Fit the deobfuscator on all ``docs`` and the classifier on ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Texts with the same label that are exact or near duplicates after deobfuscation are deduplicated.
    ``sample_labelled_docs`` then draws at most ``max_labelled`` texts, and every marker found in them is kept.
    Unless both classes are present, the model has no markers and returns a constant score, which
    exceeds 0.5 only if all labels are toxic.
    """
    deobfuscator = fit_deobfuscator(docs)
    sample_df = materialize(
        _sample_deduplicated(docs, labels, max_labelled, deobfuscator), "sample"
    )
    markers = _select_markers(sample_df)

    def to_marker_lists(texts: pa.Array) -> pa.Array:
        marker_ids, offsets = _find_markers(texts, markers)
        return pa.ListArray.from_arrays(offsets, marker_ids.astype(np.int32))

    features_df = sample_df.select(
        map_text_blocks("value", to_marker_lists, "array<int>").alias("present"),
        "label",
    )
    examples = (
        features_df.groupBy("present")
        .agg(F.sum("label").alias("n_toxic"), count("*").alias("n_texts"))
        .toArrow()
    )
    marker_ids = list_values(examples["present"])
    offsets = lengths_to_offsets(list_lengths(examples["present"]))
    params = _fit_logistic_regression(
        len(markers),
        marker_ids,
        offsets,
        examples["n_toxic"].to_numpy(),
        examples["n_texts"].to_numpy(),
    )
    return ToxicityModel(
        replace(deobfuscator, hidden_words=_get_marker_words(sample_df, markers)),
        markers,
        *params,
    )


def _get_marker_words(sample_df: DataFrame, markers: np.ndarray) -> list[str]:
    """Return the full words that are markers, since these are the words authors are likely to obfuscate."""

    def find_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (texts for batch in batches for texts in blocks(batch["value"])):
            words = WordSpans.of(texts).strings().unique()
            data, offsets = flat_bytes(words)
            is_marker = (
                find_sorted(
                    markers,
                    hash_spans(data, offsets[:-1], np.diff(offsets)).view(np.int64),
                )
                >= 0
            )
            yield pa.record_batch({"word": words.filter(is_marker).cast(pa.string())})

    words_df = (
        sample_df.filter("label = 1").mapInArrow(find_words, "word string").distinct()
    )
    return sorted(word for (word,) in words_df.collect())


def _sample_deduplicated(
    docs: DataFrame, labels: DataFrame, max_rows: int, deobfuscator: Deobfuscator
) -> DataFrame:
    """Sample deobfuscated texts as ``label`` and ``value``, at most one per label and near-duplicate cluster.

    Duplicates add no evidence, so they are dropped before sampling to avoid displacing other texts. A
    single word can make a near duplicate of a clean text toxic, so each cluster keeps one text per label.
    """
    labels_df = checkpoint(get_consistent_labels(labels).dropna())
    deobfuscated = deobfuscator.restore("text")
    clusters_df = find_near_duplicates(
        prefilter_by_ids(docs.select("doc_id", "text"), labels_df).withColumn(
            "text", deobfuscated
        )
    )
    # For duplicate ids, both clustering and sampling use the row with the smallest hash.
    doc_clusters_df = clusters_df.groupBy("doc_id").agg(
        min_by("component_id", "row_key").alias("component_id")
    )
    hashed_text = struct(
        xxhash64(deobfuscated).cast("string").alias("hash"), deobfuscated.alias("text")
    )
    representatives_df = (
        doc_clusters_df.join(labels_df, "doc_id")
        .groupBy("component_id", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return sample_labelled_docs(
        docs, representatives_df, max_rows, hashed_text
    ).withColumn("value", col("value.text"))


def _select_markers(sample_df: DataFrame) -> np.ndarray:
    """Select the features that are more likely to be markers than to be independent of the label."""
    by_feature = sample_df.mapInArrow(
        _count_features, "feature bigint, n_toxic bigint, n_words bigint"
    ).groupBy("feature")
    counts_df = materialize(
        by_feature.agg(
            F.sum("n_toxic").alias("n_toxic"), F.sum("n_words").alias("n_words")
        ),
        "features",
    )
    base_rate = counts_df.agg(F.sum("n_toxic") / F.sum("n_words")).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)
    precision = max(_MARKER_PRECISION, (1 + base_rate) / 2)
    n_clean = col("n_words") - col("n_toxic")
    log_likelihood_ratio = col("n_toxic") * math.log(
        precision / base_rate
    ) + n_clean * math.log((1 - precision) / (1 - base_rate))
    markers_df = counts_df.filter(
        log_likelihood_ratio > -math.log(_MARKER_ODDS)
    ).select("feature")
    return np.sort(markers_df.toArrow()["feature"].to_numpy())


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of feature hashes per distinct word, and the word and text indices of each distinct pair."""
    words = WordSpans.of(texts)
    vocabulary, word_ids = distinct(words.strings())
    data, offsets = flat_bytes(vocabulary)
    lengths = np.diff(offsets)
    spans = [
        (offsets[:-1], np.minimum(lengths, n_bytes))
        for n_bytes in (lengths, *_BEGINNINGS)
    ]
    spans += [
        (offsets[1:] - np.minimum(lengths, n_bytes), np.minimum(lengths, n_bytes))
        for n_bytes in _ENDINGS
    ]
    features = np.column_stack(
        [
            hash_spans(data, *span) + np.uint64(feature_type)
            for feature_type, span in enumerate(spans)
        ]
    )
    pairs = np.sort(offsets_to_segment_ids(words.offsets) << 32 | word_ids)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return features.view(np.int64), pairs & 0xFFFFFFFF, pairs >> 32


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words with each feature, in toxic texts and overall. Each word counts once per text."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in blocks(batch["value"]):
            features, word_ids, text_ids = _extract_word_features(texts)
            unique_features, feature_ids = distinct(features.ravel())
            word_counts = {
                "n_toxic": np.bincount(word_ids, labels[text_ids]),
                "n_words": np.bincount(word_ids),
            }
            counts = {
                name: np.bincount(feature_ids, n.repeat(features.shape[1]))
                for name, n in word_counts.items()
            }
            yield pa.record_batch(
                {"feature": unique_features}
                | {name: n.astype(np.int64) for name, n in counts.items()}
            )
            labels = labels[len(texts) :]


def _find_markers(
    texts: pa.Array, markers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marker indices found in each text, once per distinct matching word, and the per-text offsets."""
    features, word_ids, text_ids = _extract_word_features(texts)
    marker_ids = find_sorted(markers, features)
    matched_pairs = np.flatnonzero((marker_ids >= 0).any(axis=1)[word_ids])
    match_idx, feature_type = np.nonzero(marker_ids[word_ids[matched_pairs]] >= 0)
    hits = np.sort(
        text_ids[matched_pairs[match_idx]] << 32
        | marker_ids[word_ids[matched_pairs[match_idx]], feature_type]
    )
    return hits & 0xFFFFFFFF, np.searchsorted(hits >> 32, np.arange(len(texts) + 1))


def _predict_probabilities(
    weights: np.ndarray, intercept: float, marker_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Score each text, normalizing by the square root of its marker count so short and long texts are comparable."""
    log_odds = intercept + sums(weights[marker_ids], offsets) / np.sqrt(
        np.maximum(np.diff(offsets), 1)
    )
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_regression(
    n_markers: int,
    marker_ids: np.ndarray,
    offsets: np.ndarray,
    n_toxic: np.ndarray,
    n_texts: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights and a small L2 penalty using projected Adagrad.

    A clean pseudo-example with weight 0.5 and no markers is added so that a model with no data predicts clean.
    """
    l2_penalty = 0.01
    n_steps = 1000
    learning_rate = 2.0
    offsets = np.append(offsets, offsets[-1])
    n_toxic = np.append(n_toxic, 0)
    n_texts = np.append(n_texts, 0.5)
    example_ids = offsets_to_segment_ids(offsets)
    scale = 1 / np.sqrt(np.maximum(np.diff(offsets), 1))
    params = np.zeros(n_markers + 1)
    squared_grad_sum = np.full(n_markers + 1, 1e-12)
    weights = params[:-1]
    for _ in range(n_steps):
        errors = (
            n_texts * _predict_probabilities(weights, params[-1], marker_ids, offsets)
            - n_toxic
        )
        gradient = np.append(
            np.bincount(marker_ids, (errors * scale)[example_ids], n_markers)
            + l2_penalty * weights,
            errors.sum(),
        )
        squared_grad_sum += gradient**2
        params -= learning_rate * gradient / np.sqrt(squared_grad_sum)
        weights.clip(min=0, out=weights)
    return weights, float(params[-1])
