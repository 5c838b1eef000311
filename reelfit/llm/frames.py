"""DataFrame helpers shared by several corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from reelfit.sources.scratch import checkpoint


def row_key() -> Column:
    """Return a non-null key that identifies a row by its ``doc_id`` and a hash of its ``text``."""
    return concat_ws(":", col("doc_id").cast("string"), xxhash64("text").cast("string"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. Null for a null id."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return all rows whose ``doc_id`` is in ``ids``, plus some false positives, without shuffling ``docs``.

    Only a bitmap of the id hashes is broadcast. Its size is capped, so very large id sets give more false positives.
    """
    return split_by_candidate_ids(docs, ids)[0]


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, shuffling only those that two bitmap filters cannot resolve."""
    candidates = prefilter_by_ids(docs, ids)
    false_positive_ids = checkpoint(
        candidates.select("doc_id").distinct().join(ids, "doc_id", "left_anti")
    )
    ambiguous_docs, confirmed_docs = split_by_candidate_ids(
        candidates, false_positive_ids
    )
    return confirmed_docs.unionByName(ambiguous_docs.join(ids, "doc_id", "left_semi"))


def split_by_candidate_ids(
    docs: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into the rows that pass ``prefilter_by_ids`` and the rest. Null is treated as a regular id."""
    n_words = min(ids.count() // 2 + 1, 2**20)
    word_index = pmod(shiftright(xxhash64("doc_id"), 6), lit(n_words))
    bit_mask = expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    bitmap = ids.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return docs.join(broadcast(bitmap), is_bit_set, "left_semi"), docs.join(
        broadcast(bitmap), is_bit_set, "left_anti"
    )


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null labels and ids with conflicting labels."""
    return (
        labels.groupBy("doc_id")
        .agg(avg(col("label").cast("int")).alias("label"))
        .filter("label IN (0, 1)")
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    value_expr: Column,
    columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, and return their ``label`` and ``value``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null ids, null labels and ids with conflicting
    labels are dropped. Rows with the same id are deduplicated by keeping the minimum ``value``. Only
    the sampled ids are broadcast, and ``value_expr`` is evaluated only on the ``columns`` of their rows.
    """
    matched_labels = checkpoint(
        get_consistent_labels(labels).join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    # The hash threshold keeps about twice as many ids as needed, which bounds the input to the sort.
    candidates = matched_labels.filter(
        (xxhash64("doc_id") / 2.0**64 + 0.5) * matched_labels.count()
        <= 2 * max_rows + 100
    )
    sampled_labels = candidates.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    sampled_docs = (
        docs.select("doc_id", *columns)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("value", value_expr)
    )
    return (
        sampled_docs.groupBy("doc_id", "label")
        .agg(F.min("value").alias("value"))
        .drop("doc_id")
    )
