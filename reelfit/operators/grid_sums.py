"""Second-key aggregations for a grid fit, vectorized over all penalties from one list of rows per key value.

Each row in a value's ``train`` and ``test`` lists has ``resid``, the first key's ``first_sum`` and ``first_n``, and
the later keys. Each Arrow batch yields partial sums, in blocks of ``width`` penalties, for Spark to aggregate.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelfit.functions.matrices import (
    MAX_ELEMENTS_PER_STEP,
    as_lists,
    list_parent_indices,
    lookup_vectors,
    factorize,
    segment_weighted_sums,
)
from reelfit.session import register_pickle_by_value

register_pickle_by_value(__name__)

_Batches = Iterator[pa.RecordBatch]

# Maximum number of penalties for which a batch's effects are held in memory at once.
_PENALTIES_PER_STEP = 128

# A dense count matrix is faster for keys with at most this many distinct values, such as the month.
_LOW_CARDINALITY_THRESHOLD = 64


def compute_effect_sums(
    lists_df: DataFrame,
    later_schema: StructType,
    penalties: Sequence[float],
    width: int,
) -> DataFrame:
    """Sum the second key's effects into ``earlier``, over the rows of each value of the later key at index ``grain``."""
    keys = later_schema.names

    def aggregate_batches(batches: _Batches) -> _Batches:
        for batch in filter(len, batches):
            rows, parent_indices = batch["train"].flatten(), list_parent_indices(
                batch["train"]
            )
            uniques_by_key, codes_by_key = zip(
                *(factorize(rows.field(key)) for key in keys), strict=True
            )
            sums_by_key = [
                np.empty((len(uniques), len(penalties))) for uniques in uniques_by_key
            ]
            for slots, effects in _second_effects(batch["train"], penalties):
                for sums, codes in zip(sums_by_key, codes_by_key, strict=True):
                    sums[:, slots] = sum_effects_by_value(
                        len(sums), codes, parent_indices, effects
                    )
            for grain, sums in enumerate(sums_by_key):
                codes, block = np.divmod(np.arange(0, sums.size, width), len(penalties))
                key_columns = [
                    pa.nulls(len(codes), uniques.type) for uniques in uniques_by_key
                ]
                key_columns[grain] = uniques_by_key[grain].take(codes)
                columns = [
                    np.full(len(codes), grain, np.int32),
                    *key_columns,
                    block.astype(np.int32),
                ]
                columns.append(as_lists(sums.reshape(-1, width)))
                yield pa.record_batch(columns, ["grain", *keys, "block", "earlier"])

    schema = f"grain int, {later_schema.toNullable().toDDL()}, block int, earlier array<double>"
    return lists_df.select("train").mapInArrow(aggregate_batches, schema)


def compute_error_sums(
    lists_df: DataFrame,
    later_tables: Mapping[str, pa.Table],
    is_required: Sequence[bool],
    depths: Sequence[int],
    penalties: Sequence[float],
    width: int,
) -> DataFrame:
    """Compute ``n_test`` rows evaluated and, per number of effects, ``n_scored`` rows and squared-error ``sums``.

    ``later_tables`` holds each later key's values and effects. A row is evaluated only if it has every effect
    flagged in ``is_required``.
    """
    depth_indices = [depth - 1 for depth in depths]

    def aggregate_batches(batches: _Batches) -> _Batches:
        for batch in filter(len, batches):
            rows = batch["test"].flatten()
            parent_indices = list_parent_indices(batch["test"])
            has_effect = [
                np.asarray(rows.field("first_n").is_valid()),
                np.asarray(batch["train"].is_valid())[parent_indices],
            ]
            lookups = []
            for key, table in later_tables.items():
                uniques, codes = factorize(rows.field(key))
                found, effects = lookup_vectors(uniques, table, len(penalties))
                has_effect.append(found[codes])
                lookups.append((effects, codes))
            eval_mask = np.array(has_effect)[np.array(is_required)].all(axis=0)
            scored_mask = (
                np.logical_and.accumulate(has_effect)
                & eval_mask
                & np.asarray(rows.field("resid").is_valid())
            )

            (resid, first_sum, first_n), parent_indices = (
                _numbers(rows.filter(eval_mask)),
                parent_indices[eval_mask],
            )
            lookups = [(effects, codes[eval_mask]) for effects, codes in lookups]
            sums = np.empty((len(has_effect), len(penalties)))
            for slots, second_effects in _second_effects(batch["train"], penalties):
                later_terms = [
                    (np.ascontiguousarray(effects[slots].T), codes)
                    for effects, codes in lookups
                ]
                terms = [
                    _build_reciprocal_table(first_n, penalties[slots]),
                    (second_effects, parent_indices),
                    *later_terms,
                ]
                sums[:, slots] = sum_squared_errors(resid, first_sum, terms)
            starts = np.arange(0, len(penalties), width, dtype=np.int32)
            counts = np.full(len(starts), eval_mask.sum()), as_lists(
                np.tile(scored_mask.sum(axis=1)[depth_indices], (len(starts), 1))
            )
            block_sums = np.array(
                [sums[depth_indices, start : start + width].ravel() for start in starts]
            )
            yield pa.record_batch(
                [starts, *counts, as_lists(block_sums)],
                ["block", "n_test", "n_scored", "sums"],
            )

    return lists_df.mapInArrow(
        aggregate_batches,
        "block int, n_test bigint, n_scored array<bigint>, sums array<double>",
    )


def _numbers(rows: pa.StructArray) -> list[np.ndarray]:
    return [
        rows.field(name).to_numpy(zero_copy_only=False)
        for name in ("resid", "first_sum", "first_n")
    ]


def _build_reciprocal_table(
    counts: np.ndarray, penalties: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a table of ``1 / (count + penalty)`` by distinct count and penalty, and each count's row index in it."""
    uniques, codes = factorize(pa.array(counts))
    return 1 / np.add.outer(np.asarray(uniques), penalties), codes


def _second_effects(
    train: pa.Array, penalties: Sequence[float]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each slice of penalties with its effects matrix: one row per list, all zeros if the list has no rows."""
    (resid, first_sum, first_n), parent_indices = _numbers(
        train.flatten()
    ), list_parent_indices(train)
    counts, resid_sums = (
        np.bincount(parent_indices, weights, len(train)) for weights in (None, resid)
    )
    for start in range(0, len(penalties), _PENALTIES_PER_STEP):
        slots = slice(start, start + _PENALTIES_PER_STEP)
        reciprocals, codes = _build_reciprocal_table(first_n, penalties[slots])
        effects = segment_weighted_sums(counts, codes, -first_sum, reciprocals)
        effects += resid_sums[:, np.newaxis]
        effects /= np.add.outer(np.maximum(counts, 1.0), penalties[slots])
        yield slots, effects


def sum_effects_by_value(
    n_values: int, codes: np.ndarray, parent_indices: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Sum the second-key effects of all rows, grouped by the value of a later key."""
    pair_ids = codes * len(effects) + parent_indices
    if n_values <= _LOW_CARDINALITY_THRESHOLD:
        return (
            np.bincount(pair_ids, minlength=n_values * len(effects)).reshape(
                n_values, len(effects)
            )
            @ effects
        )
    pair_ids, counts = np.unique(pair_ids, return_counts=True)
    lengths = np.bincount(pair_ids // len(effects), minlength=n_values)
    return segment_weighted_sums(
        lengths, pair_ids % len(effects), counts.astype(float), effects
    )


def sum_squared_errors(
    resid: np.ndarray, first_sum: np.ndarray, terms: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Sum squared errors by number of effects and penalty.

    Each term is a lookup table and every row's index into it. The first term's table holds reciprocals.
    """
    sums = np.zeros((len(terms), terms[0][0].shape[1]))
    chunk_size = MAX_ELEMENTS_PER_STEP // sums.shape[1]
    for start in range(0, len(resid), chunk_size):
        chunk = slice(start, start + chunk_size)
        errors = resid[chunk, np.newaxis]
        for depth, (table, indices) in enumerate(terms):
            effects = table.take(indices[chunk], axis=0)
            if depth == 0:
                effects *= first_sum[chunk, np.newaxis]
            errors = np.subtract(errors, effects, out=effects)
            sums[depth] += np.einsum("ij,ij->j", errors, errors)
    return sums
