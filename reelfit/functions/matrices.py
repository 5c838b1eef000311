"""NumPy and Arrow helpers for tasks that process matrix blocks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelfit.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Small enough for each step's working set to fit in a CPU core's cache.
MAX_ELEMENTS_PER_STEP = 2**15


def concat_task_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows as one batch, or nothing if it has no rows. The caller must keep partitions small."""
    if non_empty := list(filter(len, batches)):
        combined = pa.concat_batches(non_empty)
        non_empty.clear()
        yield combined


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a list column."""
    return np.asarray(pc.list_value_length(lists), dtype=np.int64)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return list_values(lists).reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened list column."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0))


def factorize(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values (including null) and each value's index into them."""
    encoded = pc.dictionary_encode(values, null_encoding="encode")
    return encoded.dictionary, np.asarray(encoded.indices, dtype=np.int64)


def index_in(values: pa.Array | pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in ``value_set``, or -1 if absent. Matching is null-safe."""
    return np.asarray(
        pc.index_in(values, value_set, skip_nulls=False).fill_null(-1), dtype=np.int64
    )


def lookup_vectors(
    keys: pa.Array, table: pa.Table, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys in a (key, vector) table. Return a match mask and a matrix with a column per key (zeros if absent)."""
    indices = pc.index_in(
        keys, table.column(0).combine_chunks().cast(keys.type), skip_nulls=False
    )
    found = np.asarray(indices.is_valid())
    vectors = np.zeros((dim, len(keys)))
    vectors[:, found] = (
        list_values(table.column(1).take(indices.drop_null())).reshape(-1, dim).T
    )
    return found, vectors


def segment_weighted_sums(
    lengths: np.ndarray, indices: np.ndarray, weights: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Sum ``weights[i] * table[indices[i]]`` within each consecutive segment of the given ``lengths``.

    Equal-length segments are processed in small batches to avoid materializing a matrix with one row per entry.
    """
    sums = np.zeros((len(lengths), table.shape[1]))
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths)
    chunk_size = max(MAX_ELEMENTS_PER_STEP // table.shape[1], 1)
    unique_lengths, group_starts = np.unique(lengths[order], return_index=True)
    for length, segments in zip(
        unique_lengths.tolist(), np.split(order, group_starts)[1:], strict=True
    ):
        for offset in range(0, length, chunk_size):
            entries = starts[segments, np.newaxis] + np.arange(
                offset, min(offset + chunk_size, length)
            )
            coeffs = weights[entries][:, np.newaxis]
            rows = indices[entries]
            batch_size = chunk_size // entries.shape[1]
            for batch_start in range(0, len(segments), batch_size):
                batch = slice(batch_start, batch_start + batch_size)
                sums[segments[batch]] += (
                    coeffs[batch] @ table.take(rows[batch], axis=0)
                )[:, 0]
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, including ties at the cutoff.

    Entries set to negative infinity are excluded.
    """
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, [kth]]
    return np.nonzero(scores >= np.maximum(threshold, np.finfo(scores.dtype).min))
