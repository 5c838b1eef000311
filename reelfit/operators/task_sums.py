"""Element-wise sums of fixed-size numeric arrays across partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelfit.functions.matrices import lists_to_matrix
from reelfit.functions.vectors import array_of_exprs

_SLICE_SIZE = 32


def sum_over_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Return the element-wise sum of the ``size``-element arrays that ``partition_func`` computes for each partition.

    The arrays are split into slices and aggregated in a shuffle, so only the total is collected to the driver.
    """
    n_slices = -(-size // _SLICE_SIZE)

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = np.zeros((n_slices, _SLICE_SIZE))
        slices.ravel()[:size] = partition_func(batches).ravel()
        nonzero = np.flatnonzero(slices.any(axis=1))
        values = pa.ListArray.from_arrays(
            _SLICE_SIZE * np.arange(len(nonzero) + 1), slices[nonzero].ravel()
        )
        yield pa.record_batch({"slice": nonzero, "numbers": values})

    slices_df = df.mapInArrow(compute_slices, "slice bigint, numbers array<double>")
    sums = (
        slices_df.groupBy("slice")
        .agg(
            array_of_exprs(f"sum(numbers[{i}])" for i in range(_SLICE_SIZE)).alias(
                "numbers"
            )
        )
        .toArrow()
    )
    total = np.zeros((n_slices, _SLICE_SIZE))
    if sums.num_rows:
        total[sums["slice"].to_numpy()] = lists_to_matrix(sums["numbers"])
    return total.ravel()[:size]
