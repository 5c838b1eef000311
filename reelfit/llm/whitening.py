"""PCA whitening: project embeddings onto their principal axes and scale them to identity covariance.

Each task builds an eigendecomposition of its partition with rank-one updates, and the results are merged
the same way in a tree reduction. A final pass computes the covariance in the leading subspace, and its
eigenvectors (the Rayleigh-Ritz step) remove the rounding error accumulated by the updates.

Shorter vectors are zero-padded to the length of the longest.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    floor,
    forall,
    get,
    lit,
    posexplode,
    transform,
    try_sum,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DecimalType

from reelfit.functions.matrices import list_lengths, list_values
from reelfit.functions.vectors import double, array_of_exprs
from reelfit.llm.spectra import EPSILON, Spectrum
from reelfit.operators.task_sums import sum_over_partitions
from reelfit.sources.scratch import checkpoint, materialize, observe_metrics

_SPECTRUM_SCHEMA = "slot bigint, n bigint, mean array<double>, values array<double>, axes array<double>"
_WIDE_INTEGER_TYPE = DecimalType(38, 0)

# Number of spectra merged per group at each level of the tree reduction.
_FAN_IN = 8
# Number of axes beyond n_components to include in the Rayleigh-Ritz refinement.
_EXTRA_AXES = 8


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` and ``total_variance`` of ``n`` vectors, and their leading ``axes`` (columns) with ``variances``.

    Variances are population variances (divisor ``n``) in descending order. Each axis is signed so that
    its largest-magnitude entry is positive; axes with equal variance are not uniquely determined.
    """

    n: int
    mean: np.ndarray
    total_variance: float
    axes: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis, or 0 if the total variance is 0."""
        return self.variances / (self.total_variance or 1)

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row. Coordinates on zero-variance axes are 0."""
        return (
            (rows - self.mean)
            @ self.axes
            / np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        )

    def apply(self, vectors: Column | str) -> Column:
        """Return an array column of whitened coordinates. Every vector must satisfy ``is_finite_vector``."""

        @arrow_udf("array<double>")
        def whiten_udf(list_array: pa.Array) -> pa.Array:
            whitened = self.whiten(_to_padded_matrix(list_array, len(self.mean)))
            offsets = whitened.shape[1] * np.arange(len(list_array) + 1, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, whitened.ravel())

        return whiten_udf(vectors)


def is_finite_vector(vectors: Column | str) -> Column:
    """Return whether each vector is non-null and contains only finite numbers."""
    return coalesce(forall(vectors, lambda x: F.abs(x) < float("inf")), lit(False))


def fit_whitening(
    vectors_df: DataFrame, n_components: int, block_rows: int = 8192
) -> WhiteningModel:
    """Fit the leading principal axes, at most one per dimension, of a single-column DataFrame of finite vectors.

    Rows are not deduplicated. With ``d`` dimensions, each task holds a few ``d`` by ``d`` matrices and
    performs ``d + 1`` updates per ``block_rows`` vectors. Empty input returns a model with no axes.
    """
    if n_components < 1 or block_rows < 1:
        raise ValueError("n_components and block_rows must be positive")
    (column,) = vectors_df.columns
    n_dimensions = vectors_df.agg(F.max(F.size(vectors_df[column]))).first()[0]
    if not n_dimensions:
        return WhiteningModel(
            vectors_df.count(), np.zeros(0), 0.0, np.zeros((0, 0)), np.zeros(0)
        )
    spectrum = _tree_reduce_spectra(
        _compute_partition_spectra(vectors_df, n_dimensions, block_rows)
    )
    basis = spectrum.axes[:, ::-1][:, : n_components + _EXTRA_AXES]
    basis, mean = np.linalg.qr(basis).Q, spectrum.mean

    def compute_projected_scatter(rows: np.ndarray) -> np.ndarray:
        projected = (rows - mean) @ basis
        return projected.T @ projected

    eigenvalues, rotation = np.linalg.eigh(
        _sum_block_matrices(
            vectors_df, n_dimensions, compute_projected_scatter, basis.shape[1]
        )
    )
    eigenvalues = eigenvalues[::-1][:n_components]
    axes = basis @ rotation[:, ::-1][:, :n_components]
    variances = np.where(
        eigenvalues > 8 * n_dimensions * EPSILON * eigenvalues[0],
        eigenvalues / spectrum.n,
        0,
    )
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=0, keepdims=True), axis=0)
    )
    return WhiteningModel(
        spectrum.n,
        mean,
        float(spectrum.values.sum() / spectrum.n),
        axes * signs,
        variances,
    )


def max_covariance_error(model: WhiteningModel, vectors_df: DataFrame) -> float:
    """Return the max absolute difference between the whitened covariance and the identity, over axes with variance."""

    def compute_moments(rows: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(rows)), model.whiten(rows)])
        return augmented.T @ augmented

    sums = _sum_block_matrices(
        vectors_df, len(model.mean), compute_moments, len(model.variances) + 1
    )
    means = sums / max(sums[0, 0], 1)
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.diag(model.variances > 0)).max(initial=0))


def whiten_embeddings(
    embeddings: DataFrame, n_components: int = 4, steps_per_unit: int = 256
) -> DataFrame:
    """Quantize each ``embedding`` by flooring it to whole steps, then whiten with a model fit on the distinct vectors.

    This keeps exact and near duplicates from biasing the axes. Returns one row per input row and ``component``
    (1-based), with ``vec_id``; ``n``, the number of distinct vectors; ``deviation``, the exact squared distance
    from their mean in steps, times ``n`` squared (null on 64-bit overflow); the ``whitened`` coordinate; the
    ``explained`` variance ratio; ``identity_error``, from ``max_covariance_error``; and ``wide_deviation``, the
    deviation as a 38-digit decimal, which is needed above roughly ten million distinct unit vectors.

    Null vectors and vectors with null, NaN or infinite entries are dropped, and empty input returns no rows. Null ids
    and duplicate rows are preserved. For a zero-variance component, ``whitened`` and ``explained`` are 0.
    """
    quantized = transform(
        "embedding", lambda x: floor(steps_per_unit * x.cast("double"))
    )
    quantized_df = materialize(
        embeddings.filter(is_finite_vector("embedding")).select(
            "vec_id", quantized.alias("steps")
        ),
        "steps",
    )
    distinct_df = materialize(quantized_df.select("steps").distinct(), "distinct-steps")
    model = fit_whitening(distinct_df, n_components)

    totals_df = (
        distinct_df.select(posexplode("steps")).groupBy("pos").agg(try_sum("col"))
    )
    deviation = scaled_squared_deviation(
        "steps", model.n, [total for _, total in sorted(totals_df.collect())]
    )
    whitened_df = quantized_df.select(
        "vec_id",
        deviation.alias("wide_deviation"),
        model.apply("steps").alias("coordinates"),
    )
    explained = array_of_exprs(map(double, model.explained)).cast("array<double>")
    return whitened_df.select(
        "vec_id", "wide_deviation", posexplode("coordinates").alias("axis", "whitened")
    ).select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        when(
            col("wide_deviation") <= 2**63 - 1, col("wide_deviation").cast("bigint")
        ).alias("deviation"),
        "whitened",
        get(explained, "axis").alias("explained"),
        lit(max_covariance_error(model, distinct_df)).alias("identity_error"),
        "wide_deviation",
    )


def scaled_squared_deviation(
    vectors: Column | str, n: int, totals: Sequence[int | None]
) -> Column:
    """Compute the exact sum of ``(n * x - totals) ** 2`` for each integer vector ``x``, as a 38-digit decimal.

    The result is null on overflow or if any total is null. The sum is expanded around the floor of the
    mean, which keeps per-element arithmetic within 64 bits even for trillions of typical vectors.
    """
    if not n or None in totals:
        return lit(None).cast(_WIDE_INTEGER_TYPE)
    floor_mean = [total // n for total in totals]
    remainders = [total % n for total in totals]

    @arrow_udf(_WIDE_INTEGER_TYPE)
    def deviation_udf(list_array: pa.Array) -> pa.Array:
        rows = _to_padded_matrix(list_array, len(totals), np.int64)
        diff_bound = max(int(rows.max(initial=0)), -int(rows.min(initial=0))) + max(
            map(abs, floor_mean), default=0
        )
        dtype = (
            np.int64
            if len(totals) * diff_bound * max(diff_bound, n) < 2**63
            else object
        )
        diffs = rows.astype(dtype) - np.array(floor_mean, dtype)
        squares, products = (
            (diffs * other).sum(axis=1).astype(object)
            for other in (diffs, np.array(remainders, dtype))
        )
        deviations = n * (n * squares - 2 * products) + sum(
            remainder * remainder for remainder in remainders
        )
        return pa.array(
            np.where(deviations < 10**_WIDE_INTEGER_TYPE.precision, deviations, None),
            to_arrow_type(_WIDE_INTEGER_TYPE),
        )

    return deviation_udf(vectors)


def _compute_partition_spectra(
    vectors_df: DataFrame, n_dimensions: int, block_rows: int
) -> DataFrame:
    def compute_spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(n_dimensions)
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                spectrum = spectrum.with_rows(
                    _to_padded_matrix(
                        batch[0][start : start + block_rows], n_dimensions
                    )
                )
        if spectrum.n:
            yield _spectrum_to_batch(TaskContext.get().partitionId(), spectrum)

    return vectors_df.mapInArrow(compute_spectrum, _SPECTRUM_SCHEMA)


def _tree_reduce_spectra(spectra_df: DataFrame) -> Spectrum:
    """Merge adjacent slots level by level, in a deterministic order, until one spectrum remains."""

    def merge_group(group: pa.Table) -> pa.Table:
        children = group.sort_by("slot").to_pylist()
        spectrum = reduce(Spectrum.combined_with, map(_row_to_spectrum, children))
        return pa.table(_spectrum_to_batch(children[0]["parent"], spectrum))

    spectra_df, observation = observe_metrics(spectra_df, last=F.max("slot"))
    spectra_df = checkpoint(spectra_df)
    max_slot = observation.get["last"]
    while max_slot:
        by_parent = spectra_df.withColumn(
            "parent", expr(f"slot DIV {_FAN_IN}")
        ).groupBy("parent")
        spectra_df = by_parent.applyInArrow(merge_group, _SPECTRUM_SCHEMA)
        max_slot = max_slot // _FAN_IN
    (root,) = spectra_df.toArrow().to_pylist()
    return _row_to_spectrum(root)


def _spectrum_to_batch(slot: int, spectrum: Spectrum) -> pa.RecordBatch:
    array_columns = {
        "mean": [spectrum.mean],
        "values": [spectrum.values],
        "axes": [spectrum.axes.ravel()],
    }
    return pa.record_batch({"slot": [slot], "n": [spectrum.n], **array_columns})


def _row_to_spectrum(row: dict) -> Spectrum:
    mean = np.array(row["mean"])
    return Spectrum(
        row["n"],
        mean,
        np.array(row["values"]),
        np.reshape(row["axes"], (len(mean), len(mean))),
    )


def _sum_block_matrices(
    vectors_df: DataFrame,
    n_dimensions: int,
    block_fn: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``block_fn`` to each block of vectors and sum the resulting ``size`` by ``size`` matrices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (block_fn(_to_padded_matrix(batch[0], n_dimensions)) for batch in batches),
            np.zeros((size, size)),
        )

    return sum_over_partitions(vectors_df, sum_partition, size * size).reshape(
        size, size
    )


def _to_padded_matrix(
    list_array: pa.Array, n_dimensions: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert each list to a zero-padded matrix row. Entries beyond ``n_dimensions`` lie on no axis and are dropped."""
    lengths = list_lengths(list_array)
    rows = np.zeros((len(list_array), max(n_dimensions, lengths.max(initial=0))), dtype)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = list_values(list_array)
    return rows[:, :n_dimensions]
