"""Test that segmented weighted sums match a naive implementation, regardless of how segments are batched."""

import numpy as np
import pytest

from reelfit.functions.matrices import segment_weighted_sums


@pytest.mark.parametrize("lengths", [[], [0, 0], [1] * 600 + [0, 3, 700, 3, 0]])
def test_weighted_sums_handle_empty_many_and_long_segments(lengths):
    rng = np.random.default_rng(1)
    lengths = np.array(lengths, dtype=np.int64)
    matrix = rng.random((9, 128))
    weights = rng.random(lengths.sum())
    indices = rng.integers(9, size=len(weights))
    expected = np.zeros((len(lengths), 128))
    np.add.at(
        expected,
        np.repeat(np.arange(len(lengths)), lengths),
        weights[:, np.newaxis] * matrix[indices],
    )
    np.testing.assert_allclose(
        segment_weighted_sums(lengths, indices, weights, matrix), expected, rtol=1e-13
    )
