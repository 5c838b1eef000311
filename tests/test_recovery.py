"""Test that sampling, k-core, ranking and bucketing jobs are deterministic under repeated shuffle output loss."""

import pytest

from reelfit.plans import describe, split, suggest
from tests.compare import assert_same_rows
from tests.losses import run_with_shuffle_loss


@pytest.mark.parametrize(
    "job", [split.holdout_split, describe.dense_core, suggest.recommend_movies]
)
@pytest.mark.concurrent
def test_shuffle_output_loss_does_not_change_results(spark, medium_dir, tmp_path, job):
    recovered_df = run_with_shuffle_loss(job, spark, medium_dir, tmp_path)
    assert_same_rows(recovered_df.toArrow(), job(spark, medium_dir).toArrow())
