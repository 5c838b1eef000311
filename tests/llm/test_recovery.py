"""Tests that jobs that index, sort and group documents give the same result under repeated shuffle output loss."""

import pytest

import corpus_pipeline
from reelfit.llm import jobs
from tests.compare import assert_same_rows
from tests.losses import run_with_shuffle_loss


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, jobs.token_files, jobs.shard_assignment]
)
@pytest.mark.concurrent
def test_shuffle_loss_does_not_change_job_output(spark, small_dir, tmp_path, job):
    recovered_df = run_with_shuffle_loss(job, spark, small_dir, tmp_path)
    assert sorted(recovered_df.collect()) == sorted(job(spark, small_dir).collect())


@pytest.mark.concurrent
def test_shuffle_loss_does_not_change_whitened_embeddings(spark, small_dir, tmp_path):
    recovered_df = run_with_shuffle_loss(
        jobs.whitened_embeddings, spark, small_dir, tmp_path
    )
    assert_same_rows(
        recovered_df.toArrow(), jobs.whitened_embeddings(spark, small_dir).toArrow()
    )
