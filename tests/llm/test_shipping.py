"""Tests that jobs ship all the code their tasks need, so executors do not need the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import reelfit

SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor

_, root, data_dir = sys.argv
sys.path.insert(0, root)
from reelfit.llm import decontamination, jobs, language_id, token_counts
from reelfit.session import build_session

spark = build_session("local[4]")
docs, benchmark = (jobs.read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark"))
work = [
    lambda: jobs.whitened_embeddings(spark, data_dir),
    lambda: jobs.toxicity_scores(spark, data_dir),
    lambda: jobs.periodic_runs(spark, data_dir),
    lambda: language_id.fit_language_models(docs, order=2, max_grams=5000).labelled(docs),
    lambda: decontamination.find_leaks(docs, benchmark, decontamination.Matching(page_bytes=8000)),
    lambda: token_counts.count_tokens(docs, cutting=token_counts.Cutting(shared_from=10_000)),
]
assert all(ThreadPoolExecutor().map(lambda result: result().collect(), work))
"""


@pytest.mark.concurrent
def test_jobs_run_when_workers_cannot_import_package(small_dir, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        Path(reelfit.__file__).parents[1],
        small_dir,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900
    )
    assert result.returncode == 0, result.stderr[-3000:]
