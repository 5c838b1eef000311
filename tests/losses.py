"""Fault injection that simulates executor loss by repeatedly dropping a job's shuffle output."""

from collections.abc import Callable
from functools import partial
from pathlib import Path
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession

from tests.work import measure

Job = Callable[[SparkSession, str], DataFrame]


def run_with_shuffle_loss(
    job: Job, spark: SparkSession, data_dir: str, folder: Path
) -> DataFrame:
    """Run the job in a separate process, assert that a shuffle fetch failed, and return the result."""
    measure({"result": partial(_run_and_drop_shuffle_output, job, data_dir)}, folder)
    (event_log,) = (folder / "events").glob("local-*")
    assert '"Reason":"FetchFailed"' in event_log.read_text(), "no task noticed a loss"
    return spark.read.parquet(str(folder / "result"))


def _run_and_drop_shuffle_output(
    job: Job, data_dir: str, spark: SparkSession, folder: Path
) -> None:
    """Write the job's result to ``folder``, unregistering all shuffle output once during each Spark job."""
    status_tracker = spark.sparkContext.statusTracker()
    finished = Event()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()

    def drop_shuffle_output() -> None:
        seen_job_ids = set()
        while not finished.wait(0.002):
            if status_tracker.getActiveStageIds() and (
                new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids
            ):
                seen_job_ids |= new_job_ids
                map_output_tracker.removeOutputsOnExecutor(executor_id)

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    try:
        job(spark, data_dir).write.parquet(str(folder))
    finally:
        finished.set()
        thread.join()
