"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Both kinds cut lineage and survive the loss of any executor. A checkpoint is the quicker one to
make and suits aggregates. A Parquet table is far smaller and suits rating rows that are scanned
several times, a few columns at a time.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelfit.sources import files

# Parquet files split only at row group boundaries, and a default-sized row group would hold twenty million ratings.
ROW_GROUP_BYTES = 4 * 2**20

_folders_to_remove: ContextVar[list[str] | None] = ContextVar(
    "folders_to_remove", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="reelfit-")
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    path = f"{get_scratch_root(spark)}/reelfit/{label}-{uuid.uuid4().hex}"
    if (cleanup_paths := _folders_to_remove.get()) is not None:
        cleanup_paths.append(path)
    return path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a reliable checkpoint."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a new Parquet table and read it back. The table is splittable even if one task wrote it."""
    path = new_scratch_path(frame.sparkSession, label)
    frame.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def observe_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregates that are computed while ``frame`` is written or checkpointed, avoiding an extra pass."""
    observation = Observation()
    return (
        frame.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        ),
        observation,
    )


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that ``new_scratch_path`` allocated in the block. Save results elsewhere first."""
    cleanup_paths: list[str] = []
    token = _folders_to_remove.set(cleanup_paths)
    try:
        yield
    finally:
        _folders_to_remove.reset(token)
        for path in cleanup_paths:
            files.remove_folder(spark, path)
